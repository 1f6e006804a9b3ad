"""Fetch text documents from file and HTTP(S) URLs on the executors."""

import io
import itertools
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from http.client import HTTPException, IncompleteRead

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.storage.scratch import scratch_folder

TIMEOUT_SECONDS = 30

_SCHEMES = ("file", "http", "https")
_LINES_PER_BATCH = 2000

# The characters with Unicode's White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_http_url(location: str) -> bool:
    return urllib.parse.urlsplit(location).scheme in ("http", "https")


def read_urls(urls: DataFrame, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Fetch the UTF-8 document at each row's `url` and return one row per non-blank line.

    Appends a one-based `line_no` and `line_text` to the input columns. Lines end at LF, CR or
    CRLF. Documents are streamed, so they need not fit in memory. A missing document, an error
    status, a truncated body or `timeout` seconds of inactivity fails the job, reporting the URL.
    """
    repartitioned = urls.repartition(urls.sparkSession.sparkContext.defaultParallelism)
    return _fetch(repartitioned, timeout, verbatim=False)


def download(spark: SparkSession, url: str, timeout: float = TIMEOUT_SECONDS) -> str:
    """Download a document to scratch storage using an executor, and return its path."""
    folder = scratch_folder(spark, "download")
    url_df = spark.range(1, numPartitions=1).select(lit(url).alias("url"))
    _fetch(url_df, timeout, verbatim=True).select("line_text").write.text(folder)
    return folder


def _fetch(urls: DataFrame, timeout: float, verbatim: bool) -> DataFrame:
    schema = (
        StructType([*urls.schema]).add("line_no", "long").add("line_text", "string")
    )
    return urls.mapInArrow(make_line_fetcher(timeout, verbatim), schema)


def make_line_fetcher(
    timeout: float, verbatim: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps batches of URLs to batches of lines.

    `verbatim` preserves blank lines and carriage returns. The function is a closure, which Spark
    serializes by value, so executors do not need this package installed.
    """

    def iter_lines(url: str) -> Iterator[str]:
        parsed = urllib.parse.urlsplit(url or "")
        try:
            if parsed.scheme not in _SCHEMES:
                raise ValueError(f"the scheme is not one of {', '.join(_SCHEMES)}")
            with urllib.request.urlopen(url, timeout=timeout) as response:
                reader = io.TextIOWrapper(
                    response, "utf-8", newline="\n" if verbatim else None
                )
                for line in reader:
                    if verbatim or line.strip(_WHITE_SPACE):
                        yield line.removesuffix("\n")
                if bytes_missing := getattr(response, "length", None):
                    raise IncompleteRead(b"", bytes_missing)
        except (OSError, ValueError, HTTPException) as error:
            # The query string may contain an access token, which must not be logged.
            raise OSError(
                f"Cannot fetch {parsed._replace(query='').geturl()}: {error}"
            ) from None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered_lines = (
                (row_index, line_no, line)
                for row_index, url in enumerate(batch["url"].to_pylist())
                for line_no, line in enumerate(iter_lines(url), start=1)
            )
            while chunk := list(itertools.islice(numbered_lines, _LINES_PER_BATCH)):
                row_indices, line_nos, lines = zip(*chunk)
                yield (
                    batch.take(pa.array(row_indices))
                    .append_column("line_no", pa.array(line_nos, pa.int64()))
                    .append_column("line_text", pa.array(lines, pa.string()))
                )

    return fetch_batches
