"""Source locations, formats and read options."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tillhouse.errors import InvalidInputError
from tillhouse.sources import schemas
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.jsonl_files import read_jsonl
from tillhouse.sources.urls import download, is_http_url


@dataclass(frozen=True)
class Source:
    """A file, folder or glob on any Hadoop file system, or a text document at an HTTP(S) URL.

    See `read_csv` and `read_jsonl` for the `schema` and `multi_line` options.
    """

    location: str
    format: Literal["csv", "jsonl", "parquet"]
    schema: str | None = None
    multi_line: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        path = (
            download(spark, self.location)
            if is_http_url(self.location)
            else self.location
        )
        match self.format:
            case "csv":
                return read_csv(spark, path, self.schema, multi_line=self.multi_line)
            case "jsonl":
                return read_jsonl(spark, path, self.schema)
            case "parquet":
                return spark.read.parquet(path)
        raise InvalidInputError(f"Unknown source format {self.format!r}")

    def fingerprint(self, spark: SparkSession) -> dict | None:
        """Return a fingerprint that changes when a file is added, removed or rewritten.

        Reads only file metadata, not contents. Returns None for HTTP(S) sources.
        """
        if is_http_url(self.location):
            return None
        files = spark.read.format("binaryFile").load(self.location)
        digest = files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        return {**asdict(self), "digest": digest}


def export_sources(
    folder: str, source_schemas: Mapping[str, str] | None = None
) -> dict[str, Source]:
    """Return the seven sources in `folder`: `raw_tickets.jsonl` and six `raw_<entity>.csv` files.

    The schema is inferred for any source not in `source_schemas`.
    """
    formats = dict.fromkeys(schemas.SCHEMAS_BY_SOURCE, "csv") | {"raw_tickets": "jsonl"}
    return {
        name: Source(f"{folder}/{name}.{fmt}", fmt, (source_schemas or {}).get(name))
        for name, fmt in formats.items()
    }


def parquet_sources(folder: str) -> dict[str, Source]:
    """Return the seven sources in `folder`, each stored as `raw_<entity>.parquet`."""
    return {
        name: Source(f"{folder}/{name}.parquet", "parquet")
        for name in schemas.SCHEMAS_BY_SOURCE
    }
