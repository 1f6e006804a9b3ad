import io
import urllib.error
import urllib.request
from http.client import HTTPResponse
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, assert_job_fails
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.urls import download, make_line_fetcher, read_urls

# Dummy URL and token; no request is ever sent to this address.
SIGNED_URL = "https://desk.example/dump.jsonl?token=made-up"


def fetch_with_mock(monkeypatch, urlopen) -> list[str]:
    """Run the executor-side fetch function in-process with a mocked `urlopen`."""
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    batches = make_line_fetcher(30, verbatim=False)(
        iter([pa.record_batch({"url": [SIGNED_URL]})])
    )
    return [line for batch in batches for line in batch["line_text"].to_pylist()]


def make_mock_urlopen(body: bytes, content_length: int):
    def urlopen(url, timeout):
        assert (url, timeout) == (SIGNED_URL, 30)
        raw_response = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (
            content_length,
            body,
        )
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
        )
        response.begin()
        return response

    return urlopen


def test_documents_are_split_only_on_line_endings(frame, tmp_path):
    documents = [
        "a\r\n\r\n b\u2028c \r\xa0\nd\x0ce",
        " \n",
        "".join(f"{n}\n" for n in range(4500)),
    ]
    urls = []
    for index, text in enumerate(documents):
        path = tmp_path / f"dump {index}.txt"
        path.write_bytes(text.encode())
        urls.append((index, path.as_uri()))
    expected = [
        (*urls[0], 1, "a"),
        (*urls[0], 2, " b\u2028c "),
        (*urls[0], 3, "d\x0ce"),
    ]
    expected += [(*urls[2], n + 1, str(n)) for n in range(4500)]
    assert_rows_equal(read_urls(frame("dump int, url string", urls)), expected)


@pytest.mark.parametrize(
    "url", ["file:///no/such/dump.jsonl", "ftp://desk.example/dump.jsonl"]
)
def test_unreadable_url_fails_job_with_url_in_error(frame, url):
    with assert_job_fails(f"Cannot fetch {url}"):
        read_urls(frame("url string", [url])).collect()


def test_reads_full_http_response(monkeypatch):
    assert fetch_with_mock(monkeypatch, make_mock_urlopen("é\n\nb".encode(), 5)) == [
        "é",
        "b",
    ]


def test_truncated_response_raises(monkeypatch):
    with pytest.raises(OSError, match="96 more expected"):
        fetch_with_mock(monkeypatch, make_mock_urlopen(b"a\nb\n", 100))


@pytest.mark.parametrize(
    "error",
    [
        urllib.error.HTTPError(SIGNED_URL, 503, "Busy", {}, None),
        TimeoutError("timed out"),
    ],
)
def test_fetch_errors_redact_token_from_url(monkeypatch, error):
    def urlopen(url, timeout):
        raise error

    with pytest.raises(OSError) as exc_info:
        fetch_with_mock(monkeypatch, urlopen)
    assert (
        str(exc_info.value) == f"Cannot fetch https://desk.example/dump.jsonl: {error}"
    )


def test_download_preserves_blank_lines_inside_quotes(spark, tmp_path):
    path = tmp_path / "orders.csv"
    path.write_bytes(b'id,note\n1,"a\n\n \r\nb"\n2,c')
    assert_rows_equal(
        read_csv(spark, download(spark, path.as_uri())), [(1, "a\n\n \r\nb"), (2, "c")]
    )
