import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import warc
from tallyhouse.sources.literal import create_dataframe
from tests.support import assert_same_rows, collect_rows

PAGE = "<p>é語\r\n\r\nWARC/1.1\r\n" + "x" * 100


def record(record_type: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        "Note: two\r\n lines",
        *headers,
        f"content-length: {len(block)}",
    ]
    return b"%s\r\n\r\n%s\r\n\r\n" % ("\r\n".join(header_lines).encode(), block)


def round_trip(spark, folder: Path, rows):
    warc.write_archives(
        create_dataframe(spark, rows, "page_id bigint, url string, html string"),
        f"{folder}/whole",
    )
    warc.normalise(spark, f"{folder}/whole", f"{folder}/seek able")
    return warc.read_records(warc.read_index(spark, f"{folder}/seek able"))


def test_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    responses = [
        (2, "http://a/", PAGE),
        (2, "http://a/", PAGE),
        (4, "http://b/", "x" * 99),
        (5, "http://c/", "x" * 99),
    ]
    rows = [
        *responses,
        (3, "http://d/\r\nWARC-Type: x", PAGE),
        (None, "http://e/", PAGE),
        (6, None, None),
    ]
    records = round_trip(spark, tmp_path, rows).collect()

    assert_same_rows(
        warc.read_pages(spark, f"{tmp_path}/seek able"),
        [*responses, (6, "about:blank", "")],
    )
    original = next(row for row in records if row.url == "http://a/")
    revisits = {
        row.url: (row.headers["warc-refers-to"], row.payload)
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(
        ["http://d/%20%20WARC-Type:%20x", "http://e/"], (original.record_id, b"")
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()
    assert warc.list_captures(spark, f"{tmp_path}/seek able").isEmpty()


def test_decodes_crawl_and_resolves_revisits_across_archives(spark, tmp_path):
    # This crawl is synthetic test data.
    body = gzip.compress("<p>Grüße".encode("latin-1"))
    content_type_header = "Content-Type: application/http"
    http_headers = b"HTTP/1.0 200 OK\nContent-Encoding: gzip\nContent-Type: text/html; charset=iso-8859-1\n\n"
    response = record(
        "response",
        http_headers + body,
        content_type_header,
        "WARC-Record-ID: <a>",
        "Page-ID: 1",
    )
    revisits = [
        record(
            "revisit",
            http_headers,
            content_type_header,
            f"WARC-Refers-To: <{record_id}>",
        )
        for record_id in ("a", "lost")
    ]
    (tmp_path / "first.warc").write_bytes(record("warcinfo", b"about") + response * 2)
    (tmp_path / "second.warc").write_bytes(b"".join(revisits))
    warc.normalise(spark, f"{tmp_path}/*.warc", f"{tmp_path}/out")

    assert (
        collect_rows(warc.read_pages(spark, f"{tmp_path}/out"))
        == [(1, None, "<p>Grüße")] * 2
    )
    size_and_digest = (len(body), hashlib.sha256(body).hexdigest())
    assert_same_rows(
        warc.list_captures(spark, f"{tmp_path}/out").drop("url"),
        [
            *[(1, "response", *size_and_digest, None)] * 2,
            (None, "revisit", *size_and_digest, 1),
            (None, "revisit", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "stored",
    [
        gzip.compress,
        bytes,
        lambda data: gzip.compress(data[:70]) + gzip.compress(data[70:]),
    ],
)
def test_normalise_writes_each_record_unchanged_as_one_gzip_member(
    spark, tmp_path, stored
):
    blocks = [b"about", b"", random.Random(1).randbytes(3_000_000)]
    records = [
        record(record_type, block)
        for record_type, block in zip(["warcinfo", "metadata", "resource"], blocks)
    ]
    (tmp_path / "crawl.warc").write_bytes(stored(b"".join(records)))

    ((file, count),) = collect_rows(
        warc.normalise(spark, f"{tmp_path}/*.warc", f"{tmp_path}/out"),
        "file",
        "records",
    )
    data = (tmp_path / "out" / file).read_bytes()
    index = warc.read_index(spark, f"{tmp_path}/out")
    assert count == 3 and gzip.decompress(data) == b"".join(records)
    assert [
        zlib.decompress(data[offset : offset + length], 31)
        for offset, length in collect_rows(index, "offset", "length")
    ] == records
    selected_df = warc.read_records(index.filter("record_type != 'metadata'")).select(
        "headers.note", "payload"
    )
    assert collect_rows(selected_df) == [
        ("two lines", blocks[0]),
        ("two lines", blocks[2]),
    ]


# These archives are deliberately corrupt.
@pytest.mark.parametrize(
    "damaged",
    [
        gzip.compress(record("resource", b"abc"))[:-12],
        record("resource", b"x" * 50)[:-20],
        b"<html>",
    ],
)
def test_corrupt_archive_raises_and_leaves_no_output(spark, tmp_path, damaged):
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(PythonException, match="bad.warc is no sound WARC file"):
        warc.normalise(spark, f"{tmp_path}/bad.warc", f"{tmp_path}/out")
    assert not list((tmp_path / "out").iterdir())


def test_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.normalise(spark, f"{tmp_path}/any.warc", str(tmp_path))
