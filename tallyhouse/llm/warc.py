"""Write web archives (WARC 1.1, ISO 28500), make them seekable, and read them in parallel.

An archive with whole-file compression is not splittable: one task must read it sequentially. ``normalise``
decompresses it once and writes each record as a separate gzip member, with a sidecar index of offsets. Any number of
tasks can then read the same archive and fetch only the records they need.

Tasks access files through ``pyarrow.fs``, so paths may be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    try_element_at,
    when,
)

from tallyhouse.llm.arrays import slice_by_weight
from tallyhouse.llm.http_bodies import decode_http_body
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import changed_settings
from tallyhouse.sources.files import resolve_hadoop_path
from tallyhouse.sources.scratch import (
    SHUFFLE_CLEANUP_SETTINGS,
    materialize,
    written_result,
)

# Below this size, a revisit record takes more space than repeating the payload.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 4

_INDEX_SUFFIX = ".idx"
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}
_HEADER_SCHEMA = "record_type string, record_id string, url string"
_INDEX_SCHEMA = (
    f"file string, offset bigint, length bigint, size bigint, {_HEADER_SCHEMA}"
)
_RECORD_SCHEMA = (
    f"{_HEADER_SCHEMA}, headers map<string, string>, http_head binary, payload binary"
)

_LINE_END, _RECORD_END = "\r\n", "\r\n\r\n"
# Some servers use bare LF line endings instead of CRLF.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_READ_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = COMPRESSION_LEVEL,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder of whole-file gzip archives.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the lowest ID becomes a ``response``, and the rest become ``revisit`` records that refer
    to it. Null IDs sort last. Rows with the same ID and payload produce the same record, written once per row. The ID
    is stored in the ``Page-ID`` header. A null URL becomes ``about:blank``, and spaces and control characters in URLs
    are replaced with ``%20``.
    """
    payload = coalesce("html", lit(""))
    payload_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    # The join key includes the page ID so that duplicate payloads don't skew the join.
    payload_df = payload_df.withColumn("record_id", _record_id("page_id"))
    records = payload_df.join(
        _find_revisits(payload_df, min_revisit_bytes), "record_id", "left"
    )
    formatted_records = records.select(_format_record(captured_at or datetime.now(UTC)))
    writer = formatted_records.write.option(
        "zlib.compress.level", _hadoop_compression_level(level)
    )
    with changed_settings(pages.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        writer.text(folder, compression="gzip", lineSep=_RECORD_END)


def normalise(
    spark: SparkSession, archives: str, folder: str, level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite and index archives (a file, folder or glob) into a new folder, with one gzip member per record.

    Inputs may be uncompressed or gzip with any number of members. Each is streamed by one task, which buffers at most
    1 MiB of a record at a time. A corrupt archive fails the job. Output files are renamed into place only when
    complete, so tasks are safe to retry. Returns each ``source`` with its output ``file`` and ``records`` count.
    """
    file_system, output_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(output_path):
        raise FileExistsError(
            f"{folder} exists already; archives are only written to a new folder."
        )
    sources = spark.read.text(archives).inputFiles()
    file_system.mkdirs(output_path)
    task_assignments = {
        "source": pa.array(sorted(sources), pa.string()),
        "task": pa.array(range(len(sources)), pa.int32()),
    }
    rewrite = partial(
        _rewrite_archives, folder=_qualify_uri(spark, folder), level=level
    )
    partitioned_sources = spark.createDataFrame(
        pa.table(task_assignments)
    ).repartitionById(max(len(sources), 1), "task")
    return materialize(
        partitioned_sources.mapInArrow(
            rewrite, "source string, file string, records bigint"
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``file``, ``offset``, compressed ``length``, uncompressed ``size``, type, ID and URL."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )
    return entries.withColumn(
        "file", concat(lit(f"{_qualify_uri(spark, folder)}/"), "file")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch ``record_type``, ``record_id``, ``url``, ``headers`` and ``payload`` for the given index rows.

    Header names are lowercased. For HTTP messages, the payload is the raw body and ``http_head`` holds the start line
    and HTTP headers. For other records, the payload is the entire content block and ``http_head`` is null.
    """
    return index.mapInArrow(_fetch_records, _RECORD_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of each response in normalized archives, excluding revisits.

    Chunked, compressed and non-UTF-8 bodies are decoded; see ``decode_http_body``.
    """

    @arrow_udf("string")
    def decode_bodies(heads: pa.Array, bodies: pa.Array) -> pa.Array:
        decoded = (
            decode_http_body(head.as_py() or b"", body.as_py())
            for head, body in zip(heads, bodies)
        )
        return pa.array(decoded, pa.string(), size=len(bodies))

    responses = read_records(
        read_index(spark, folder).filter(col("record_type") == "response")
    )
    return responses.select(
        _page_id(), "url", decode_bodies("http_head", "payload").alias("html")
    )


@written_result
def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List responses and revisits: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``.

    The digest is the SHA-256 of the bytes actually read. A revisit takes its size and digest from the original
    response, whose page ID is in ``refers_to``. All three are null if that response is missing from the archives.
    """
    is_response = col("record_type") == "response"
    refers_to = try_element_at("headers", lit("warc-refers-to"))
    records = materialize(
        read_records(
            read_index(spark, folder).filter(
                col("record_type").isin("response", "revisit")
            )
        ).select(
            _page_id(),
            "url",
            "record_type",
            length("payload").cast("bigint").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            when(is_response, col("record_id")).otherwise(refers_to).alias("response"),
        )
    )
    responses = records.filter(is_response)
    revisits = records.filter(~is_response)
    # Deduplicate by record ID, since a record may be stored more than once.
    original = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("original")
    referenced_responses = (
        responses.groupBy("response")
        .agg(original)
        .join(revisits.select("response").distinct(), "response")
    )
    resolved = lookup_join(
        revisits, materialize(referenced_responses), "response", "left"
    )
    resolved = resolved.select("page_id", "url", "record_type", "original.*")
    return responses.drop("response").unionByName(resolved, allowMissingColumns=True)


def _page_id() -> Column:
    return try_element_at("headers", lit("page-id")).try_cast("bigint").alias("page_id")


def _record_id(page_id_col: str) -> Column:
    """Build a name-based (version 3) UUID from the page ID and payload digest."""
    md5_hex = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id``, with the record ID of its original response as ``refers_to``."""
    candidates = materialize(
        df.filter(octet_length("payload") >= min_bytes).select("page_id", "digest")
    )
    digest_stats = candidates.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        candidates, materialize(digest_stats.filter(col("copies") > 1)), "digest"
    )
    non_canonical = duplicates.filter(~col("page_id").eqNullSafe(col("first_id")))
    revisits = non_canonical.select(
        _record_id("page_id").alias("record_id"),
        _record_id("first_id").alias("refers_to"),
    )
    return materialize(revisits.distinct())


def _format_record(captured_at: datetime) -> Column:
    def format_headers(start_line: str, fields: dict[str, Column | str]) -> Column:
        header_lines = (
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        )
        return concat_ws(_LINE_END, lit(start_line), *header_lines, lit(_LINE_END))

    is_revisit = col("refers_to").isNotNull()
    http_head = format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": regexp_replace(
            coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    return concat(format_headers("WARC/1.1", headers), http_head, body)


def _hadoop_compression_level(level: int) -> str:
    return "NO_COMPRESSION BEST_SPEED TWO THREE FOUR FIVE SIX SEVEN EIGHT BEST_COMPRESSION".split()[
        level
    ]


def _qualify_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(unquote(uri), safe=":/@").replace("s3a://", "s3://", 1)
    )


@contextmanager
def _open_decompressed(uri: str) -> Iterator[BinaryIO]:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_stream(path, compression=None) as file:
        stream = io.BufferedReader(file, _READ_BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary output file that Spark readers ignore, and rename it to ``uri`` on success."""
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_BUFFER_BYTES
    )
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _rewrite_archives(
    batches: Iterable[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    for source in (
        source for batch in batches for source in batch["source"].to_pylist()
    ):
        filename = f"{xxhash.xxh3_128_hexdigest(source.encode())}.warc.gz"
        try:
            record_count = _rewrite_archive(source, folder, filename, level)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{source} is no sound WARC file: {exc}") from exc
        yield pa.record_batch(
            {"source": [source], "file": [filename], "records": [record_count]}
        )


def _rewrite_archive(source: str, folder: str, filename: str, level: int) -> int:
    record_count, target = 0, f"{folder}/{filename}"
    # Commit the index last so it never references a missing archive.
    with _open_atomic_output(target + _INDEX_SUFFIX) as index, _open_atomic_output(
        target
    ) as archive, _open_decompressed(source) as stream:
        while raw_header := _read_record_header(stream):
            headers, offset = _parse_record_header(raw_header), archive.tell()
            size = int(headers["content-length"])
            compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
            for chunk in chain(
                [raw_header], _read_block(stream, size), [_RECORD_END.encode()]
            ):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            location = {
                "file": filename,
                "offset": offset,
                "length": archive.tell() - offset,
                "size": len(raw_header) + size,
            }
            entry = location | {
                column: headers.get(name) for column, name in _INDEXED_HEADERS.items()
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            record_count += 1
    return record_count


def _read_record_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_READ_BUFFER_BYTES)).isspace():
        continue
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record begins with {line[:20]!r}")
    raw_header = bytearray(line)
    while line.strip():
        line = stream.readline(_READ_BUFFER_BYTES)
        raw_header += line
        if not line or len(raw_header) > _READ_BUFFER_BYTES:
            raise ValueError("the headers of a record don't end")
    return bytes(raw_header)


def _parse_record_header(raw_header: bytes) -> dict[str, str]:
    unfolded = (
        raw_header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return headers


def _read_block(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size:
        chunk = stream.read(min(size, _READ_BUFFER_BYTES))
        if not chunk:
            raise EOFError("the last record is cut short")
        size -= len(chunk)
        yield chunk


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in (
        batch[rows]
        for batch in batches
        for rows in slice_by_weight(batch["size"].to_numpy(), _BATCH_BYTES)
    ):
        headers, http_heads, payloads = zip(
            *map(_parse_gzip_member, _read_gzip_members(entries))
        )
        yield (
            entries.select(list(_INDEXED_HEADERS))
            .append_column(
                "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
            )
            .append_column("http_head", pa.array(http_heads, pa.binary()))
            .append_column("payload", pa.array(payloads, pa.binary()))
        )


def _read_gzip_members(entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the gzip member for each index entry, coalescing contiguous byte ranges into a single read."""
    lengths = entries["length"].to_numpy()
    run_keys = entries["offset"].to_numpy() + lengths - lengths.cumsum()
    locations = zip(
        entries["file"].to_pylist(),
        run_keys,
        entries["offset"].to_pylist(),
        lengths.tolist(),
    )
    for uri, file_locations in groupby(locations, key=lambda location: location[0]):
        file_system, path = _resolve_filesystem(uri)
        with file_system.open_input_file(path) as file:
            for _, run in groupby(file_locations, key=lambda location: location[1]):
                _, _, run_offsets, run_lengths = zip(*run)
                yield from map(
                    io.BytesIO(file.read_at(sum(run_lengths), run_offsets[0])).read,
                    run_lengths,
                )


def _parse_gzip_member(member: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    stream = io.BytesIO(zlib.decompress(member, _GZIP_FORMAT))
    headers = _parse_record_header(_read_record_header(stream))
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_head, *body = _HTTP_HEAD_END.split(block, maxsplit=1)
    return headers, http_head, b"".join(body)
