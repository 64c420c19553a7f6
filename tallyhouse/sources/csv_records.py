"""Parse CSV files with headers into records and validate each record.

Fields follow RFC 4180 quoting and may contain commas, quotes and backslashes. Empty fields are read as null, and blank
lines are skipped. Each line is one record, so files of any size are splittable and a malformed line never affects
another. Quoted fields may span lines only if the caller sets ``line_breaks``; each file is then read by a single task.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    format_string,
    from_csv,
    inline,
    isnull,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.columns import as_column
from tallyhouse.functions.measures import first_match

# Record validation statuses. If several errors apply, the first is reported.
ACCEPTED = "accepted"
OPEN_QUOTE = "open_quote"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"

# Maximum distinct headers per folder. Exceeding it suggests bad input, such as headerless files.
MAX_LAYOUTS = 100

_RFC_4180 = {"sep": ",", "quote": '"', "escape": '"'}
_HEADER_VALIDATION_OPTIONS = {
    "header": "true",
    "enforceschema": "false",
    "columnpruning": "false",
}
# Using Unicode noncharacters as delimiters makes Spark return each line verbatim while still validating every header.
_RAW_LINE_OPTIONS = {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
    "nullvalue": "",
    "ignoreleadingwhitespace": "false",
    "ignoretrailingwhitespace": "false",
    "mode": "FAILFAST",
}
_CORRUPT_RECORD_COLUMN = "_damaged_record"
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?{}\[\]]")

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]


@dataclass(frozen=True)
class CsvFiles:
    """CSV files, folders or globs and their read configuration. Loaders accept this or a plain path.

    ``types`` extends or overrides the loader's column types, for example for ID columns.
    ``options`` holds Spark CSV options for other dialects. ``parse_once`` materializes the typed rows in a scratch
    table, which avoids reparsing when they feed several results. ``line_breaks`` allows newlines in quoted fields
    and is equivalent to the ``multiLine`` option.
    """

    path: str | list[str]
    types: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    parse_once: bool = False
    line_breaks: bool = False

    @property
    def dialect(self) -> dict[str, str]:
        """The CSV options merged with the defaults, with lowercase keys."""
        overrides = {name.lower(): str(value) for name, value in self.options.items()}
        separator = overrides.get(
            "sep", overrides.pop("delimiter", _RFC_4180["sep"])
        ).replace(r"\t", "\t")
        return _RFC_4180 | overrides | {"sep": separator}

    @property
    def spans_lines(self) -> bool:
        """Whether multiline records are enabled."""
        return self.line_breaks or _is_option_enabled(self.dialect, "multiline")


CsvSource = CsvFiles | str


def normalize_source(source: CsvSource) -> CsvFiles:
    """Return the source as ``CsvFiles``, using default settings for a plain path."""
    return source if isinstance(source, CsvFiles) else CsvFiles(str(source))


def read_records(
    spark: SparkSession,
    source: CsvSource,
    columns: Sequence[str] | None = None,
    make_reader: ReaderFactory | None = None,
) -> DataFrame:
    """Return one row per record with its ``file``, ``verdict``, string ``fields`` and, if malformed, raw ``record``.

    All files must share one header, which must match ``columns`` if provided, so reordered columns fail the job
    instead of swapping values. In multiline mode an unclosed quote also fails the job, because the end of the record
    cannot be determined. ``make_reader`` supplies a custom reader in place of ``spark.read``.
    """
    files = normalize_source(source)
    make_reader = make_reader or (lambda: spark.read)
    if files.spans_lines:
        return _read_multiline_records(
            spark, files, columns or _read_column_names(spark, files), make_reader
        )

    header = _read_first_line(spark, files)
    expected_header = files.dialect["sep"].join(columns or ())
    if header and header.lower() != expected_header.lower():
        actual_columns = _parse_simple_header(header, files) or _read_column_names(
            spark, files
        )
        if columns and [name.lower() for name in actual_columns] != [
            name.lower() for name in columns
        ]:
            raise ValueError(
                f"CSV header does not conform to the columns {expected_header} in {files.path}: {header}"
            )
        columns = columns or actual_columns
    if not columns:
        raise ValueError(f"There is no CSV header in {files.path}.")
    lines = _lines(files, make_reader, header or expected_header)
    return lines.select(
        "file",
        "record",
        _classify_record(files, len(columns)).alias("verdict"),
        _fields(files, columns),
    )


def group_by_header(spark: SparkSession, source: CsvSource) -> list[CsvFiles]:
    """Group files by their header line. This scans the first block of each file."""
    files = normalize_source(source)
    numbered_lines = _lines(files, lambda: spark.read, header="false").withColumn(
        "number", monotonically_increasing_id()
    )
    first_blocks = numbered_lines.filter(col("block_start") == 0)
    headers = first_blocks.groupBy("file").agg(
        min_by("record", "number").alias("header")
    )
    header_groups = (
        headers.groupBy("header")
        .agg(collect_list("file"))
        .limit(MAX_LAYOUTS + 1)
        .collect()
    )
    if len(header_groups) > MAX_LAYOUTS:
        raise ValueError(
            f"The files in {files.path} begin with more than {MAX_LAYOUTS} different headers."
        )
    return [
        replace(files, path=list(map(_uri_to_escaped_path, uris)))
        for _, uris in sorted(header_groups)
    ]


def extract_fields_or_fail(records: DataFrame) -> DataFrame:
    """Expand record fields into columns. A malformed record fails the job despite any later projection or filter."""
    error_message = format_string(
        "Damaged CSV record (%s) in %s: %s\nIf quoted fields hold line breaks, declare that with line_breaks.",
        "verdict",
        "file",
        left("record", lit(500)),
    )
    validated_fields = when(col("verdict") == ACCEPTED, col("fields")).otherwise(
        raise_error(error_message)
    )
    return records.select(inline(array(validated_fields)))


def _uri_to_escaped_path(uri: str) -> str:
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(uri))


def _is_option_enabled(dialect: Mapping[str, str], option: str) -> bool:
    return dialect.get(option, "").lower() == "true"


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _parse_simple_header(header: str, files: CsvFiles) -> list[str] | None:
    """Split a header into column names, or return None if Spark's parser is needed to unquote or disambiguate them."""
    names = header.split(files.dialect["sep"])
    return (
        names
        if all(map(str.isidentifier, names))
        and len(set(map(str.lower, names))) == len(names)
        else None
    )


def _read_column_names(spark: SparkSession, files: CsvFiles) -> list[str]:
    return (
        spark.read.options(
            **files.dialect
            | _HEADER_VALIDATION_OPTIONS
            | {"multiline": files.spans_lines}
        )
        .csv(files.path)
        .columns
    )


def _read_first_line(spark: SparkSession, files: CsvFiles) -> str | None:
    first_row = (
        _lines(files, lambda: spark.read, header="false").select("record").first()
    )
    return first_row and first_row["record"]


def _lines(
    files: CsvFiles,
    make_reader: ReaderFactory,
    header_line: str = "any",
    **options: str,
) -> DataFrame:
    lines = (
        make_reader()
        .options(
            **files.dialect | _HEADER_VALIDATION_OPTIONS | _RAW_LINE_OPTIONS | options
        )
        .csv(files.path, _string_schema([header_line]))
    )
    return lines.select(
        as_column(header_line).alias("record"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block_start"),
    )


def _fields(files: CsvFiles, columns: Sequence[str]) -> Column:
    return from_csv(
        "record",
        _string_schema(columns).toDDL(),
        files.dialect | {"mode": "PERMISSIVE"},
    ).alias("fields")


def _count(text: Column, substring: str) -> Column:
    return (octet_length(text) - octet_length(F.replace(text, lit(substring)))) / len(
        substring.encode()
    )


def _error_conditions(files: CsvFiles, width: int) -> dict[str, Column]:
    """Return a predicate per error type, evaluated on ``record`` with its well-formed quoted fields blanked out."""
    dialect, record = files.dialect, col("record")
    separator, quote, escape = (re.escape(dialect[name]) for name in _RFC_4180)
    stripped_record = record
    has_unclosed_quote = lit(False)
    if quote:
        leading_space, trailing_space = (
            " *" * _is_option_enabled(dialect, f"ignore{side}whitespace")
            for side in ("leading", "trailing")
        )
        content = (
            f"[^{quote}]++|{quote}{quote}"
            if escape in (quote, "")
            else f"[^{quote}{escape}]++|{escape}."
        )
        opening_quote = f"(^|{separator}){leading_space}{quote}"
        has_quote = record.contains(dialect["quote"])
        quoted_field = rf"(?s){opening_quote}(?:{content})*+{quote}{trailing_space}(?={separator}|\z)"
        stripped_record = when(
            has_quote, regexp_replace(record, quoted_field, "$1")
        ).otherwise(record)
        has_unclosed_quote = has_quote & stripped_record.rlike(opening_quote)
    field_count = _count(stripped_record, dialect["sep"]) + 1
    return {
        OPEN_QUOTE: has_unclosed_quote,
        TOO_MANY_FIELDS: field_count > width,
        TOO_FEW_FIELDS: field_count < width,
    }


def _classify_record(files: CsvFiles, width: int) -> Column:
    return first_match(_error_conditions(files, width), ACCEPTED)


def _file_filter_options(files: CsvFiles) -> dict[str, str]:
    return {
        name: value
        for name, value in files.dialect.items()
        if name in ("pathglobfilter", "recursivefilelookup")
    }


def _read_multiline_records(
    spark: SparkSession,
    files: CsvFiles,
    columns: Sequence[str],
    make_reader: ReaderFactory,
) -> DataFrame:
    # Without an explicit line separator, the parser normalizes newlines inside quoted fields.
    first_row = (
        spark.read.options(**_file_filter_options(files))
        .text(files.path, lineSep="\n")
        .first()
    )
    line_separator = "\r\n" if first_row and first_row["value"].endswith("\r") else "\n"
    strict_options = {
        "multiline": "true",
        "unescapedquotehandling": "RAISE_ERROR",
        "columnnameofcorruptrecord": _CORRUPT_RECORD_COLUMN,
    }
    options = (
        {"linesep": line_separator}
        | files.dialect
        | _HEADER_VALIDATION_OPTIONS
        | strict_options
        | {"mode": "PERMISSIVE"}
    )
    parsed = (
        make_reader()
        .options(**options)
        .csv(files.path, _string_schema([*columns, _CORRUPT_RECORD_COLUMN]))
    )
    # The inline generator prevents column pruning; Spark needs every field to detect a malformed record.
    record = struct(
        col(_CORRUPT_RECORD_COLUMN).alias("record"),
        struct(*map(as_column, columns)).alias("fields"),
    )
    records = parsed.select(
        col("_metadata.file_path").alias("file"), inline(array(record))
    )
    records = records.withColumn("record", btrim("record", lit("\r\n"))).filter(
        ~trim("record").eqNullSafe("")
    )
    status = when(isnull("record"), ACCEPTED).otherwise(
        first_match(_error_conditions(files, len(columns)), OPEN_QUOTE)
    )
    classified_records = records.select(
        "file", "record", status.alias("verdict"), "fields"
    )
    return classified_records.unionByName(
        _assert_balanced_quotes(files, make_reader()), allowMissingColumns=True
    )


def _assert_balanced_quotes(
    files: CsvFiles, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Return an empty DataFrame that raises on evaluation if a file has unbalanced quotes.

    The parser would otherwise silently read the rest of that file as one field.
    """
    quote = files.dialect["quote"]
    escape = files.dialect["escape"]
    is_stream = isinstance(reader, DataStreamReader)
    text = (
        col("value")
        if escape in (quote, "")
        else regexp_replace("value", f"{re.escape(escape)}.", "")
    )
    # Aggregating across lines would make the stream stateful, so streams read each file as a single row.
    text_rows = reader.options(**_file_filter_options(files)).text(
        files.path, wholetext=is_stream
    )
    quote_counts = text_rows.select(
        col("_metadata.file_path").alias("file"), _count(text, quote).alias("quotes")
    )
    if not is_stream:
        quote_counts = (
            quote_counts.filter(col("quotes") % 2 == 1)
            .groupBy("file")
            .agg(F.sum("quotes").alias("quotes"))
        )
    error_message = format_string(f"Damaged CSV record ({OPEN_QUOTE}) in %s", "file")
    return quote_counts.filter(
        when(col("quotes") % 2 == 1, raise_error(error_message).cast("boolean"))
    ).select("file")
