import itertools
from datetime import date

import pytest
from pyspark.sql.types import StructType

from tallyhouse.session import changed_settings
from tallyhouse.sources.csv import (
    NUMBER,
    CsvFiles,
    read_csv,
    read_csv_text,
    read_mixed_csv,
    stream_csv,
)
from tallyhouse.sources.csv_records import read_records
from tests.support import assert_same_rows, collect_rows, write_csv


@pytest.mark.parametrize("line_break", ["", "\n"])
def test_special_character_combinations_round_trip(spark, tmp_path, line_break):
    alphabet = 'a ,"\\\t#é' + line_break
    values = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    values += ["x," * 5_000, '"' * 50_000]
    rows = [(value, values[-i], value) for i, value in enumerate(values)]
    files = CsvFiles(
        write_csv(tmp_path / "a.csv", "first middle last", rows),
        line_breaks=bool(line_break),
    )
    assert_same_rows(read_csv_text(spark, files), rows)


def test_empty_fields_are_null_and_all_null_rows_are_preserved(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\xef\xbb\xbfa,b\r\n"",x\r\n,\r\nnull,y\r\n')
    df = read_csv_text(spark, str(tmp_path))
    assert df.columns == ["a", "b"]
    assert collect_rows(df) == [(None, "x"), (None, None), ("null", "y")]


def test_casts_declared_columns_by_name_and_infers_remaining_types(spark, tmp_path):
    path = write_csv(
        tmp_path / "a.csv",
        "ID code Day extra",
        [(1, "007", " 2025-01-02 ", "A1"), (2, "8", "soon", "")],
    )
    df = read_csv(spark, path, {"day": "date", "code": "string", "absent": "int"})
    assert df.dtypes == [
        ("ID", "bigint"),
        ("code", "string"),
        ("Day", "date"),
        ("extra", "string"),
    ]
    assert collect_rows(df) == [
        (1, "007", date(2025, 1, 2), "A1"),
        (2, "8", None, None),
    ]
    overridden_df = read_csv(
        spark,
        CsvFiles(path, types={"id": "bigint"}, parse_once=True),
        {"id": "string"},
        keep=["id"],
    )
    assert overridden_df.dtypes == [("id", "bigint")]
    assert collect_rows(overridden_df) == [(1,), (2,)]


def test_reads_directory_with_explicit_schema_and_skips_headers(spark, tmp_path):
    write_csv(tmp_path / "1.csv", "id amount", [("a", "1.5"), ("id", "amount")])
    write_csv(tmp_path / "2.csv", "id amount", [("b", "")])
    write_csv(tmp_path / "3.csv", "id amount", [])
    df = read_csv(
        spark, str(tmp_path), schema=StructType.fromDDL("id string, amount double")
    )
    assert_same_rows(df, [("a", 1.5), ("id", None), ("b", None)])


@pytest.mark.parametrize("schema", ["a string, b string", None])
def test_mismatched_column_order_raises(spark, tmp_path, schema):
    write_csv(tmp_path / "1.csv", "a b", [("x", "y")])
    write_csv(tmp_path / "2.csv", "b a", [("y", "x")])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), schema=schema and StructType.fromDDL(schema)
        ).collect()


def test_custom_delimiter_and_escape_character(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a;b\n"say \\"hi\\"";2\n')
    assert collect_rows(
        read_csv(spark, CsvFiles(str(tmp_path), options={"sep": ";", "escape": "\\"}))
    ) == [('say "hi"', 2)]


@pytest.mark.parametrize("line_breaks", [False, True])
def test_custom_dialect_file_is_splittable_unless_multiline(
    spark, tmp_path, line_breaks
):
    (tmp_path / "a.csv").write_text(
        "id;note\n" + "".join(f'{i};"a;b"\n' for i in range(1_000)) + "  \n"
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv_text(
            spark,
            CsvFiles(str(tmp_path), options={"sep": ";"}, line_breaks=line_breaks),
        )
        assert (
            df.selectExpr("spark_partition_id()").distinct().count() == 1
        ) == line_breaks
        assert_same_rows(df, [(str(i), "a;b") for i in range(1_000)])


@pytest.mark.parametrize("ending", [b"\r\n", b"\n"])
def test_preserves_all_line_endings_in_quoted_fields(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_bytes(
        ending.join([b"a,b", b'"1\r\n2","3\n4\r5"', b"6,7", b""])
    )
    assert collect_rows(
        read_csv_text(spark, CsvFiles(str(tmp_path), line_breaks=True))
    ) == [("1\r\n2", "3\n4\r5"), ("6", "7")]


# Intentionally malformed test records.
MALFORMED_RECORDS = {
    '"1,x': "open_quote",
    '1,"x': "open_quote",
    "1,234.50,x": "too_many_fields",
    '"1,x"': "too_few_fields",
}


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize(("line", "verdict"), MALFORMED_RECORDS.items())
def test_malformed_record_raises_even_on_count(
    spark, tmp_path, line, verdict, line_breaks
):
    (tmp_path / "a.csv").write_text(f"a,b\n1,x\n{line}\n2,y\n")
    with pytest.raises(Exception, match=verdict):
        read_csv_text(spark, CsvFiles(str(tmp_path), line_breaks=line_breaks)).count()


def test_malformed_line_does_not_affect_other_records(spark, tmp_path):
    expected = (
        MALFORMED_RECORDS
        | dict.fromkeys(['"a,""b""",""', '5" nail,x', ","], "accepted")
        | {'"a"b,c': "open_quote"}
    )
    (tmp_path / "a.csv").write_text("\n".join(['"a","B"', *expected]))
    assert (
        dict(
            collect_rows(
                read_records(spark, str(tmp_path), ["a", "b"]), "record", "verdict"
            )
        )
        == expected
    )


@pytest.mark.parametrize("line_breaks", [False, True])
def test_stream_fails_on_malformed_record(spark, tmp_path, line_breaks):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_csv(
        spark, CsvFiles(f"{tmp_path}/inbox", line_breaks=line_breaks), "ad_campaigns"
    )
    writer = stream_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    (tmp_path / "inbox" / "1.csv").write_text('campaign_id,campaign_name\n1,"a,b"\n')
    writer.start(f"{tmp_path}/out").awaitTermination()
    (tmp_path / "inbox" / "2.csv").write_text(
        'campaign_id,campaign_name\n2,"open\n3,c\n'
    )
    with pytest.raises(Exception, match="open_quote"):
        writer.start(f"{tmp_path}/out").awaitTermination()
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1, "a,b")]


def test_type_inference_preserves_large_ids_and_fractional_values(spark, tmp_path):
    rows = [(10**19, 2**62, 7, 7), (10**19 + 1, 0.5, "n/a", 72.5)]
    df = read_csv(
        spark,
        write_csv(tmp_path / "a.csv", "long mixed whole part", rows),
        {"whole": NUMBER, "part": NUMBER},
    )
    assert [dtype for _, dtype in df.dtypes] == ["string", "string", "int", "double"]
    assert collect_rows(df) == [
        (str(10**19), str(2**62), 7, 7.0),
        (str(10**19 + 1), "0.5", None, 72.5),
    ]


def test_files_with_different_schemas_are_aligned_by_column_name(spark, tmp_path):
    write_csv(tmp_path / "old [1] 100%.csv", "id score", [("a", 1)])
    write_csv(tmp_path / "new.csv", "City extra score ID", [("x,y", "?", 2.5, "b")])
    df = read_mixed_csv(
        spark,
        str(tmp_path),
        {"id": "string", "city": "string", "score": "double", "day": "date"},
    )
    assert_same_rows(df, [("a", None, 1.0, None), ("b", "x,y", 2.5, None)])
