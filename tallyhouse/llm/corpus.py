"""Helpers for reading corpus tables and joining per-document results back to the source rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    row_number,
    to_json,
    xxhash64,
)

from tallyhouse.functions.columns import as_column, unique_column_name
from tallyhouse.sources.tables import table_path

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"

# Composite key that identifies a document in result tables. The id alone may be null or duplicated.
DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column), lit("")))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's ``DOC_KEY`` and the given columns."""
    return docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), *columns
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    one_row_each: bool = False,
) -> DataFrame:
    """Left join ``results`` (at most one row per ``DOC_KEY``) to the documents and apply ``transform``.

    ``transform`` receives the joined DataFrame and the result struct, which is null for unmatched rows. Materialize
    ``results`` first so Spark can broadcast it if small, or otherwise split partitions skewed by heavily duplicated rows.
    ``one_row_each`` deduplicates to one row per document, using the other columns' values as the tiebreaker.
    """
    result_col, key_col, row_num_col = (
        unique_column_name(docs, candidate)
        for candidate in ("_found", "_name", "_copy")
    )
    result = col(result_col)
    keyed_docs = docs.withColumn(
        key_col, _non_null_join_key(col("doc_id"), xxhash64("text"))
    )
    if one_row_each:
        tiebreaker = to_json(
            F.struct(
                *(
                    as_column(column)
                    for column in docs.columns
                    if column.lower() != "text"
                )
            )
        )
        keyed_docs = keyed_docs.withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        keyed_docs = keyed_docs.filter(col(row_num_col) == 1).drop(row_num_col)
    join_condition = col(key_col) == _non_null_join_key(
        result["doc_id"], result["text_hash"]
    )
    return transform(
        keyed_docs.join(
            results.select(F.struct("*").alias(result_col)), join_condition, "left"
        ),
        result,
    ).drop(result_col, key_col)


def annotate_docs(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from each document's result; see ``join_doc_results``."""
    return join_doc_results(
        docs, results, lambda df, result: df.withColumns(build_columns(result))
    )


def without(
    docs: DataFrame, results: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Return the documents with no match in ``results`` (an anti join); see ``join_doc_results``."""
    return join_doc_results(
        docs,
        results.select(*DOC_KEY),
        lambda df, result: df.filter(result.isNull()),
        one_row_each,
    )


def join_doc_texts(
    results: DataFrame, docs: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Add the matching document's ``text`` to each result row; see ``join_doc_results``."""

    def select_matched(df: DataFrame, result: Column) -> DataFrame:
        return df.filter(result.isNotNull()).select(
            *(result[name].alias(name) for name in results.columns), "text"
        )

    return join_doc_results(
        docs.select("doc_id", "text"), results, select_matched, one_row_each
    )


def _non_null_join_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a non-null key so that a window and a join on it can share one shuffle."""
    return concat_ws(":", text_hash, doc_id.cast("bigint"))
