"""Every operator preserves all rows and columns of an edge-case corpus and handles an empty corpus."""

import random

import pytest
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.llm.decontamination import mark_contamination
from tallyhouse.llm.fingerprints import add_fingerprints
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.near_duplicates import mark_near_duplicates
from tallyhouse.llm.substrings import remove_repeats
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.sources.literal import create_dataframe
from tests.llm.corpora import random_words
from tests.support import assert_same_rows

OPERATORS = {
    "n_removed": remove_repeats,
    "n_lines": remove_repeated_lines,
    "n_shingles": mark_near_duplicates,
    "fingerprint": add_fingerprints,
    "licenses": scan_licenses,
    "score": lambda docs: fit_toxicity_model(
        docs, docs.select("doc_id", lit(1).alias("toxic"))
    ).score(docs),
    "n_hit": lambda docs: mark_contamination(
        docs, docs.filter("doc_id < 3").select(col("doc_id").alias("item_id"), "text")
    ),
}
PASSTHROUGH_COLUMNS = [
    "text_hash",
    "_name",
    "_found",
    "_FIELDS",
    "_lines",
    "_once",
    "shard",
    "item",
    "count",
    "a.b",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = " ".join(random_words(random.Random(1), 150_000)).encode()
    # The last two texts are deliberately invalid UTF-8.
    texts = [
        None,
        b"",
        b" \n\t",
        b"x",
        b"x",
        b"x",
        b"y" * 500_000,
        long_text,
        long_text,
        b"a \xff\xfe b" * 20,
        b"a \xff\xfe b" * 20,
    ]
    df = create_dataframe(
        spark,
        zip([None, 0, 0, 1, 1, None, -(2**63), 5, 2**63 - 1, 6, 7], texts),
        "doc_id bigint, text binary",
    )
    return df.withColumn("text", col("text").cast("string")).withColumns(
        {name: lit(name) for name in PASSTHROUGH_COLUMNS}
    )


@pytest.mark.parametrize(("result", "operator"), OPERATORS.items())
def test_operator_handles_edge_case_and_empty_corpora(odd_docs, result, operator):
    docs = odd_docs.withColumn(result, lit("replaced"))
    preserved_columns = ["doc_id", *(f"`{name}`" for name in PASSTHROUGH_COLUMNS)]
    output = operator(docs)
    assert (
        output.columns[: len(docs.columns)] == docs.columns
        and dict(output.dtypes)[result] != "string"
    )
    assert_same_rows(
        output.select(*preserved_columns, isnull(result)),
        docs.select(*preserved_columns, lit(False)),
    )

    empty_output = operator(docs.limit(0))
    assert empty_output.dtypes == output.dtypes and not empty_output.collect()
