"""Report queries that run each operator over a whole corpus and summarize the result for each row.

Each query reads the tables it needs (``documents``, ``pages``, ``labels``, ``benchmark``) from ``data_dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm import toxicity
from tallyhouse.llm.corpus import WORD_PATTERN, read_corpus_table
from tallyhouse.llm.decontamination import mark_contamination
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.lines import remove_repeated_lines
from tallyhouse.llm.mixing import MixPlan, plan_mix
from tallyhouse.llm.near_duplicates import mark_near_duplicates
from tallyhouse.llm.substrings import remove_repeats


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans of 13 or more that repeat an earlier document, and hash the rest."""
    cleaned = remove_repeats(_texts(spark, data_dir))
    retained_text = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, and report the number removed per document."""
    return remove_repeated_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    marked = mark_near_duplicates(
        _texts(spark, data_dir), shingle_words=3, similarity=0.85
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages that match benchmark items, and hash the ids of those items."""

    def summarize_items(item_ids: Column) -> dict[str, Column]:
        joined_ids = array_join(sort_array(item_ids.cast("array<string>")), ",")
        return {
            "n_items": size(item_ids).cast("bigint"),
            "items_sha256": sha2(joined_ids, 256),
        }

    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    marked = mark_contamination(
        _texts(spark, data_dir), benchmark, describe_items=summarize_items
    )
    return marked.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, comma-separated, and the text of its first license notice."""
    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("notices").cast("bigint").alias("n_notices"),
        array_min("notices.containment").alias("least_containment"),
        get("notices.wording", 0).alias("first_wording"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class, and whether it is in the holdout set."""
    docs = _texts(spark, data_dir)
    scored = toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir)).score(
        docs
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).documents.select("doc_id", "size", "source_size", "target", "taken", "source")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1 and 2, a budget of 1.5x the corpus, and at most 2 epochs."""
    return plan_mix(docs, weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 25% holdout set used to evaluate the classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
