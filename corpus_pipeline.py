"""Pipeline that builds a training mix from raw documents: toxicity filtering, deduplication, decontamination, mixing.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns. ``sf_dir`` is
the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.mixing import build_mix_blocks
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.queries import standard_mix, training_labels
from tallyhouse.llm.toxicity import fit_toxicity_model
from tallyhouse.sources.scratch import IterationState


def screen_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those classified as toxic."""
    return fit_toxicity_model(docs, training_labels(spark, sf_dir)).drop_toxic(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first occurrence, and drop documents left with no lines."""
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into blocks of words and assign the blocks to shards by source weight."""
    return build_mix_blocks(standard_mix(docs), docs)


STAGES = [
    ("toxicity", screen_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
