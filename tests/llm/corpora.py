"""Small synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.literal import create_dataframe


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with three partitions."""
    return create_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of varying length, some with non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        f"{'wÉx語Y'[word_id % 5] * (1 + word_id % 7 * (word_id % 3))}{word_id}"
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, items: Sequence[str], n_edits: int, choices: Sequence[str]
) -> list[str]:
    """Return a copy of ``items`` with ``n_edits`` random insertions, deletions or substitutions."""
    items = list(items)
    for _ in range(n_edits):
        pos = rng.randint(0, len(items))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[pos : pos + n_deleted] = [rng.choice(choices)] * n_inserted
    return items


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(fold_case(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    """Map each document ID to the minimum ID in its connected component of the Jaccard similarity graph."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}
