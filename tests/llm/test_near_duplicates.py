import math
import random
from unittest import mock

import pytest

from tallyhouse.llm import neighbourhoods
from tallyhouse.llm.near_duplicates import (
    drop_near_duplicates,
    mark_near_duplicates,
    required_collisions,
)
from tests.llm.corpora import (
    random_words,
    documents,
    brute_force_clusters,
    apply_random_edits,
    build_shingles,
)
from tests.support import assert_same_rows, collect_rows


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus of near-duplicate edge cases, keyed by document ID.

    Includes a large cluster with many borderline matches, a transitive chain with dissimilar endpoints, duplicates,
    and texts shorter than one shingle.
    """
    rng = random.Random(3)
    edit_words, base_words, chain_words = (
        random_words(rng, 6),
        random_words(rng, 120),
        random_words(rng, 150),
    )
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(7), edit_words)
        for _ in range(120)
    ]
    texts += [
        chain_words := apply_random_edits(rng, chain_words, 2, edit_words)
        for _ in range(30)
    ]
    texts += [
        base_words[:90] + random_words(rng, rng.randrange(25)) for _ in range(30)
    ] + [random_words(rng, 40) for _ in range(20)]
    texts = [
        *map(" ".join, texts),
        "Só  Short",
        "só short",
        "SÓ short",
        "short só",
        "a a a a a a",
        "a a a a a",
        "",
        " ",
        None,
    ]
    return dict(zip(rng.sample(range(-100, 1000), len(texts)), texts))


def assert_matches_brute_force(spark, width, threshold):
    texts = make_near_duplicate_corpus()
    clusters = brute_force_clusters(texts, width, threshold)
    assert 20 < len(set(clusters.values())) < len(texts) - 10
    marked_df = mark_near_duplicates(
        documents(spark, texts.items()), width, float(threshold)
    )
    expected = [
        (
            doc_id,
            len(build_shingles(text, width)),
            clusters[doc_id],
            clusters[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(marked_df.drop("text"), expected)


@pytest.mark.parametrize(("width", "similarity"), [(5, "0.8"), (2, "1")])
def test_clusters_match_brute_force(spark, width, similarity):
    assert_matches_brute_force(spark, width, similarity)


def test_splitting_large_neighbourhoods_preserves_clusters(
    spark, at_scale, small_blocks
):
    assert_matches_brute_force(spark, 3, "0.85")


def test_shared_template_alone_does_not_trigger_tiled_comparison(spark, small_blocks):
    template = " ".join(random_words(random.Random(1), 90))
    rows = [
        (doc_id, " ".join([template, *(f"{doc_id}-{i}" for i in range(13))]))
        for doc_id in range(200)
    ]
    with mock.patch.object(
        neighbourhoods, "_tiles", side_effect=AssertionError("quadratic work")
    ):
        assert (
            mark_near_duplicates(documents(spark, rows)).filter("kept").count() == 200
        )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    marked_df = mark_near_duplicates(documents(spark, rows), 3, 0.85)
    assert dict(collect_rows(marked_df, "doc_id", "component_id")) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (2, "one text"),
        (2, "one text"),
        (2, "another"),
        (3, "ONE text"),
        (None, "one text"),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), [rows[0], rows[2], *rows[4:]]
    )


def test_required_collisions_bounds_false_negatives_and_rejects_too_few_hashes():
    probabilities = [
        math.comb(128, k) * 17**k * 3 ** (128 - k) / 20**128 for k in range(129)
    ]
    min_collisions = required_collisions(0.85, 128)
    assert (
        sum(probabilities[:min_collisions])
        <= 1e-6
        < sum(probabilities[: min_collisions + 1])
    )
    with pytest.raises(ValueError, match="too few"):
        required_collisions(0.1, 16)
