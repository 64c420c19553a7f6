import random

import pytest

from tallyhouse.llm.fingerprints import (
    add_fingerprints,
    estimate_similarity,
    find_phrase_ends,
)
from tallyhouse.sources.literal import create_dataframe
from tests.llm.corpora import random_words
from tests.support import collect_rows


def extract_phrases(text: str) -> set[bytes]:
    phrases, phrase = set(), b""
    for byte in text.encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def compute_similarities(spark, pairs, n_hashes):
    fingerprints_df = add_fingerprints(
        create_dataframe(spark, pairs, "a string, b string"),
        {"x": "a", "y": "b"},
        n_hashes,
    )
    return [
        value
        for (value,) in collect_rows(
            fingerprints_df.select(estimate_similarity("x", "y", n_hashes))
        )
    ]


def test_each_phrase_is_the_shortest_unseen_prefix():
    assert find_phrase_ends(b"aababcab") == [1, 3, 6]


@pytest.mark.parametrize(("hashes", "error"), [(100_000, 1e-3), (256, 0.1)])
def test_estimate_approximates_jaccard_similarity_of_phrase_sets(spark, hashes, error):
    rng = random.Random(2)
    base = random_words(rng, 1000)
    pairs = [
        (" ".join(base), " ".join(base[:n_shared] + random_words(rng, 1000 - n_shared)))
        for n_shared in range(0, 1001, 100)
    ]
    expected = [
        len(extract_phrases(a) & extract_phrases(b))
        / len(extract_phrases(a) | extract_phrases(b))
        for a, b in pairs
    ]
    assert compute_similarities(spark, pairs, hashes) == pytest.approx(
        expected, abs=error
    )


def test_similarity_of_empty_and_repetitive_texts(spark):
    pairs = [(None, ""), ("", "a"), ("abc", "xyz"), ("a" * 3_000_000, "a" * 3_000_000)]
    assert compute_similarities(spark, pairs, 256) == [1.0, 0.0, 0.0, 1.0]
