import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import neighbourhoods
from tallyhouse.llm.edit_distance import decode_code_points, within_edit_distance
from tallyhouse.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import documents, apply_random_edits
from tests.support import assert_same_rows, levenshtein, collect_values


@pytest.mark.parametrize("max_edits", [0, 1, 3, 15])
def test_banded_edit_distance_matches_full_levenshtein(max_edits):
    rng, texts = random.Random(max_edits), []
    for _ in range(1500):
        alphabet = rng.choice(["a", "ab", "abcdefgé😀\0"])
        original = rng.choices(alphabet, k=rng.choice([0, 1, 5, 20, 70]))
        texts += [
            "".join(original),
            "".join(
                apply_random_edits(
                    rng, original, rng.randrange(2 * max_edits + 3), alphabet + "z"
                )
            ),
        ]
    left_indices = np.arange(0, len(texts), 2)
    is_match = within_edit_distance(
        decode_code_points(pa.chunked_array([texts])),
        left_indices,
        left_indices + 1,
        max_edits,
    )
    assert is_match.tolist() == [
        levenshtein(texts[i], texts[i + 1]) <= max_edits for i in left_indices
    ]


def brute_force_line_dedup(rows, max_edits, min_chars):
    def is_near_duplicate(left, right):
        is_candidate = (
            min(len(left), len(right)) >= min_chars
            and abs(len(left) - len(right)) <= max_edits
        )
        return is_candidate and levenshtein(left, right) <= max_edits

    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines, n_lines = [], 0
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if not stripped or not (
                stripped in seen
                or any(is_near_duplicate(stripped, other) for other in seen)
            ):
                retained_lines.append(line)
            seen.add(stripped)
            n_lines += bool(stripped)
        yield doc_id, "\n".join(retained_lines), n_lines, text.count("\n") + 1 - len(
            retained_lines
        )


def assert_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    alphabet = "abcdé語"
    originals = [
        rng.choices(alphabet, k=length)
        for length in (3, min_chars, min_chars + 1, 21, 30, 45)
    ] + ["ab" * 9]
    lines = [
        "".join(
            apply_random_edits(rng, rng.choice(originals), rng.randrange(6), alphabet)
        )
        for _ in range(330)
    ]
    lines += ["", " ", f" {lines[0]}\r"] * 5
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[i::80]))
        for i, doc_id in enumerate(rng.sample(range(-9, 500), 80))
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), max_edits, min_chars),
        brute_force_line_dedup(rows, max_edits, min_chars),
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (1, 2), (3, 12)])
def test_line_dedup_matches_brute_force(spark, max_edits, min_chars):
    assert_matches_brute_force(spark, max_edits, min_chars)


def test_splitting_large_neighbourhoods_preserves_matches(
    spark, at_scale, small_blocks
):
    assert_matches_brute_force(spark, 2, 8)


def test_shared_prefix_alone_does_not_trigger_tiled_comparison(spark, small_blocks):
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            f"The very same words open every one of these lines: {rng.randbytes(24).hex()}",
        )
        for doc_id in range(300)
    ]
    with mock.patch.object(
        neighbourhoods, "_tiles", wraps=neighbourhoods._tiles
    ) as tiles_spy:
        deduplicated_df = remove_repeated_lines(
            documents(spark, [*rows, (300, f"{rows[7][1][:60]}x{rows[7][1][61:-1]}")])
        )
    assert collect_values(deduplicated_df.filter("n_removed > 0"), "doc_id") == [300]
    assert {
        doc_id
        for call in tiles_spy.call_args_list
        for doc_id in collect_values(call.args[1], "item.doc_id")
    } <= {7, 300}


def test_deduplicates_lines_that_differ_only_in_a_counter(spark, small_blocks):
    rng = random.Random(3)
    rows = [
        (doc_id, f"This page had {rng.randrange(10 ** rng.randrange(1, 9))} visitors")
        for doc_id in range(120)
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), 3, 12),
        brute_force_line_dedup(rows, 3, 12),
    )


def test_long_lines_are_compared_without_truncation(spark):
    line = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    rows = [
        (1, line),
        (2, f"x{line[1:100_000]}{line[100_001:]}y"),
        (3, f"{line[:-4]}zzzz"),
    ]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "n_removed"),
        [(1, 0), (2, 1), (3, 0)],
    )


def test_drops_documents_emptied_by_dedup_and_updates_n_chars(spark):
    rows = [
        (1, "a\nb\na"),
        (1, "a\nb\na"),
        (2, "b\n\na"),
        (3, "b\nc"),
        (4, ""),
        (5, None),
        (None, "a\na"),
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    expected = [
        (1, "a\nb", 3),
        (1, "a\nb", 3),
        (3, "c", 1),
        (4, "", 0),
        (5, None, None),
        (None, "a\na", 3),
    ]
    assert_same_rows(drop_repeated_lines(docs), expected)
