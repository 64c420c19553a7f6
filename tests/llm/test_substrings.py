import random

import pytest

from tallyhouse.llm import substrings
from tallyhouse.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpora import random_words, documents, apply_random_edits, split_words
from tests.support import assert_same_rows, collect_rows


def brute_force_substring_dedup(rows, width):
    def get_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width):
    result = collect_rows(
        remove_repeats(documents(spark, rows), width),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    assert_same_rows(
        [(*row[:3], split_words(row[3])) for row in result],
        brute_force_substring_dedup(rows, width),
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_substring_dedup_matches_brute_force(spark, at_scale, width):
    rng = random.Random(width)
    passage, texts = random_words(rng, 60), []
    for _ in range(150):
        start = rng.randrange(40)
        length = rng.choice([width - 1, width, width + 1, 20])
        texts.append(
            random_words(rng, rng.randrange(9))
            + passage[start : start + length]
            + random_words(rng, rng.randrange(9))
        )
    texts += [apply_random_edits(rng, passage, 2, ["x"]) for _ in range(30)] + [
        random_words(rng, 200, vocabulary=2) for _ in range(30)
    ]
    rows = [
        (
            rng.randrange(-50, 400),
            "".join(word + rng.choice([" ", "\n", " \t"]) for word in text),
        )
        for text in texts
    ]
    assert_matches_brute_force(
        spark, [*rows, *rows[:5], (None, rows[160][1]), (7, None), (8, "")], width
    )


def test_finds_repeated_ngram_at_every_block_offset(spark):
    rng, texts = random.Random(1), []
    for offset in range(15):
        for length in (12, 13):
            shared_words = random_words(rng, length)
            texts += [
                " ".join(random_words(rng, offset) + shared_words),
                " ".join(shared_words + random_words(rng, 3)),
            ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 13)


def test_repeats_report_source_id_and_removal_preserves_line_breaks(spark):
    docs = documents(
        spark,
        [
            (1, "a b c d e"),
            (2, "p q r"),
            (3, "x  y a b c d\nz p q r"),
            (4, "a b c a b c"),
        ],
    )
    repeats = find_repeats(docs, 3).select(
        "doc_id", "first_word", "n_words", "source_id"
    )
    assert_same_rows(repeats, [(3, 2, 4, 1), (3, 7, 3, 2), (4, 0, 3, 1), (4, 3, 3, 1)])
    assert dict(collect_rows(remove_repeats(docs, 3), "doc_id", "text")) == {
        1: "a b c d e",
        2: "p q r",
        3: "x  y\nz",
        4: "",
    }


def test_duplicate_rows_exceeding_shard_size_are_searched_once(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_BYTES", 100)
    docs = documents(spark, [(1, "a b c")] + [(2, "a b c d")] * 200)
    assert find_repeats(docs, 3).count() == 1
    assert (
        collect_rows(remove_repeats(docs, 3).filter("doc_id = 2"), "text")
        == [("d",)] * 200
    )
