import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.llm.mixing import (
    allocate_with_caps,
    build_mix_blocks,
    permute,
    plan_mix,
)
from tallyhouse.sources.literal import create_dataframe
from tests.llm.corpora import split_words
from tests.support import assert_same_rows, collect_rows

SETTINGS = {
    "weights": (3, 1, 2),
    "total_share": 1.5,
    "max_epochs": 2,
    "block_words": 16,
    "shard_blocks": 40,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Create a corpus skewed towards one source, where each word encodes its document ID and position."""
    rng = random.Random(5)
    sources = rng.choices(["B", "a", "é", None], [6, 1, 1, 2], k=300)
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(70))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return create_dataframe(
        spark, [*rows, (300, None, "void")], "doc_id bigint, text string, source string"
    )


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_with_caps(Fraction(120), [3, 1, 2, 0], [10, 1000, 50, 99]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_with_caps(Fraction(120), [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(count):
    first, second = (
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1 << 40, 1 << 50)
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert count < 16 or (first != second).mean() > 0.5


def test_blocks_contain_exactly_the_planned_words(docs, at_scale):
    plan = plan_mix(docs, **SETTINGS)
    blocks = build_mix_blocks(plan, docs).collect()
    report = plan.documents.collect()
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in split_words(text)
    )

    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter({row.doc_id: row.taken for row in report})
    sizes, targets = (
        {row.source: row[name] for row in report} for name in ("source_size", "target")
    )
    source_order = ["B", "a", "void", "é", None]
    allocations = allocate_with_caps(
        Fraction(3, 2) * sum(sizes.values()),
        [3, 1, 2, 3, 1],
        [2 * sizes[source] for source in source_order],
    )
    for source, allocation in zip(source_order, allocations):
        source_blocks = [block for block in blocks if block.source == source]
        assert targets[source] == float(allocation) and sum(
            block.n_words for block in source_blocks
        ) == int(allocation)
        assert sum(block.n_words != 16 for block in source_blocks) <= 2
        occurrences = [
            word_counts[f"{row.doc_id}:{pos}"]
            for row in report
            if row.source == source
            for pos in range(row.size)
        ]
        assert not occurrences or (
            max(occurrences) - min(occurrences) <= 1 and max(occurrences) <= 2
        )

    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    blocks_per_shard = Counter(
        block.shard
        for block in blocks
        if block.source == "B" and block.shard < len(blocks) // 40
    )
    assert np.mean(list(blocks_per_shard.values())) / 40 == pytest.approx(
        targets["B"] / sum(targets.values()), abs=0.03
    )
    assert 1 < np.std(list(blocks_per_shard.values())) < 8


def test_plan_is_independent_of_partitioning_and_varies_by_seed(docs):
    spans = collect_rows(plan_mix(docs, **SETTINGS).spans)
    assert_same_rows(plan_mix(docs.repartition(7), **SETTINGS).spans, spans)
    assert set(collect_rows(plan_mix(docs, **SETTINGS, seed=1).spans)) != set(spans)


def test_includes_duplicate_and_null_ids_and_excludes_unweighted_sources(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "c\nd", "x"), (2, "e", "y")]
    docs = create_dataframe(spark, rows, "doc_id bigint, text string, source string")
    plan = plan_mix(docs, {"x": 1})
    assert_same_rows(
        plan.documents.select("doc_id", "taken"), [(1, 2), (1, 2), (None, 2), (2, 0)]
    )
    assert sorted(build_mix_blocks(plan, docs).first().texts) == ["a b", "a b", "c\nd"]
