import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import size

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, mark_contamination
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import changed_settings
from tallyhouse.sources.literal import create_dataframe
from tests.llm.corpora import random_words, documents, fold_case
from tests.support import assert_same_rows, get_physical_plan, collect_values


def make_benchmark(spark, items):
    return create_dataframe(spark, items, "item_id bigint, text string")


def brute_force_contamination(rows, items, width):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text))

    ngrams = [
        (item_id, words[start : start + width])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - width + 1, 1))
    ]
    for doc_id, text in rows:
        words = tokenize(text)
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in ngrams
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
        ]
        matched_positions = {
            start + offset for _, start, length in matches for offset in range(length)
        }
        yield doc_id, len(words), len(matched_positions), sorted(
            {item_id for item_id, _, _ in matches} - {None}
        ), bool(matches)


@pytest.mark.parametrize(("width", "broadcast_limit"), [(10, "10m"), (5, "-1")])
def test_contamination_matches_brute_force(spark, width, broadcast_limit):
    rng = random.Random(width)
    sources = [random_words(rng, length) for length in (*range(1, 13), 30, 30)] + [
        random_words(rng, 25, 2),
        ["la"] * 12,
    ]
    items = [
        *enumerate(map(" ".join, sources)),
        (50, None),
        (51, "?!"),
        (None, "no id at all"),
        (12, " ".join(sources[13])),
    ]
    texts = [random_words(rng, 150, vocabulary=2) for _ in range(10)] + [
        ["la"] * 40,
        ["No", "ID", "at", "all"],
    ]
    for source in sources * 8:
        start = rng.choice([0, 0, rng.randrange(len(source))])
        excerpt = source[start : start + rng.choice([width - 1, width, 30])]
        texts.append(
            random_words(rng, rng.randrange(8))
            + excerpt
            + random_words(rng, rng.randrange(3))
        )
    rows = list(
        enumerate(
            "".join(word + rng.choice([" ", ",\n", "_"]) for word in text)
            for text in texts
        )
    )
    rows += [rows[10], (None, rows[10][1]), (10, "clean"), (900, None), (901, "")]

    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        marked_df = mark_contamination(
            documents(spark, rows), make_benchmark(spark, items), width
        )
    assert_same_rows(
        marked_df.drop("text"), brute_force_contamination(rows, items, width)
    )


def test_case_folds_only_ascii_and_uses_no_python_udfs(spark):
    docs = documents(spark, [(1, "ÉTÉ CHAUD"), (2, "éTé, CHAUD!"), (3, None)])
    with mock.patch.object(
        decontamination, "materialize", wraps=decontamination.materialize
    ) as materialize_spy:
        clean_df = drop_contaminated(docs, make_benchmark(spark, [(1, "été chaud")]))
    assert sorted(collect_values(clean_df, "doc_id")) == [1, 3]
    for df in [clean_df, *(call.args[0] for call in materialize_spy.call_args_list)]:
        assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))


def test_ngrams_shared_by_benchmark_items_do_not_cause_join_fanout(spark):
    prefix = (
        "the following are multiple choice questions with answers about many subjects"
    )
    docs = documents(
        spark,
        [(doc_id, f"{prefix} page{doc_id}") for doc_id in range(400)]
        + [(400, "clean")],
    )
    items = make_benchmark(
        spark, [(item_id, f"{prefix} item{item_id}") for item_id in range(300)]
    )
    join_row_counts = []

    def lookup_join_spy(*args, **kwargs):
        joined_df = lookup_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    with mock.patch.object(decontamination, "lookup_join", lookup_join_spy):
        marked_df = mark_contamination(
            docs, items, describe_items=lambda item_ids: {"n_items": size(item_ids)}
        )
    assert_same_rows(marked_df.select("n_hit", "n_items"), [(11, 300)] * 400 + [(0, 0)])
    assert max(join_row_counts) <= 3 * 400


def test_empty_benchmark_produces_no_matches(spark):
    marked_df = mark_contamination(
        documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert_same_rows(marked_df, [(1, "a b", 2, 0, [], False)])
