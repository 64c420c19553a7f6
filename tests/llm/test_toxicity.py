"""The abusive texts in this module are synthetic test data."""

import pickle
import random

import numpy as np
import pytest

from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.toxicity import THRESHOLD, fit_toxicity_model
from tallyhouse.sources.literal import create_dataframe
from tests.llm.corpora import random_words, documents
from tests.support import collect_rows, collect_values


def make_corpus(toxic_words: list[str]) -> list[tuple[int, str]]:
    """Generate a corpus in which every eighth document contains three words sampled from `toxic_words`."""
    rng, rows = random.Random(6), []
    for doc_id in range(800):
        words = random_words(rng, rng.randrange(30, 200)) + rng.choices(
            toxic_words, k=3 * (doc_id % 8 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.15
    recall = np.array([0.8, 0.6, 0.5, 0.7, 0.6])
    false_positive_rates = np.array([0.01, 0.05, 0.002, 0.02, 0.03])
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], recall, false_positive_rates
    )
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.prevalence == pytest.approx(0.15, abs=0.01)
    assert model.recall[:5] == pytest.approx(recall, abs=0.04)
    assert model.precision == pytest.approx(
        [true_labels[positive_mask].mean() for positive_mask in votes.T], abs=0.04
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 0, 1, 0, 0]], bool)
    )
    assert correlated_posterior < 0.3 and independent_posterior > 0.8


def test_learns_unknown_stem_from_partially_labeled_sample(spark, at_scale):
    rows = make_corpus([f"Grümp{suffix}" for suffix in range(60)])
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (5000, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, rows),
        create_dataframe(spark, labels, "doc_id bigint, toxic int"),
        sample_size=300,
    )
    non_toxic_ids = collect_values(
        model.drop_toxic(documents(spark, rows[300:])), "doc_id"
    )
    assert sorted(non_toxic_ids) == [doc_id for doc_id in range(300, 800) if doc_id % 8]


def test_builtin_labeling_functions_need_no_labels_and_score_depends_only_on_text(
    spark,
):
    rows = make_corpus(["idiot", "stupid", "scum", "LOSER!", "worthless"])
    model = pickle.loads(pickle.dumps(fit_toxicity_model(documents(spark, rows))))
    texts = [
        "what a stupid, worthless idiot",
        "please take out the trash before you leave for the day",
        "",
        None,
    ]
    scores = collect_rows(
        model.score(documents(spark, enumerate(texts * 2))).sort("doc_id"), "score"
    )
    assert [score >= THRESHOLD for (score,) in scores[:4]] == [
        True,
        False,
        False,
        False,
    ]
    assert scores[:4] == scores[4:] and scores[2] == scores[3]
