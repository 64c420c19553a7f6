"""Score documents for toxicity with a classifier trained by weak supervision.

1. Labeling functions (lexicons and regex patterns) vote on every document in the corpus. Some are built in. If labels
   are provided, more lexicons are mined from all labeled documents to cover other languages and jargon.
2. A generative label model estimates the accuracies and correlations of the labeling functions from their votes on
   the full corpus, and converts each document's votes into a toxicity probability.
3. A logistic regression is fitted to these soft labels on a sample of at most ``sample_size`` documents. Its features
   are the activation strength of each labeling function plus individual words and stems, so it also detects toxic
   documents on which no labeling function fires.

Scores depend only on the model and the text.
"""

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tallyhouse.functions.columns import unique_column_name
from tallyhouse.llm import arrays
from tallyhouse.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_doc_key,
    text_or_empty,
)
from tallyhouse.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyhouse.llm.lexicons import (
    CHUNK_BYTES,
    STEM_LENGTHS,
    BagsOfWords,
    Lexicon,
    mine_lexicons,
)
from tallyhouse.llm.voters import LabelingFunctions
from tallyhouse.operators.narrowing import possible_matches
from tallyhouse.sources.literal import create_dataframe
from tallyhouse.sources.scratch import materialize, scratch_scope

_log = logging.getLogger(__name__)

THRESHOLD = 0.3
SAMPLE_SIZE = 20_000
MAX_TERMS = 4_000
# Votes are aggregated by bitmask. This bounds the bitmasks collected to the driver, regardless of corpus size.
MAX_VOTERS = 20

# Maximum fraction of the sample allocated to documents with at least one vote, which are usually far rarer.
_VOTED_SAMPLE_FRACTION = 0.25
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class ToxicityModel(NamedTuple):
    """A picklable model: the labeling functions, the label model, and the classifier's vocabulary and weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: tuple[Lexicon, ...]
    weights: np.ndarray

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability that ``text`` is toxic. Null text is scored as an empty string."""
        voters, _, vocabulary, weights = self

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            feature_chunks = (
                _extract_features(texts[rows], voters, vocabulary)
                for rows in arrays.slice_by_bytes(texts, CHUNK_BYTES)
            )
            return pa.array(
                sigmoid(
                    np.concatenate(
                        [features.times(weights) for features in feature_chunks]
                    )
                )
            )

        # Mark the UDF nondeterministic so Spark doesn't evaluate it twice when a filter also uses the score.
        return docs.withColumn(
            output_col, score_texts.asNondeterministic()(text_or_empty())
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep the documents that score below the threshold."""
        score_col = unique_column_name(docs, "_score")
        return (
            self.score(docs, score_col)
            .filter(col(score_col) < threshold)
            .drop(score_col)
        )


@scratch_scope()
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: LabelingFunctions = LabelingFunctions(),
    sample_size: int = SAMPLE_SIZE,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on a corpus, with optional ``labels`` (``doc_id`` and ``toxic``, 0 or 1) for any subset of it.

    Label rows containing nulls are ignored, and multiple labels for one ID are averaged. Only the classifier is fitted
    on a sample; lexicons and the label model use every row. Mining keeps the ``max_terms`` best-supported terms.
    """
    if not 0 < len(voters.names()) <= MAX_VOTERS - len(STEM_LENGTHS):
        raise ValueError(
            f"There must be from 1 to {MAX_VOTERS - len(STEM_LENGTHS)} voters besides the mined ones."
        )
    texts = select_with_doc_key(docs, text_or_empty().alias("text"))
    if labels is None:
        labels = create_dataframe(docs.sparkSession, [], "doc_id bigint, label double")
    else:
        labels = labels.select("doc_id", col("toxic").cast("double")).dropna()
        labels = materialize(
            labels.groupBy("doc_id").agg(F.round(avg("toxic"), 1).alias("label"))
        )
        examples = (
            possible_matches(texts, labels, "doc_id")
            .join(labels, "doc_id")
            .select("text", "label")
        )
        voters = voters._replace(
            lexicons=(*voters.lexicons, *mine_lexicons(examples, max_terms))
        )

    votes = materialize(
        texts.mapInArrow(
            partial(_apply_labeling_functions, voters=voters),
            f"{DOC_KEY_SCHEMA}, pattern bigint",
        )
    )
    pattern_counts = (
        votes.groupBy("doc_id", "pattern").count().join(labels, "doc_id", "left")
    )
    pattern_counts = (
        pattern_counts.groupBy("pattern", "label").agg(F.sum("count")).toArrow()
    )
    sorted_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in sorted_counts.columns
    )
    label_model = fit_label_model(_unpack_votes(patterns, voters), counts, known_labels)

    sample = _draw_training_sample(texts, votes, voters, label_model, sample_size)
    vocabulary = tuple(mine_lexicons(sample, max_terms))
    return ToxicityModel(
        voters,
        label_model,
        vocabulary,
        _fit_classifier(sample, voters, vocabulary, label_model),
    )


def _apply_labeling_functions(
    batches: Iterable[pa.RecordBatch], voters: LabelingFunctions
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_text_batches(batches, CHUNK_BYTES):
        votes = voters.strengths(chunk["text"], BagsOfWords(chunk["text"])) >= 1
        yield chunk.select(DOC_KEY).append_column(
            "pattern", pa.array(votes @ (1 << np.arange(votes.shape[1])))
        )


def _unpack_votes(patterns: np.ndarray, voters: LabelingFunctions) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(voters.names())) & 1).astype(bool)


def _draw_training_sample(
    texts: DataFrame,
    votes: DataFrame,
    voters: LabelingFunctions,
    label_model: LabelModel,
    sample_size: int,
) -> DataFrame:
    """Sample distinct texts by hash, adding the posterior as ``label`` and a ``weight`` normalized to a mean of 1.

    The sample is stratified by whether a text has a vote. The weights restore each stratum's share of the corpus.
    """
    has_vote, strata = col("pattern") != 0, []
    for stratum, fraction in (
        (votes.filter(has_vote), _VOTED_SAMPLE_FRACTION),
        (votes.filter(~has_vote), 1 - _VOTED_SAMPLE_FRACTION),
    ):
        distinct = stratum.select("text_hash", "pattern").distinct()
        stratum_sample = (
            distinct.orderBy("text_hash").limit(int(sample_size * fraction)).toArrow()
        )
        stratum_weights = np.full(
            len(stratum_sample), stratum.count() / max(len(stratum_sample), 1)
        )
        strata.append(stratum_sample.append_column("weight", pa.array(stratum_weights)))
    hashes, patterns, weights = (
        column.to_numpy() for column in pa.concat_tables(strata).columns
    )
    labels = label_model.posterior(_unpack_votes(patterns, voters))
    sample_labels = pa.table(
        {
            "text_hash": hashes,
            "label": labels,
            "weight": weights * len(weights) / max(weights.sum(), 1),
        }
    )
    sample = texts.join(
        broadcast(texts.sparkSession.createDataFrame(sample_labels)), "text_hash"
    )
    return materialize(sample.drop("doc_id").distinct())


def _extract_features(
    texts: pa.Array, voters: LabelingFunctions, vocabulary: tuple[Lexicon, ...]
) -> _SparseFeatures:
    """Build an intercept, three piecewise-linear strength features per labeling function and vocabulary lexicon, and term features."""
    bags = BagsOfWords(texts)
    strengths = voters._replace(lexicons=voters.lexicons + vocabulary).strengths(
        texts, bags
    )
    segments = [np.clip(2 * strengths - knot, 0, 1) for knot in range(3)]
    dense = np.column_stack([np.ones(len(texts)), *segments])
    blocks = [(*np.nonzero(dense), dense[dense != 0])]
    num_features = dense.shape[1]
    for lexicon in vocabulary:
        rows, term_ids, values = bags.marks(lexicon.stem_length, lexicon.terms)
        blocks.append((rows, num_features + term_ids, values / len(vocabulary)))
        num_features += len(lexicon.terms)
    return _SparseFeatures(
        *map(np.concatenate, zip(*blocks)), (len(texts), num_features)
    )


def _fit_classifier(
    sample: DataFrame,
    voters: LabelingFunctions,
    vocabulary: tuple[Lexicon, ...],
    label_model: LabelModel,
) -> np.ndarray:
    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches, CHUNK_BYTES):
            rows, columns, values, _ = _extract_features(
                chunk["text"], voters, vocabulary
            )
            order = np.argsort(rows, kind="stable")
            offsets = arrays.offsets(np.bincount(rows))
            yield (
                chunk.select(["text_hash", "label", "weight"])
                .append_column("entries", pa.array(np.diff(offsets)))
                .append_column(
                    "columns", arrays.pack(columns[order].astype(np.int32), offsets)
                )
                .append_column(
                    "values", arrays.pack(values[order].astype(np.float32), offsets)
                )
            )

    schema = "text_hash bigint, label double, weight double, entries bigint, columns binary, values binary"
    table = sample.mapInArrow(featurize, schema).toArrow().sort_by("text_hash")
    prior = np.zeros(_extract_features(pa.array([""]), voters, vocabulary).shape[1])
    prior[0] = np.log(label_model.prevalence / (1 - label_model.prevalence))
    if not len(table):
        return prior
    features = _SparseFeatures(
        np.repeat(np.arange(len(table)), table["entries"].to_numpy()),
        arrays.unpack(table["columns"], np.int32).astype(np.intp),
        arrays.unpack(table["values"], np.float32),
        (len(table), len(prior)),
    )
    return _fit_logistic_regression(
        features, table["label"].to_numpy(), table["weight"].to_numpy(), prior
    )


def _fit_logistic_regression(
    features: _SparseFeatures,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Minimize soft-label cross-entropy plus an L2 penalty centered on the prior weights, using Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        cross_entropy = sample_weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return cross_entropy + _L2_PENALTY / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = features.transposed_times(
            sample_weights * (probs - labels)
        ) + _L2_PENALTY * (weights - prior)
        if np.abs(gradient).max() < 1e-2:
            return weights
        step = _newton_step(features, sample_weights * probs * (1 - probs), gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    _log.warning(
        "The toxicity classifier is still changing after %d steps.", _MAX_NEWTON_STEPS
    )
    return weights


def _newton_step(
    features: _SparseFeatures, curvatures: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Approximate the Newton step with the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (squared_norm := residual @ residual) > 1e-2 * (gradient @ gradient):
        hessian_product = (
            features.transposed_times(curvatures * features.times(direction))
            + _L2_PENALTY * direction
        )
        step_size = squared_norm / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / squared_norm * direction
    return step
