"""Score texts against lexicons of words or stems, and mine such lexicons from labelled texts."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from tallyhouse.llm import arrays
from tallyhouse.sources.scratch import materialize

WHOLE_WORD = 0
STEM_LENGTHS = (WHOLE_WORD, 3, 4, 5, 6, 7)
# Distinct words are looked up once per chunk, so use larger chunks than elsewhere to amortize the cost.
CHUNK_BYTES = 4 << 20

_NON_ASCII_PUNCTUATION = "‘’“”«»…–—¡¿"

# Match strength reaches 1 when the terms make up this fraction of a text's words, with at least this many hits.
_FULL_SHARE, _FULL_HITS = 0.008, 2
# It also reaches 1 when any window of this many words has this many hits, regardless of the text's length.
_PASSAGE_WORDS, _PASSAGE_HITS = 200, 3

# A mined term must match mostly positive texts, with a log-likelihood ratio high enough to rule out chance.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 2.5


class Lexicon(NamedTuple):
    """A named set of lowercase terms: either whole words or their first ``stem_length`` characters."""

    name: str
    stem_length: int
    terms: tuple[str, ...]


class BagsOfWords:
    """A batch of texts tokenized into lowercase words."""

    def __init__(self, texts: pa.Array) -> None:
        words = arrays.split_words(
            texts, lower=True, separators=arrays.NON_ALPHANUMERIC_BYTES
        )
        word_data = np.frombuffer(
            words.data.translate(None, arrays.NON_ALPHANUMERIC_BYTES), np.uint8
        )
        encoded = (
            arrays.pack(word_data, arrays.offsets(words.ends - words.starts))
            .view(pa.string())
            .dictionary_encode()
        )
        self.n_words = np.diff(words.bounds)
        self._texts = np.repeat(np.arange(len(texts)), self.n_words)
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._terms = {
            WHOLE_WORD: pc.utf8_trim(
                pc.utf8_lower(encoded.dictionary), _NON_ASCII_PUNCTUATION
            )
        }

    def terms(self, stem_length: int) -> pa.Array:
        """Return the term for each distinct word, or null if the word is shorter than ``stem_length``."""
        if stem_length not in self._terms:
            stems = pc.utf8_slice_codeunits(self._terms[WHOLE_WORD], 0, stem_length)
            self._terms[stem_length] = pc.if_else(
                pc.equal(pc.utf8_length(stems), stem_length), stems, None
            )
        return self._terms[stem_length]

    def strength(self, lexicon: Lexicon) -> np.ndarray:
        """Return each text's match strength for all of the lexicon's terms combined; 1 is full strength."""
        text_ids, _, strengths = self._strengths(
            np.minimum(self._numbers(lexicon.stem_length, lexicon.terms), 0)
        )
        return np.bincount(text_ids, strengths, len(self.n_words))

    def marks(
        self, stem_length: int, terms: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and weight of each matching (text, term) pair.

        The weight is the match strength capped at 1 and squared, so an isolated occurrence contributes very little.
        """
        text_ids, term_ids, strengths = self._strengths(
            self._numbers(stem_length, terms)
        )
        return text_ids, term_ids, np.minimum(strengths, 1) ** 2

    def _numbers(self, stem_length: int, terms: Sequence[str] | pa.Array) -> np.ndarray:
        """Return the index in ``terms`` of each distinct word's term, or -1 if there is no match."""
        return (
            pc.index_in(self.terms(stem_length), pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )

    def _strengths(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = np.flatnonzero((term_ids >= 0)[self._codes])
        hits = np.sort(
            term_ids[self._codes[positions]].astype(np.int64) << 32 | positions
        )
        text_ids = self._texts[hits & 0xFFFFFFFF]
        starts = np.flatnonzero(arrays.group_start_mask(hits >> 32, text_ids))
        overall = np.diff(starts, append=len(hits)) / np.maximum(
            _FULL_SHARE * self.n_words[text_ids[starts]], _FULL_HITS
        )

        padded = hits + text_ids * _PASSAGE_WORDS
        peak_hits = np.maximum.reduceat(
            np.searchsorted(padded, padded + _PASSAGE_WORDS) - np.arange(len(hits)),
            starts,
        )
        return (
            text_ids[starts],
            hits[starts] >> 32,
            np.maximum(overall, (peak_hits - 1) / (_PASSAGE_HITS - 1)),
        )


def mine_lexicons(examples_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Mine up to ``max_terms`` terms that predict positive texts, grouped into whole-word and per-stem-length lexicons.

    ``examples_df`` must have a non-null ``text`` and a non-null ``label`` from 0 to 1. All rows are used.
    """
    stats_df = examples_df.mapInArrow(
        _aggregate_term_stats,
        "stem_length int, term string, positive float, marked float",
    )
    totals_df = stats_df.groupBy("stem_length", "term").agg(
        *(F.sum(name).alias(name) for name in ("positive", "marked"))
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    positive = F.round("positive", 3)
    matched = F.round("marked", 3)
    candidates_df = materialize(
        totals_df.filter(col("term").isNull() | (positive >= _MIN_PRECISION * matched))
    )

    corpus_totals = candidates_df.filter(col("term").isNull()).first()
    base_rate = (
        (corpus_totals["positive"] + 1) / (corpus_totals["marked"] + 2)
        if corpus_totals
        else 0.5
    )
    rate = (positive + base_rate) / (matched + 1)
    llr = positive * log(rate / base_rate) + (matched - positive) * log(
        (1 - rate) / (1 - base_rate)
    )
    significant_df = candidates_df.filter(
        col("term").isNotNull() & (rate > base_rate) & (llr >= _MIN_EVIDENCE)
    )
    top_terms = (
        significant_df.orderBy(llr.desc(), "stem_length", "term")
        .limit(max_terms)
        .collect()
    )
    return [
        Lexicon(f"mined stems of {length}" if length else "mined words", length, terms)
        for length in STEM_LENGTHS
        if (
            terms := tuple(
                row["term"] for row in top_terms if row["stem_length"] == length
            )
        )
    ]


def _aggregate_term_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each term's match weights per chunk, over positive texts and all texts. A null term holds chunk totals."""

    def build_batch(
        stem_length: int, terms: pa.Array, positive: np.ndarray, matched: np.ndarray
    ) -> pa.RecordBatch:
        sums = {
            "positive": np.asarray(positive, np.float32),
            "marked": np.asarray(matched, np.float32),
        }
        return pa.record_batch(
            {"stem_length": np.full(len(terms), stem_length, np.int32), "term": terms}
            | sums
        )

    for chunk in arrays.chunk_text_batches(batches, CHUNK_BYTES):
        bags, labels = BagsOfWords(chunk["text"]), chunk["label"].to_numpy()
        yield build_batch(
            WHOLE_WORD, pa.nulls(1, pa.string()), [labels.sum()], [len(labels)]
        )
        for stem_length in STEM_LENGTHS:
            terms = bags.terms(stem_length).unique().drop_null()
            text_ids, term_ids, weights = bags.marks(stem_length, terms)
            sums = (
                np.bincount(term_ids, values, len(terms))
                for values in (weights * labels[text_ids], weights)
            )
            yield build_batch(stem_length, terms, *sums)
