"""Clustering short texts with a mixture of multinomials, fitted by expectation-maximisation (EM).

Each text has one theme, and draws each word either from that theme or from a shared background
distribution. This fits very short texts far better than models that mix themes within a text.

Feature hashing maps every word to one of a fixed number of buckets, so no word is dropped and the
model size is bounded regardless of vocabulary size. Each iteration is one pass over the texts, in
which every task sums the expected counts for its partition. Only the model is collected.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, struct, transform

from feedlens.session import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SMOOTHING = 0.01


@dataclass(frozen=True)
class ThemeModel:
    """Mixture parameters, indexed by hash bucket in `slots` (rows) and by theme (columns)."""

    width: int
    slots: np.ndarray
    at_large: np.ndarray
    word_counts: np.ndarray
    text_counts: np.ndarray

    def theme_of(self, words_col: str) -> Column:
        """Predict the 0-based theme of a word array, or null if all its words are unknown."""

        @arrow_udf("int")
        def predict_theme(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for log_probs, text_idx, _ in self._evidence(batches):
                unknown = np.bincount(text_idx, minlength=len(log_probs)) == 0
                yield pa.array(log_probs.argmax(axis=1), pa.int32(), mask=unknown)

        return predict_theme(_hash_words(words_col, self.width))

    def typical_words(
        self, texts: DataFrame, words_col: str, num_words: int
    ) -> list[list[str]]:
        """Return, per theme, the most frequent word in each of its most distinctive buckets."""
        word_probs = self._in_theme()
        kl_terms = word_probs * np.log(word_probs / self.at_large)
        top_buckets = self.slots[
            np.argsort(-kl_terms, axis=0, kind="stable")[:num_words]
        ]
        bucket = _hash_word(col("word"), self.width)
        candidates = texts.select(explode(words_col).alias("word")).filter(
            bucket.isin(top_buckets.ravel().tolist())
        )
        most_frequent = F.min(struct(-col("count"), "word"))["word"]
        word_by_bucket = dict(
            candidates.groupBy("word")
            .count()
            .groupBy(bucket)
            .agg(most_frequent)
            .collect()
        )
        return [
            [word_by_bucket[bucket_id] for bucket_id in theme]
            for theme in top_buckets.T.tolist()
        ]

    def improved(self, texts: DataFrame) -> tuple["ThemeModel", float]:
        """Run one EM iteration on a DataFrame whose only column holds arrays of hash buckets.

        Returns the updated model and the log likelihood under the current model.
        """
        theme_cols = [f"theme_{i}" for i in range(len(self.text_counts))]

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # The two rows after the last bucket accumulate text counts and log likelihoods.
            counts = np.zeros((len(self.slots) + 2, len(theme_cols)))
            for log_probs, text_idx, row_idx in self._evidence(
                batch.column(0) for batch in batches
            ):
                log_likelihoods = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
                posteriors = np.exp(log_probs - log_likelihoods)
                counts[:-2] += _scatter_add(
                    row_idx, posteriors, text_idx, len(self.slots)
                )
                counts[-2:] += posteriors.sum(axis=0), (
                    posteriors * log_likelihoods
                ).sum(axis=0)
            nonzero_rows = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *counts[nonzero_rows].T], ["row", *theme_cols]
            )

        schema = ", ".join(["row long", *(f"{name} double" for name in theme_cols)])
        totals = (
            texts.mapInArrow(compute_expected_counts, schema)
            .groupBy("row")
            .sum(*theme_cols)
            .toArrow()
        )
        counts = np.zeros((len(self.slots) + 2, len(theme_cols)))
        counts[totals["row"].to_numpy()] = np.column_stack(totals.columns[1:])
        word_probs = self._in_theme()
        word_counts = counts[:-2] * word_probs / (word_probs + self.at_large)
        return (
            replace(self, word_counts=word_counts, text_counts=counts[-2]),
            counts[-1].sum(),
        )

    def _in_theme(self) -> np.ndarray:
        counts = self.word_counts + _SMOOTHING
        return counts / counts.sum(axis=0)

    def _evidence(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per batch, the joint log probability of each text and theme.

        Each result also holds the text index and model row index of every known word.
        """
        row_by_bucket = np.full(self.width, -1)
        row_by_bucket[self.slots] = np.arange(len(self.slots))
        word_log_probs = np.log((self._in_theme() + self.at_large) / 2)
        log_priors = np.log((self.text_counts + 1) / (self.text_counts + 1).sum())
        for texts in batches:
            row_idx = row_by_bucket[pc.list_flatten(texts).to_numpy()]
            text_idx = pc.list_parent_indices(texts).to_numpy()[row_idx >= 0]
            row_idx = row_idx[row_idx >= 0]
            yield _scatter_add(
                text_idx, word_log_probs, row_idx, len(texts)
            ) + log_priors, text_idx, row_idx


def fit_themes(
    texts: DataFrame,
    words_col: str,
    num_themes: int,
    num_buckets: int = 2**18,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> ThemeModel:
    """Fit a model to the distinct word arrays.

    Stops when an iteration improves the log likelihood by less than `tolerance` nats per word.
    """
    hashed = texts.select(_hash_words(words_col, num_buckets).alias("slots")).distinct()
    with cached(hashed):
        bucket_counts = (
            hashed.select(explode("slots").alias("slot")).groupBy("slot").count()
        )
        buckets, counts = (
            column.to_numpy()
            for column in bucket_counts.toArrow().sort_by("slot").columns
        )
        counts = counts[:, None]
        initial_counts = counts * np.random.default_rng(seed).exponential(
            size=(len(buckets), num_themes)
        )
        model = ThemeModel(
            num_buckets,
            buckets,
            counts / counts.sum(),
            initial_counts,
            np.ones(num_themes),
        )
        prev_log_likelihood, gain = -inf, inf
        while len(buckets) and gain >= tolerance * counts.sum():
            model, log_likelihood = model.improved(hashed.filter(F.size("slots") > 0))
            prev_log_likelihood, gain = (
                log_likelihood,
                log_likelihood - prev_log_likelihood,
            )
    return model


def _hash_word(word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word), lit(num_buckets))


def _hash_words(words_col: str, num_buckets: int) -> Column:
    return transform(words_col, lambda word: _hash_word(word, num_buckets))


def _scatter_add(
    dst_idx: np.ndarray, values: np.ndarray, src_idx: np.ndarray, size: int
) -> np.ndarray:
    """Add row `src_idx[i]` of `values` to row `dst_idx[i]` of a result with `size` rows."""
    dst_idx, src_idx = dst_idx.astype(np.intp), src_idx.astype(np.intp)
    sums = [
        np.bincount(dst_idx, column[src_idx], size)
        for column in np.ascontiguousarray(values.T)
    ]
    return np.array(sums, dtype=float).T
