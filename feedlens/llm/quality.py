"""Score document quality with weak supervision, combining rule votes in a label model.

No labels are needed. Each rule votes good or junk on a document, or abstains. Expectation-
maximisation (Dawid and Skene, 1979) uses the agreement between rules to estimate each rule's
accuracy on good and junk documents. A document's quality is the posterior probability that it is
good, so a single unreliable rule cannot reject it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, lit, try_divide, when

from feedlens.llm import arrays
from feedlens.llm.logistic import sigmoid
from feedlens.llm.steps import (
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    materialise,
)
from feedlens.llm.words import hash_windows, split_lines, split_words, verbatim_alphabet

GOOD, ABSTAIN, JUNK = 1, 0, -1

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_alpha_words",
    "n_marked_words",
    "n_distinct_words",
    "n_top_word",
)

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5

# Pseudocounts that give each rule a prior accuracy of 70%.
_PRIOR_RIGHT, _PRIOR_WRONG = 1.4, 0.6
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class Rule:
    """A labelling function based on the ratio `part / whole` of two `COUNT_COLUMNS`.

    Votes good at or below `good`, junk at or above `junk`, and abstains in between. If `junk` is
    below `good`, the comparisons are reversed and low ratios are junk. Abstains if `whole` is 0.
    """

    name: str
    part: str
    whole: str
    good: float
    junk: float

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        if self.junk < self.good:
            is_junk = ratio <= self.junk
            is_good = ratio >= self.good
        else:
            is_junk = ratio >= self.junk
            is_good = ratio <= self.good
        return when(is_junk, JUNK).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.02, junk=0.1),
    Rule("capitals", "n_capitals", "n_letters", good=0.2, junk=0.4),
    Rule("few_letters", "n_letters", "word_chars", good=0.9, junk=0.8),
    Rule("words_without_letters", "n_alpha_words", "n_words", good=0.95, junk=0.8),
    Rule("punctuation", "n_marked_words", "n_words", good=0.3, junk=0.5),
    Rule("long_words", "word_chars", "n_words", good=10, junk=15),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, junk=0.3),
    Rule("repeated_passages", "n_repeat_words", "n_words", good=0.1, junk=0.2),
    Rule("small_vocabulary", "n_distinct_words", "n_words", good=0.4, junk=0.15),
    Rule("dominant_word", "n_top_word", "n_words", good=0.15, junk=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy on each class."""

    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-odds weights of good and junk votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_junk)),
            np.log((1 - self.right_on_good) / self.right_on_junk),
        )


def judge_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `text_counts` plus `base_failed`, `kept`, `quality` and `objections`.

    `base_failed` flags texts with fewer than 10 words, or with over 20% of their words in repeated
    passages. A text is `kept` unless it is flagged or its `quality` is below `threshold`.
    `objections` lists the rules that voted junk. The model is fitted on the votes for all texts of
    at least 10 words. Null is treated as empty and fails; duplicate rows are counted and scored
    separately.
    """
    counts = materialise(text_counts(docs))
    too_short = col("n_words") < 10
    votes = array(*(rule.vote() for rule in rules)).alias("votes")
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of corpus size.
    patterns = counts.filter(~too_short).groupBy(votes).count().collect()
    patterns.sort()
    model = fit_label_model(
        np.array([votes for votes, _ in patterns]).reshape(-1, len(rules)),
        np.array([count for _, count in patterns]),
    )
    log_odds, good_weights, junk_weights = model.log_odds()
    for rule, good_weight, junk_weight in zip(
        rules, good_weights.tolist(), junk_weights.tolist()
    ):
        log_odds += lit([junk_weight, 0.0, good_weight])[rule.vote() - JUNK]
    quality = 1 / (1 + exp(-log_odds))
    base_failed = too_short | (100 * col("n_repeat_words") > 20 * col("n_words"))
    failed_rules = array(*(when(rule.vote() == JUNK, rule.name) for rule in rules))
    return counts.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= threshold),
            "quality": quality,
            "objections": array_compact(failed_rules),
        }
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model on `votes` patterns (one column per rule) and their document `counts`.

    Assumes votes are conditionally independent given the true label and abstentions are
    uninformative. EM is initialised by labelling a document good only if no rule votes junk, which
    also determines which latent class is the good one.
    """
    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    p_good = 1.0 - voted_junk.any(axis=1)

    def estimate_accuracy(
        doc_counts: np.ndarray, correct: np.ndarray, incorrect: np.ndarray
    ) -> np.ndarray:
        hits = doc_counts @ correct + _PRIOR_RIGHT
        misses = doc_counts @ incorrect + _PRIOR_WRONG
        return hits / (hits + misses)

    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * p_good
        junk_counts = counts * (1 - p_good)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            estimate_accuracy(good_counts, voted_good, voted_junk),
            estimate_accuracy(junk_counts, voted_junk, voted_good),
        )
        prior_log_odds, good_weights, junk_weights = model.log_odds()
        prev_p_good = p_good
        p_good = sigmoid(
            prior_log_odds + voted_good @ good_weights + voted_junk @ junk_weights
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            return model
    raise ArithmeticError(
        f"The label model has not converged in {_MAX_ITERATIONS} iterations."
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `COUNT_COLUMNS` for each full text, splitting words on ASCII whitespace.

    `n_lines` counts lines with at least one word, and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts words covered by a repeated 5-gram. `n_marked_words` counts words
    ending in a non-alphanumeric character. `n_top_word` is the count of the most frequent word.
    """

    def compute_counts(batches: Batches) -> Iterator[Columns]:
        alphabet = verbatim_alphabet()
        characters = np.append(
            np.arange(len(alphabet), dtype=np.uint32).view("U1"), "\0"
        )
        char_classes = {
            "n_symbols": np.isin(
                characters.view(np.uint32), [ord(symbol) for symbol in _SYMBOLS]
            ),
            "n_letters": np.strings.isalpha(characters),
            "n_capitals": np.strings.isupper(characters),
        }
        is_non_alnum = ~np.strings.isalnum(characters)
        for batch in split_batches(batches, "text"):
            yield {
                "doc_id": batch["doc_id"],
                **_compute_text_counts(
                    batch["text"], alphabet, char_classes, is_non_alnum
                ),
            }

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_COLUMNS))
    return map_batches(select_id_and_text(docs), compute_counts, schema)


def _compute_text_counts(
    texts: pa.Array,
    alphabet: np.ndarray,
    char_classes: dict[str, np.ndarray],
    is_non_alnum: np.ndarray,
) -> Columns:
    lines, line_counts = split_lines(texts)
    words = split_words(lines, alphabet)
    text_line_offsets = arrays.lengths_to_offsets(line_counts)
    word_char_offsets = arrays.lengths_to_offsets(words.lengths)
    text_word_offsets = words.offsets[text_line_offsets]
    text_char_offsets = word_char_offsets[text_word_offsets]
    char_masks = {
        name: table.take(words.letters) for name, table in char_classes.items()
    }
    has_letter = arrays.segment_sums(char_masks["n_letters"], word_char_offsets) > 0

    has_words = words.counts > 0
    line_codes = lines.dictionary_encode().indices.to_numpy()
    distinct_lines = np.unique(
        (arrays.parent_indices(line_counts) << 32 | line_codes)[has_words]
    )
    n_lines = arrays.segment_sums(has_words, text_line_offsets)

    # Put the text index in the high bits so that hashes can only match within the same text.
    text_idx = arrays.parent_indices(np.diff(text_word_offsets))
    hashes = text_idx << 50 | arrays.slots(words.hashes(), 50)
    distinct_words, frequencies = np.unique(hashes, return_counts=True)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, distinct_words >> 50, frequencies)

    return {
        **{
            name: arrays.segment_sums(mask, text_char_offsets)
            for name, mask in char_masks.items()
        },
        "n_words": np.diff(text_word_offsets),
        "word_chars": np.diff(text_char_offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(texts)),
        "n_repeat_words": arrays.segment_sums(
            _in_repeated_window(hashes, text_idx), text_word_offsets
        ),
        "n_alpha_words": arrays.segment_sums(has_letter, text_word_offsets),
        "n_marked_words": arrays.segment_sums(
            is_non_alnum[words.letters[word_char_offsets[1:] - 1]], text_word_offsets
        ),
        "n_distinct_words": np.bincount(distinct_words >> 50, minlength=len(texts)),
        "n_top_word": n_top_word,
    }


def _in_repeated_window(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a 5-gram that occurs more than once in their text."""
    windows = hash_windows(arrays.mix64(hashes), _REPEAT_WINDOW)
    starts = np.flatnonzero(text_idx[: len(windows)] == text_idx[_REPEAT_WINDOW - 1 :])
    window_codes = pa.array(windows[starts]).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
