"""Tests for text counts against a Python reference and the label model against known accuracies."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from feedlens.llm.quality import (
    COUNT_COLUMNS,
    fit_label_model,
    judge_quality,
    text_counts,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return dict(
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall(r"[#*$%&|<>]", text)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        n_lines=len(lines),
        n_letters=sum(map(str.isalpha, text)),
        n_capitals=sum(map(str.isupper, text)),
        n_alpha_words=sum(any(map(str.isalpha, word)) for word in words),
        n_marked_words=sum(not word[-1].isalnum() for word in words),
        n_distinct_words=len(set(words)),
        n_top_word=max(Counter(words).values(), default=0),
    )


def test_text_counts_match_reference_on_random_and_edge_case_texts(spark):
    rng, fragments = random.Random(0), [*"aaa    \n\nB#é\t\r\x00", "a b ", "\u00a0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(400)
    ]
    rows += make_edge_case_rows()
    actual = text_counts(make_documents_df(spark, rows)).collect()
    for row, (_, text) in zip(actual, rows, strict=True):
        assert {name: row[name] for name in COUNT_COLUMNS} == compute_expected_counts(
            text
        )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.55, 0.99])
    accuracy_on_junk = np.array([0.9, 0.7, 0.85, 0.5, 0.4])
    true_labels = np.where(rng.random((200_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((len(true_labels), 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_junk
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.015)
    assert model.right_on_junk == pytest.approx(accuracy_on_junk, abs=0.015)


def test_rejects_junk_but_tolerates_one_unreliable_negative_vote(spark):
    rng = random.Random(1)

    def make_random_words(count: int) -> list[str]:
        return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]

    clean = [" ".join(make_random_words(80)) for _ in range(200)]
    with_repeated_lines = [
        " ".join(make_random_words(80)) + "\nla\nla\nla" for _ in range(20)
    ]
    junk = [separator.join(make_random_words(40)) for separator in ("### ", " | ") * 15]
    junk += ["!! ".join(make_random_words(40)).upper() for _ in range(15)]
    scored_df = judge_quality(
        make_documents_df(spark, enumerate(clean + with_repeated_lines + junk))
    ).sort("doc_id")
    rows = scored_df.collect()
    assert [row.kept for row in rows] == [True] * 220 + [False] * 45
    assert not any(row.base_failed for row in rows)
    assert rows[200].objections == ["repeated_lines"]


def test_handles_edge_case_rows(spark):
    actual = judge_quality(make_documents_df(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    for row in actual:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert 0 <= row.quality <= 1 and not (row.kept and row.base_failed)


def test_handles_empty_input(spark):
    assert judge_quality(make_documents_df(spark, [])).collect() == []
