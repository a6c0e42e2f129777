"""Tests for CRF inference against brute force and language identification on held-out texts."""

import itertools
import random

import numpy as np
import pytest

from feedlens.llm.crf import forward_backward
from feedlens.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)

# Three synthetic languages. The word "da" is common in all of them.
SYLLABLES = {
    "north": ["sk", "ald", "ur", "heim", "vin"],
    "south": ["ri", "ella", "mo", "zzi", "ó"],
    "east": ["ка", "ни", "ос", "ть", "ри"],
}


def generate_text(lang: str, num_words: int, rng: random.Random) -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        "da" if n % 4 == 2 and n < num_words - 1 else word
        for n, word in enumerate(words)
    )


def make_labelled_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return with_colliding_columns(df)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(0)
    rows = [
        (n, generate_text(lang, 200, rng), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    return [
        *rows,
        rows[0],
        (900, None, "north"),
        (901, "unlabelled", None),
        (902, "123", "digits"),
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(make_labelled_df(spark, examples))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 4])
    emissions = rng.random((lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        positions = np.arange(start, start + length)
        paths = np.array(list(itertools.product(range(3), repeat=length)), int)
        weights = emissions[positions, paths].prod(axis=1)
        weights *= np.exp(transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1))
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_ambiguous_words_are_labelled_from_context(spark, model):
    rng = random.Random(1)
    segments = [("north", 9), ("south", 600), ("east", 5), ("north", 12)]
    text = ", ".join(
        generate_text(lang, num_words, rng) for lang, num_words in segments
    )
    (row,) = identify_languages(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.spans == [
        ("north", 0, 9),
        ("south", 9, 600),
        ("east", 609, 5),
        ("north", 614, 12),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(600 / 626, abs=0.02))


def test_model_is_independent_of_row_order(spark, examples, model):
    refitted_model = fit_language_model(
        make_labelled_df(spark, examples[::-1]).repartition(5)
    )
    assert refitted_model.languages == model.languages == ("east", "north", "south")
    assert np.array_equal(refitted_model.weights, model.weights)


def test_handles_edge_case_rows(spark, model):
    actual = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    for row, (_, text) in zip(actual, make_edge_case_rows()):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SYLLABLES and 0.33 <= row.score <= 1
        else:
            assert row[1:] == ("und", 0, [])


def test_handles_empty_inputs(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert identify_languages(
        make_documents_df(spark, [(1, "any")]), empty_model
    ).first() == (1, "und", 0, [])
