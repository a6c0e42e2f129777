"""Tests for the toxicity classifier chain on held-out texts. The toxic words are synthetic."""

import random

import numpy as np
import pytest

from feedlens.llm import toxicity
from feedlens.llm.toxicity import (
    fit_chain,
    sample_labelled_docs,
    score_toxicity,
    with_categories,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words

TOXIC_WORDS = {"mocking": ["gronk", "blarf"], "menacing": ["zarp", "krull"]}
LABEL_CHAIN = [*TOXIC_WORDS, "toxic"]
LABEL_SCHEMA = "doc_id long, mocking int, menacing int, toxic int"


def make_corpus(first_id: int, num_docs: int):
    rng = random.Random(first_id)
    texts = []
    labels = []
    for doc_id in range(first_id, first_id + num_docs):
        category_flags = [int(rng.random() < 0.15) for _ in TOXIC_WORDS]
        toxic_words = [
            rng.choice(words)
            for words, flag in zip(TOXIC_WORDS.values(), category_flags)
            if flag
        ] * 2
        texts.append(
            (
                doc_id,
                " ".join(
                    generate_words(doc_id, rng.randint(5, 200), 300) + toxic_words
                ),
            )
        )
        labels.append((doc_id, *category_flags, max(category_flags)))
    return texts, labels


def fit_toxicity_model(spark, texts, labels):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    return fit_chain(
        sample_labelled_docs(make_documents_df(spark, texts), labels_df), LABEL_CHAIN
    )


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = make_corpus(1000, 600)
    edge_case_labels = [
        (0, 1, 1, 1),
        (4, None, None, None),
        (5, None, 0, 0),
        (None, 1, 1, 1),
        (77, 0, 0, 0),
    ]
    return fit_toxicity_model(
        spark, texts + make_edge_case_rows(), labels + labels[:9] + edge_case_labels
    )


def test_predicts_categories_for_held_out_texts(spark, chain):
    texts, labels = make_corpus(5000, 300)
    actual = score_toxicity(make_documents_df(spark, texts), chain).collect()
    for row, expected in zip(actual, labels, strict=True):
        assert (
            row.doc_id,
            row.mocking_score > 0.5,
            row.menacing_score > 0.5,
            row.toxic,
        ) == expected
        assert row.toxic == (row.score > 0.5)


def test_chain_uses_earlier_categories_as_features(chain):
    assert [len(model.dense_weights) for model in chain.models.values()] == [0, 1, 2]
    assert (chain.models["toxic"].dense_weights > 0).all()


def test_chained_probabilities_have_no_label_leakage(spark, monkeypatch):
    original_fit = toxicity.fit_logistic
    captured_probs = []

    def fit_spy(word_features, upstream_probs, *args):
        captured_probs.append(upstream_probs)
        return original_fit(word_features, upstream_probs, *args)

    def compute_first_category_probs(labels):
        fit_toxicity_model(spark, texts, labels)
        return captured_probs[-1][:, 0]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_spy)
    texts, ((doc_id, mocking, *other_labels), *other_rows) = make_corpus(0, 200)
    original_probs = compute_first_category_probs(
        [(doc_id, mocking, *other_labels), *other_rows]
    )
    flipped_probs = compute_first_category_probs(
        [(doc_id, 1 - mocking, *other_labels), *other_rows]
    )
    assert original_probs[0] == flipped_probs[0] and not np.array_equal(
        original_probs, flipped_probs
    )


def test_sample_respects_max_rows(spark):
    texts, labels = make_corpus(0, 100)
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert (
        sample_labelled_docs(
            make_documents_df(spark, texts * 2), labels_df, max_rows=30
        ).count()
        == 30
    )


def test_assigns_categories_only_to_toxic_texts(spark):
    rows = [("Gronk!", 1), ("gronk", 0), ("gronky", 1), ("gronk", None)]
    examples_df = with_categories(
        spark.createDataFrame(rows, "text string, toxic int"), TOXIC_WORDS
    )
    assert [row.mocking for row in examples_df.collect()] == [1, 0, 0, None]


def test_handles_edge_case_rows(spark, chain):
    actual = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), chain
    ).collect()
    assert [(row.doc_id, row.toxic) for row in actual] == [
        (n, False) for n, _ in make_edge_case_rows()
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0]


def test_handles_empty_inputs(spark, chain):
    assert score_toxicity(make_documents_df(spark, []), chain).collect() == []
    empty_model = fit_toxicity_model(spark, [], [])
    assert (
        not score_toxicity(make_documents_df(spark, [(1, "gronk")]), empty_model)
        .first()
        .toxic
    )
