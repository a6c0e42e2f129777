"""Tests for ProbMinHash and near-duplicate clustering against a brute-force baseline."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import near_duplicates
from feedlens.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from feedlens.llm.prob_minhash import (
    WeightedSets,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from feedlens.llm.words import split_words, word_alphabet
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    tokenize_text,
)


def weights_of(text: str) -> dict:
    words = tokenize_text(text)
    shingles = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in shingles.items()}


def similarity(x: dict, y: dict) -> float:
    weight_pairs = Counter((x.get(j, 0), y.get(j, 0)) for j in x | y)
    return sum(
        count
        / sum(
            freq * max(a / x_weight, b / y_weight)
            for (a, b), freq in weight_pairs.items()
        )
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def brute_force_duplicate_classes(texts: list[str]) -> dict[int, int]:
    weights, class_ids = list(map(weights_of, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if similarity(weights[i], weights[j]) >= 0.8 - 1e-9:
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return dict(enumerate(class_ids))


def compute_duplicate_classes(spark, texts, *settings) -> dict[int, int]:
    rows = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), *settings
    ).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: row.class_id for row in rows}


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random():.9f}"[5:] if n in edit_positions else w
        for n, w in enumerate(words)
    ]


def test_probability_jaccard_matches_reference():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(20)]
    sets = weighted_shingles(split_words(pa.array(texts), word_alphabet()), 5)
    for i, j in combinations(range(len(texts)), 2):
        expected = similarity(weights_of(texts[i]), weights_of(texts[j]))
        assert probability_jaccard(sets[i], sets[j]) == pytest.approx(expected)


@pytest.mark.parametrize("size", [2, 30, 20_000])
def test_signature_collision_rate_approximates_similarity(size):
    weights = np.random.default_rng(size).exponential(size=2 * size) + 0.1
    elements = np.concatenate([np.arange(size), np.arange(size) + size // 10])
    sets = WeightedSets(elements, weights, np.array([0, size, 2 * size]))
    left_sig, right_sig = compute_signatures(sets, 8192)
    assert np.mean(left_sig == right_sig) == pytest.approx(
        probability_jaccard(sets[0], sets[1]), abs=0.025
    )


def test_signature_is_independent_of_batch_and_weight_scale():
    single_set = WeightedSets(np.array([4, 9]), np.array([1.0, 3.0]), np.array([0, 2]))
    batch = WeightedSets(
        np.array([1, 4, 9]), np.array([1.0, 4.0, 12.0]), np.array([0, 0, 1, 3])
    )
    empty_sig, singleton_sig, scaled_sig = compute_signatures(batch, 64)
    assert (set(empty_sig), set(singleton_sig)) == ({-1}, {1})
    assert scaled_sig.tolist() == compute_signatures(single_set, 64)[0].tolist()


@pytest.mark.parametrize(
    "resemblance", [SimilarityConfig(), SimilarityConfig(bands=12, rows=1)]
)
def test_duplicate_classes_match_brute_force(spark, resemblance):
    rng, texts = random.Random(1), []
    for seed in range(6):
        variants = [generate_words(seed, rng.randint(40, 150))]
        for _ in range(15):
            variants.append(
                replace_random_words(rng.choice(variants), rng.randint(0, 3), rng)
            )
        texts += variants
    passage = generate_words(99, 60)
    texts += [passage + generate_words(100 + n, rng.randint(5, 30)) for n in range(40)]
    texts += [["over", "and"] * repeats + ["out"] for repeats in (3, 40, 41)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    expected = brute_force_duplicate_classes(texts)
    assert 10 < len(set(expected.values())) < 100
    assert compute_duplicate_classes(spark, texts, resemblance) == expected


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert compute_duplicate_classes(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    rng = random.Random(2)
    original = generate_words(1, 200)
    passage = generate_words(2, 80)
    variants = [replace_random_words(original, 1, rng) for _ in range(1000)]
    partial_overlaps = [passage + generate_words(10 + n, 25) for n in range(1000)]
    class_ids = compute_duplicate_classes(
        spark, map(" ".join, variants + [original] * 1000 + partial_overlaps)
    )
    assert class_ids == dict.fromkeys(range(2000), 0) | {
        n: n for n in range(2000, 3000)
    }
    assert sum(pair_counts) < 5 * len(class_ids)


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "1234 ... 5678 !"),
        (51, "WORD."),
        (52, "?!"),
        (53, "?!"),
    ]
    actual = cluster_near_duplicates(make_documents_df(spark, rows)).collect()
    assert len(actual) == len(dict(rows))
    duplicates = {row.doc_id: row.class_id for row in actual if not row.kept}
    assert duplicates == {1: 0, 50: 3, 51: 4, 53: 52}
    assert (None, None, True) in actual


def test_rows_with_same_id_are_treated_as_one_document(spark):
    text_a, text_b = (" ".join(generate_words(seed, 30)) for seed in (1, 2))
    result_df = cluster_near_duplicates(
        make_documents_df(spark, [(1, text_a), (2, text_a), (2, text_b), (3, text_b)])
    )
    assert [row.class_id for row in sorted(result_df.collect())] in (
        [1, 1, 3],
        [1, 2, 2],
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
