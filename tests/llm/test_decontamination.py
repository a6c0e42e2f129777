"""Tests for benchmark decontamination against a brute-force containment baseline."""

import random

import pytest

from feedlens.llm.decontamination import (
    find_benchmark_items,
    flag_contaminated,
    window_width,
)
from feedlens.llm.queries import find_contamination
from tests.comparing import assert_matches_sql_definition, assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    tokenize_text,
)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def shingles_of(text: str) -> set:
    words = tokenize_text(text)
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


@pytest.mark.parametrize("settings", [{}, dict(broadcast_bytes=0)])
def test_find_benchmark_items_matches_brute_force(spark, set_conf, settings):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    items = [
        generate_words(size, size) for size in (5, 6, 9, 14, 20, 21, 37, 70, 140, 600)
    ]
    texts = []
    for seed in range(150):
        excerpt = list(rng.choice(items))
        excerpt = excerpt[
            : rng.choice((None, None, len(excerpt) * 9 // 10, len(excerpt) // 2))
        ]
        excerpt.insert(rng.choice((0, 0, len(excerpt) // 2)), "sic")
        filler = generate_words(1000 + seed, rng.choice((0, 30, 3000)))
        texts.append(
            " ".join([*filler[:17], ",\n".join(excerpt).upper(), *filler[17:]])
        )
    items = [" ".join(words) for words in items]
    containment_scores = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles_of, texts))
        for item_id, item_shingles in enumerate(map(shingles_of, items))
    ]
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert 50 < len(expected) < 130
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    assert_same_rows(
        find_benchmark_items(docs_df, benchmark_df, **settings).collect(), expected
    )


def test_window_width_grows_with_item_size():
    assert [window_width(2**n, 0.8, 0.01) for n in range(8)] == [
        1,
        1,
        1,
        2,
        3,
        6,
        11,
        22,
    ]


def test_handles_edge_case_rows(spark):
    long_doc_excerpt = " ".join(generate_words(0, 60_000)[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "word"),
        (5, long_doc_excerpt),
        (5, long_doc_excerpt),
        (4, long_doc_excerpt),
    ]
    items.append((None, "text that has no id"))
    docs_df = make_documents_df(spark, make_edge_case_rows())
    flags = flag_contaminated(
        docs_df, find_benchmark_items(docs_df, make_benchmark_df(spark, items))
    ).collect()
    assert len(flags) == len(make_edge_case_rows())
    expected = [(100, True, 2, 4, 1.0)] * 2 + [(None, True, 1, None, 1.0)]
    assert_same_rows(
        [row for row in flags if row[1:] != (False, 0, None, None)], expected
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "five words are one shingle")]
    assert (
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        find_benchmark_items(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_query_matches_sql_definition(spark, stored_tables):
    assert_matches_sql_definition(
        find_contamination, find_contamination(spark, stored_tables), stored_tables
    )
