"""Tests for the line deduplication set-similarity join against a brute-force baseline."""

import random
from fractions import Fraction

import pytest

from feedlens.llm import line_dedup
from feedlens.llm.line_dedup import remove_similar_lines
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    tokenize_text,
)


def brute_force_removed_lines(texts: list[str], threshold: str) -> dict[int, list[int]]:
    seen = set()
    removed = {}
    min_similarity = Fraction(threshold)
    for doc_id, text in enumerate(texts):
        removed[doc_id] = []
        for line_number, line in enumerate(text.split("\n")):
            tokens = frozenset(tokenize_text(line))
            if tokens and any(
                len(tokens & other) >= min_similarity * len(tokens | other)
                for other in seen
            ):
                removed[doc_id].append(line_number)
            seen.add(tokens)
    return removed


def make_similar_texts(seed: int) -> list[str]:
    """Generate texts of mostly near-duplicate lines, each 0 to 300 words from a small, skewed vocabulary."""
    rng, lines = random.Random(seed), []
    for _ in range(500):
        words = [
            f"w{int(rng.paretovariate(0.4))}"
            for _ in range(rng.choice((0, 2, 6, 25, 300)))
        ]
        if lines and rng.random() < 0.7:
            base_line = rng.choice(lines)
            retained = [word for word in base_line if rng.random() < 0.9]
            words = (
                rng.sample(retained, len(retained))
                + words[: rng.randint(0, 1 + len(base_line) // 8)]
            )
        lines.append(words)
    rng.shuffle(lines)
    return [
        "\n".join(map(" ".join, lines[n : n + 10])) for n in range(0, len(lines), 10)
    ]


@pytest.mark.parametrize(
    "threshold, settings",
    [
        ("0.8", {}),
        ("0.8", dict(block_size=3, counter_bits=4)),
        ("0.55", dict(block_size=20)),
    ],
)
def test_removed_lines_match_brute_force(spark, set_conf, threshold, settings):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    texts = make_similar_texts(len(settings))
    docs_df = make_documents_df(spark, enumerate(texts))
    actual = remove_similar_lines(docs_df, float(threshold), **settings).collect()
    removed = {row.doc_id: row.removed_lines for row in actual}
    assert removed == brute_force_removed_lines(texts, threshold)
    for row in actual:
        lines = texts[row.doc_id].split("\n")
        retained_lines = [
            line for n, line in enumerate(lines) if n not in row.removed_lines
        ]
        assert (row.text, row.n_lines) == ("\n".join(retained_lines), len(lines))


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    original_verify = line_dedup._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    return pair_counts


def test_frequent_boilerplate_needs_few_comparisons(spark, compared):
    template = " ".join(generate_words(-1, 20))
    texts = [f"own{n} a\n{template} visitor{n}\nown{n} b" for n in range(3000)]
    actual = remove_similar_lines(
        make_documents_df(spark, enumerate(texts)), block_size=200
    ).collect()
    assert sorted((row.doc_id, row.removed_lines) for row in actual) == [
        (n, [1] if n else []) for n in range(3000)
    ]
    assert sum(compared) < 1.1 * len(texts)


def test_earlier_near_miss_does_not_cause_quadratic_comparisons(spark, compared):
    template = generate_words(1, 300)
    extra_words = generate_words(2, 40)
    texts = [" ".join(template[40:] + extra_words)]
    texts += [" ".join([*template, f"own{n}"]) for n in range(600)]
    # Make the extra words frequent so that no candidate filter can prune the near miss.
    texts.append(" ".join(extra_words * 2000))
    actual = remove_similar_lines(
        make_documents_df(spark, enumerate(texts)), block_size=200
    ).collect()
    assert sorted(row.doc_id for row in actual if not row.removed_lines) == [0, 1, 601]
    assert sum(compared) < 20 * len(texts)


def test_handles_edge_case_rows(spark):
    unchanged = [
        *make_edge_case_rows(),
        (None, "word\nword"),
        (60, "one text"),
        (60, "another with its id"),
    ]
    rows = [*unchanged, (70, "WORD!\n\n...\nfresh\r\nFresh"), (71, "word")]
    actual = remove_similar_lines(make_documents_df(spark, rows)).collect()
    expected = [*unchanged, (70, "\n...\nfresh\r"), (71, "")]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    removed = {row.doc_id: row.removed_lines for row in actual if row.removed_lines}
    assert removed == {70: [0, 4], 71: [0]}
    assert [row.n_lines for row in actual if row.text is None] == [0]
    assert all(row.doc[name] == "mine" for row in actual for name in COLLIDING_COLUMNS)


def test_handles_empty_input(spark):
    assert remove_similar_lines(make_documents_df(spark, [])).collect() == []
