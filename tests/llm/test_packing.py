"""Tests for Hilbert keys, tokenization and sequence packing, using exact round trips."""

import itertools
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedlens.llm.hilbert import hilbert_keys
from feedlens.llm.packing import assemble_sequences, pack_along_curve
from feedlens.llm.queries import tokenizer_file
from feedlens.llm.tokens import WordwiseTokenizer, token_byte_counts
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_words


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_wordwise_tokenizer_matches_full_text_encoding(ids_of):
    fragments = [
        *" " * 6,
        *"ab1.'sà\n\t\r\x1c\x85\xa0\u2003\u3000語🎉",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    tokenizer = WordwiseTokenizer(tokenizer_json, token_byte_counts(tokenizer_json))
    for batch in (texts, [None, ""], []):
        ids, offsets = tokenizer.encode(pa.array(batch, pa.string()), np.dtype("<u2"))
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == list(map(ids_of, batch))


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_along_curve(
            make_documents_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_packs_each_token_once_and_pads_only_last_sequence(spark, ids_of):
    duplicates = [(1000 + n, "the same few words") for n in range(200)]
    duplicates += [(999, " ".join(generate_words(999, 50)))] * 500
    rows = [
        *make_edge_case_rows(),
        *duplicates,
        *((n, " ".join(generate_words(n, n))) for n in range(200, 400)),
    ]
    chunks_df = pack_along_curve(
        make_documents_df(spark, rows), tokenizer_file(), 128, range_count=50
    )
    sorted_chunks = sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    reconstructed, position = [], 0
    for chunk in sorted_chunks:
        assert divmod(position, 128) == (chunk.sequence_id, chunk.offset)
        assert 0 < chunk.length == len(chunk.ids) // 4 <= 128 - chunk.offset
        if chunk.start == 0:
            reconstructed.append([chunk.doc_id, chunk.doc_tokens])
        assert chunk.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += np.frombuffer(chunk.ids, "<u4").tolist()
        position += chunk.length
    expected = [
        (doc_id, len(ids := ids_of(text)) + 1, *ids, 0) for doc_id, text in rows
    ]
    assert Counter(map(tuple, reconstructed)) == Counter(expected)
    assert [chunk.curve_key for chunk in sorted_chunks] == sorted(
        chunk.curve_key for chunk in sorted_chunks
    )

    sequences = sorted(assemble_sequences(chunks_df, 128, pad_id=7).collect())
    padding = np.full(-position % 128, 7, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(chunk.ids for chunk in sorted_chunks) + padding
    )


def test_packs_same_topic_documents_together(spark):
    rng, topics = random.Random(1), defaultdict(list)
    words = [
        token[1:] for token in sorted(Tokenizer.from_file(tokenizer_file()).get_vocab())
    ]
    for index, word in enumerate(
        rng.sample([word for word in words if word.isalpha()], 200)
    ):
        topics[index % 10].append(word)
    rows = [(n, " ".join(rng.choices(topics[n % 10], k=200))) for n in range(300)]
    chunks_df = pack_along_curve(make_documents_df(spark, rows), tokenizer_file())
    first_chunks = chunks_df.filter("start = 0").sort("sequence_id", "offset").collect()
    topic_order = [row.doc_id % 10 for row in first_chunks]
    assert sum(a == b for a, b in itertools.pairwise(topic_order)) > 0.7 * len(rows)


def test_handles_empty_input(spark):
    assert (
        pack_along_curve(make_documents_df(spark, []), tokenizer_file()).collect() == []
    )
