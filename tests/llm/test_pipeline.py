"""Tests that each pipeline stage applies its filter and leaves clean documents unchanged."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm.queries import tokenizer_file
from feedlens.llm.steps import materialise
from feedlens.llm.tables import SCHEMAS
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.llm.test_language import SYLLABLES, generate_text

RNG = random.Random(0)
CLEAN_DOCS = {
    n: (generate_text(lang, 150, RNG), lang) for n, lang in enumerate([*SYLLABLES] * 30)
}
BENCHMARK_ITEM = "\n".join(
    generate_text("north", num_words, RNG) for num_words in (10, 30, 3)
)
UNSEEN_TEXT = generate_text("north", 40, RNG)
INJECTED_DOCS = {
    100: "12 34 !",
    101: " ".join(generate_text(lang, 30, RNG) for lang in SYLLABLES),
    102: CLEAN_DOCS[0][0],
    103: f"{CLEAN_DOCS[3][0]}\n{UNSEEN_TEXT}",
    104: CLEAN_DOCS[1][0].replace(" da ", "\nda ", 20),
    105: f"{generate_text('north', 50, RNG)} {BENCHMARK_ITEM} {generate_text('north', 50, RNG)}",
    106: f"{generate_text('north', 50, RNG)} {BENCHMARK_ITEM} {generate_text('north', 50, RNG)}",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_by_id = CLEAN_DOCS | {
        doc_id: (text, None) for doc_id, text in INJECTED_DOCS.items()
    }
    doc_rows = [
        (doc_id, text, lang, "made up", len(text))
        for doc_id, (text, lang) in docs_by_id.items()
    ]
    for name, rows in (("documents", doc_rows), ("benchmark", [(0, BENCHMARK_ITEM)])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tables):
    docs_df, dropped_ids = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialise(stage(spark, docs_df, tables))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {
                row.doc_id
                for row in input_df.join(docs_df, "doc_id", "left_anti").collect()
            }
        )
    assert dropped_ids == [{100, 101}, {102}, {104}, {105, 106}]
    assert docs_df.filter("doc_id = 103").first() == (
        103,
        UNSEEN_TEXT,
        None,
        "made up",
        len(UNSEEN_TEXT),
    )


def test_packed_token_ids_decode_to_clean_texts(spark, tables):
    token_ids_by_doc = {}
    for chunk in corpus_pipeline.run(spark, tables).sort("start").collect():
        token_ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(tokenizer_file()).decode
    expected = {doc_id: text for doc_id, (text, _) in CLEAN_DOCS.items()} | {
        103: UNSEEN_TEXT
    }
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_of_edge_case_rows(spark, tables, name, stage):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (200, UNSEEN_TEXT),
            (200, UNSEEN_TEXT),
            (None, UNSEEN_TEXT),
        ],
    )
    result_df = stage(spark, docs_df, tables)
    assert result_df.dtypes == docs_df.dtypes
    dropped_rows = Counter(docs_df.collect()) - Counter(rows := result_df.collect())
    assert not Counter(rows) - Counter(docs_df.collect())
    dropped_ids = Counter(row.doc_id for row in dropped_rows.elements())
    if name == "language_id":
        assert set(dropped_ids) >= {0, 1, 2, 3, 8} and all(
            row.text != UNSEEN_TEXT for row in dropped_rows
        )
    else:
        assert dropped_ids == ({1: 1, 100: 1, 200: 1} if name == "near_dedup" else {})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_handles_empty_input(spark, tables, name, stage):
    assert stage(spark, make_documents_df(spark, []), tables).collect() == []
