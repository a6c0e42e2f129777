"""Tests for queries on stored tables: held-out accuracy, checksums and physical plans."""

import re
import zlib

import pytest
from pyspark.sql.functions import avg, expr

from feedlens.llm import queries, steps, toxicity
from feedlens.llm.__main__ import main
from feedlens.llm.tables import read_table


def fraction_matching(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("double"))).first()[0]


def test_language_accuracy_on_held_out_documents(spark, stored_tables):
    docs_df = read_table(spark, stored_tables, "documents")
    predictions = (
        queries.predict_languages(spark, stored_tables)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert len(predictions) == docs_df.count() and sum(is_correct) >= 0.99 * len(
        is_correct
    )


def test_toxicity_accuracy_on_held_out_documents(spark, large_tables):
    docs_df = read_table(spark, large_tables, "documents")
    labels_df = read_table(spark, large_tables, "labels").select("doc_id", "toxic")
    train_df = toxicity.sample_labelled_docs(
        docs_df, labels_df.where(~queries.is_held_out())
    )
    label_order = [*toxicity.CATEGORY_WORDS, "toxic"]
    chain = toxicity.fit_chain(toxicity.with_categories(train_df), label_order)
    held_out_labels_df = labels_df.where(queries.is_held_out()).toDF("doc_id", "label")
    scored_df = steps.materialise(
        toxicity.score_toxicity(docs_df, chain).join(held_out_labels_df, "doc_id")
    )
    assert fraction_matching(scored_df.where("label = 1"), "toxic") >= 0.9
    assert fraction_matching(scored_df.where("label = 0"), "toxic") <= 0.005


def test_quality_filter_agrees_with_unseen_labels(spark, large_tables):
    labels_df = read_table(spark, large_tables, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored_df = queries.score_quality(spark, large_tables).join(labels_df, "doc_id")
    assert fraction_matching(scored_df.where("label = 0"), "kept") <= 0.02
    assert (
        fraction_matching(scored_df.where("label = 1 AND NOT base_failed"), "kept")
        >= 0.99
    )


def test_shards_include_text_checksums(spark, stored_tables):
    docs_df = read_table(spark, stored_tables, "documents")
    rows = (
        queries.shard_documents(spark, stored_tables).join(docs_df, "doc_id").collect()
    )
    assert all(row.text_crc32 == zlib.crc32(row.text.encode()) for row in rows)
    assert {(row.law, row.shard, row.grown_shard) for row in rows} == {
        ("bytes", shard, None) for shard in range(24)
    }


def test_cli_writes_query_output(spark, stored_tables, tmp_path):
    main(["detect_licenses", "--data", stored_tables, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").where("category != 'none'").count() > 0


@pytest.mark.parametrize(
    "query, table",
    [
        (queries.find_near_duplicates, "documents"),
        (queries.classify_toxicity, "documents"),
        (queries.deduplicate_lines, "documents"),
        (queries.detect_licenses, "documents"),
        (queries.pack_documents, "documents"),
        (queries.filter_page_urls, "pages"),
    ],
)
def test_query_output_covers_all_input_keys(spark, stored_tables, query, table):
    input_df = read_table(spark, stored_tables, table)
    result_df = query(spark, stored_tables)
    key_col = input_df.columns[0]
    assert set(result_df.select(key_col).collect()) == set(
        input_df.select(key_col).collect()
    )


@pytest.mark.parametrize(
    "query",
    [queries.find_contamination, queries.shard_documents, queries.detect_licenses],
)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, stored_tables, monkeypatch, capsys, query
):
    materialize = steps.materialize
    monkeypatch.setattr(
        steps, "materialize", lambda df: df.explain() or materialize(df)
    )
    query(spark, stored_tables).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
