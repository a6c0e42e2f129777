"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns, including any extra ones. Empty input
produces empty output at every stage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when, xxhash64

from feedlens.llm.decontamination import find_benchmark_items, expand_items_with_lines
from feedlens.llm.language import fit_language_model, identify_languages
from feedlens.llm.line_dedup import remove_similar_lines
from feedlens.llm.near_duplicates import cluster_near_duplicates, deduplicate_by_id
from feedlens.llm.packing import pack_along_curve
from feedlens.llm.queries import is_held_out, tokenizer_file
from feedlens.llm.steps import materialise
from feedlens.llm.tables import read_table
from feedlens.session import scratch

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    The model is trained on the stored `documents` table, regardless of `docs`. Null text is treated
    as having no letters.
    """
    model = fit_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out())
    )
    scored = identify_languages(_with_content_ids(docs), model)
    return _drop_rejected(docs, scored.filter(col("score") < MIN_LANGUAGE_SCORE))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    `n_chars` is updated to match the new text. Rows with a null text or ID pass through unchanged.
    """
    cleaned = remove_similar_lines(docs)
    is_modified = size("removed_lines") > 0
    columns = {name: col("doc")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = cleaned.filter(~is_modified | col("text").rlike(r"\S"))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with a null ID."""
    duplicate_ids = materialise(
        cluster_near_duplicates(docs).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("doc")
    )
    deduped = deduplicate_by_id(
        rows.dropna(subset="doc_id").join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduped.select("doc.*").union(docs.filter(col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Rows with null text are kept.

    An item's longer lines are also matched individually, since line deduplication may have removed
    its other lines from the document.
    """
    items = expand_items_with_lines(read_table(spark, sf_dir, "benchmark"))
    return _drop_rejected(docs, find_benchmark_items(_with_content_ids(docs), items))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks packed into 1024-token sequences, with token IDs and a checksum."""
    return pack_along_curve(docs, tokenizer_file()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each reads the previous stage's Parquet output."""

    def run_stages(stages: Sequence[tuple[str, Callable]]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        # Once a stage's output is written, its input and intermediate tables are deleted.
        with scratch(keep_last=True):
            return materialise(
                stage_fn(spark, run_stages(upstream_stages), sf_dir), large=True
            )

    return run_stages(STAGES)


def _content_id() -> Column:
    return xxhash64("doc_id", "text").alias("doc_id")


def _with_content_ids(docs: DataFrame) -> DataFrame:
    """Key texts by content hash so that rows with null or duplicate IDs are scored separately."""
    return docs.select(_content_id(), "text")


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose content ID is not in `rejected`."""
    rows = docs.select(_content_id(), struct("*").alias("doc"))
    return rows.join(
        materialise(rejected.select("doc_id")), "doc_id", "left_anti"
    ).select("doc.*")
