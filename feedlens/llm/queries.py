"""Queries that run each corpus operator on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, crc32, inline, lit, struct

from feedlens.llm import decontamination, language, toxicity
from feedlens.llm.licenses import scan_licenses
from feedlens.llm.line_dedup import remove_similar_lines
from feedlens.llm.near_duplicates import cluster_near_duplicates
from feedlens.llm.packing import pack_along_curve
from feedlens.llm.quality import judge_quality
from feedlens.llm.sharding import assign_shards
from feedlens.llm.tables import read_table
from feedlens.llm.url_filter import ALLOW, BLOCK, filter_urls

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def is_held_out() -> Column:
    """Flag the third of the documents that is held out from language identification training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag one per cluster as kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier chain on the labelled documents and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    examples = toxicity.with_categories(toxicity.sample_labelled_docs(docs, labels))
    chain = toxicity.fit_chain(examples, [*toxicity.CATEGORY_WORDS, "toxic"])
    return toxicity.score_toxicity(docs, chain)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    return remove_similar_lines(read_table(spark, data_dir, "documents")).drop("doc")


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying the URL rules to its own URL and its aliases."""
    rules = [struct(*map(lit, rule)) for rule in URL_RULES]
    rules_df = spark.range(1, numPartitions=1).select(inline(array(*rules)))
    return filter_urls(
        read_table(spark, data_dir, "pages"), rules_df.toDF("action", "host", "path")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the chunks with token id checksums."""
    chunks = pack_along_curve(
        read_table(spark, data_dir, "documents"), tokenizer_file()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_items(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, matches)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document assignments to 24 shards of nearly equal byte size, with text checksums."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from the quality rule votes and flag the likely good ones as kept."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored = judge_quality(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *base_columns, "kept", "quality", "objections")


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


QUERIES = (
    find_near_duplicates,
    classify_toxicity,
    deduplicate_lines,
    filter_page_urls,
    pack_documents,
    predict_languages,
    find_contamination,
    shard_documents,
    score_quality,
    detect_licenses,
)
