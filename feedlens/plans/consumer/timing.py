"""Benchmarks of the same query in streaming and batch mode."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from feedlens.operators.posts import parse_posts
from feedlens.operators.sets import full_outer_join, union_all
from feedlens.plans.consumer.averages import average_scores
from feedlens.plans.line_feed.statistics import count_and_max
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import Table
from feedlens.workspace import Workspace

QueryFunction = Callable[[DataFrame], DataFrame]


def benchmark_batch_and_streaming(
    dataset: Dataset, source: str, query: QueryFunction
) -> DataFrame:
    """Time `query` on one table in batch and streaming mode, including writing the result.

    The query result must have a `post_count` column. Returns one row per `mode` with `input_rows`,
    `result_rows`, `batches`, `seconds` and `rows_per_second`; `same_result` is true if both modes
    wrote the same rows. Each mode runs once beforehand to exclude Spark warm-up from the timings.
    """
    _run_batch_and_streaming(dataset, source, query)
    result_tables, seconds = _run_batch_and_streaming(dataset, source, query)
    batch_df, stream_df = (table.last_commit() for table in result_tables.values())
    results_match = (
        full_outer_join(batch_df, stream_df, batch_df.columns)
        .filter("in_left != in_right")
        .isEmpty()
    )
    input_rows = zeroifnull(F.sum("post_count"))
    return union_all(
        table.last_commit().agg(
            lit(source).alias("source"),
            lit(mode).alias("mode"),
            input_rows.alias("input_rows"),
            count("*").alias("result_rows"),
            lit(table.commit_count()).alias("batches"),
            lit(seconds[mode]).alias("seconds"),
            (input_rows / seconds[mode]).alias("rows_per_second"),
            lit(results_match).alias("same_result"),
        )
        for mode, table in result_tables.items()
    )


def compare_stream_batch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the topic averages and line feed counts in streaming and batch mode."""

    def compute_averages(messages: DataFrame) -> DataFrame:
        posts = parse_posts(messages, "subreddit", "score")
        return average_scores(posts, count("*").alias("post_count"))

    def compute_counts(lines: DataFrame) -> DataFrame:
        return (
            parse_posts(lines, "subreddit", "score")
            .groupBy("subreddit")
            .agg(*count_and_max())
        )

    dataset = Dataset(spark, data_dir)
    return union_all(
        benchmark_batch_and_streaming(dataset, source, query).select(
            lit(name).alias("question"), "*"
        )
        for name, source, query in [
            ("average score per subreddit", "topic_messages", compute_averages),
            ("posts and highest score per subreddit", "socket_lines", compute_counts),
        ]
    )


def _run_batch_and_streaming(
    dataset: Dataset, source: str, query: QueryFunction
) -> tuple[dict[str, Table], dict[str, float]]:
    """Run `query` in both modes and return the result tables and elapsed seconds, keyed by mode."""
    work = Workspace(dataset.spark)
    result_tables = {mode: work.table(mode) for mode in ("batch", "stream")}
    batch_start = time.perf_counter()
    result_tables["batch"].append(query(dataset.read_for_parsing(source)))
    batch_end = time.perf_counter()
    with work.streams() as streams:
        streams.write(
            "timed", query(dataset.stream(source)), result_tables["stream"], "complete"
        )
    return result_tables, {
        "batch": batch_end - batch_start,
        "stream": time.perf_counter() - batch_end,
    }
