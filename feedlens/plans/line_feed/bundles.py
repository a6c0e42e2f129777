"""Pack each window's posts into a bundle of parallel arrays, and unpack bundles into rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, element_at, size, struct, zeroifnull

from feedlens.functions.numbers import floor_div
from feedlens.functions.times import HALF_HOUR, period_start, add_duration
from feedlens.operators.bundles import (
    collect_pages,
    concat_pages,
    pack,
    unpack,
    unpack_numbered,
)
from feedlens.operators.posts import parse_core_posts
from feedlens.operators.ranking import number_rows
from feedlens.operators.skew import look_up
from feedlens.operators.temporal import time_bounds
from feedlens.session import cached
from feedlens.sources.dataset import Dataset
from feedlens.sources.tables import COMMIT_COLUMN, Table
from feedlens.streaming.runner import Batch, StreamingQueryGroup, fan_out
from feedlens.workspace import Workspace

POST_ARRAY_COLUMNS = {
    "text": "texts",
    "subreddit": "subreddits",
    "score": "scores",
    "num_comments": "comment_counts",
}

# Sort keys are stored with the posts so that late lines can be inserted in order.
_ORDER_ARRAY_COLUMNS = {"received_at": "arrival_times", "line_id": "line_ids"}
_STORED_ARRAY_COLUMNS = POST_ARRAY_COLUMNS | _ORDER_ARRAY_COLUMNS


def parse_windowed_posts(
    lines: DataFrame, window_size: timedelta = HALF_HOUR
) -> DataFrame:
    return parse_core_posts(lines).withColumn(
        "window_start", period_start("received_at", window_size)
    )


def build_window_bundles(posts: DataFrame) -> DataFrame:
    """Pack each window's posts into bundle pages, in arrival order."""
    return pack(
        posts, "window_start", list(_ORDER_ARRAY_COLUMNS), _STORED_ARRAY_COLUMNS
    )


def read_current_bundles(table: Table) -> DataFrame:
    """Return the pages from each window's latest commit."""
    pages = table.history()
    latest_commits = pages.groupBy("window_start").agg(
        F.max(COMMIT_COLUMN).alias(COMMIT_COLUMN)
    )
    return pages.join(
        latest_commits, ["window_start", COMMIT_COLUMN], "left_semi"
    ).drop(COMMIT_COLUMN)


def maintain_window_bundles(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    table: Table,
    window_size: timedelta = HALF_HOUR,
) -> None:
    """Rewrite a window's entire bundle whenever the window receives a new line.

    The stored bundles serve as the job's state, because Spark's state store would hold each window
    as a single value on a single task.
    """

    def rewrite_bundles(new_posts: DataFrame, batch: Batch) -> None:
        with cached(new_posts):
            posts = new_posts
            if table.commit_count():
                affected_windows = new_posts.select("window_start").distinct()
                existing_pages = read_current_bundles(table).join(
                    affected_windows, "window_start", "left_semi"
                )
                posts = new_posts.unionByName(
                    unpack(existing_pages, "window_start", _STORED_ARRAY_COLUMNS)
                )
            table.append(build_window_bundles(posts), batch.label)

    streams.start(
        "keep_window_bundles", parse_windowed_posts(lines, window_size), rewrite_bundles
    )


def stream_window_bundles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one row per 30-minute window, with its posts as four parallel arrays.

    If a window is too large for a single row, use `stream_window_bundle_pages` instead.
    """
    work = Workspace(spark, work_dir)
    table = work.table("window_bundles")
    with work.streams() as streams:
        maintain_window_bundles(
            streams, Dataset(spark, data_dir).stream("socket_lines"), table
        )
    array_cols = list(POST_ARRAY_COLUMNS.values())
    return concat_pages(read_current_bundles(table), "window_start", array_cols).select(
        "window_start",
        add_duration("window_start", HALF_HOUR).alias("window_end"),
        *array_cols
    )


def get_changed_pages(
    new_posts: DataFrame, pages: DataFrame, page_size: int
) -> DataFrame:
    """Return the pages added or changed by merging `new_posts` into the current `pages`.

    Full pages that end before their window's first new line are unchanged. The rest are
    repaginated across many tasks, even if the data is skewed toward one window.
    """
    sort_cols = list(_ORDER_ARRAY_COLUMNS)
    first_new_keys = new_posts.groupBy("window_start").agg(
        F.min(struct(*sort_cols)).alias("first_new")
    )
    last_key = struct(
        *(
            element_at(array_col, -1).alias(field)
            for field, array_col in _ORDER_ARRAY_COLUMNS.items()
        )
    )
    is_unchanged = (size("line_ids") == page_size) & (last_key < col("first_new"))
    candidate_pages = pages.filter(
        col("window_start").between(*time_bounds(new_posts, "window_start"))
    )
    window_pages = look_up(candidate_pages, first_new_keys, ["window_start"])
    unchanged_counts = window_pages.groupBy("window_start").agg(
        count_if(is_unchanged).alias("pages_before")
    )

    posts = new_posts.unionByName(
        unpack(
            window_pages.filter(~is_unchanged), "window_start", _STORED_ARRAY_COLUMNS
        )
    )
    numbered_posts = number_rows(posts, ["window_start"], sort_cols, "place")
    page_no = zeroifnull("pages_before") + floor_div(col("place") - 1, page_size) + 1
    paged_posts = look_up(
        numbered_posts, unchanged_counts, ["window_start"], "left"
    ).withColumn("page_no", page_no)
    return collect_pages(paged_posts, "window_start", _STORED_ARRAY_COLUMNS)


def maintain_window_pages(
    streams: StreamingQueryGroup,
    lines: DataFrame,
    table: Table,
    page_size: int,
    window_size: timedelta = HALF_HOUR,
) -> None:
    """Maintain each window's posts in pages of `page_size`, writing a page whenever it changes.

    Pages are numbered from 1, and only the last may be partial. Read them with
    `newest("window_start", "page_no")`, and use the same `page_size` when resuming.
    """

    def write_batch(new_posts: DataFrame, batch: Batch) -> None:
        pages = table.newest("window_start", "page_no")
        table.append(get_changed_pages(new_posts, pages, page_size), batch.label)

    posts = parse_windowed_posts(lines, window_size)
    empty_posts = lines.sparkSession.createDataFrame([], posts.schema)
    table.create(build_window_bundles(empty_posts).schema)
    streams.start("keep_window_pages", posts, fan_out(write_batch))


def stream_window_bundle_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, page_size: int = 50
) -> DataFrame:
    """Return each 30-minute window's posts as four parallel arrays, split into ordered pages.

    Each page holds up to `page_size` lines.
    """
    dataset = Dataset(spark, data_dir)
    work = Workspace(spark, work_dir)
    table = work.table("window_pages")
    with work.streams() as streams:
        maintain_window_pages(streams, dataset.stream("socket_lines"), table, page_size)
    window_end = add_duration("window_start", HALF_HOUR).alias("window_end")
    return table.newest("window_start", "page_no").select(
        "window_start",
        window_end,
        col("page_no").cast("int"),
        *POST_ARRAY_COLUMNS.values()
    )


def unpack_window_bundles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the line feed as window bundles, then unpack them into one numbered row per post."""
    table = Workspace(spark, work_dir).table("window_bundles")
    lines = Dataset(spark, data_dir).read_for_parsing("socket_lines")
    with cached(parse_windowed_posts(lines)) as posts:
        table.append(build_window_bundles(posts))
    return unpack_numbered(table.last_commit(), "window_start", POST_ARRAY_COLUMNS)
