"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil, sqrt

import pytest
from pyspark.sql.functions import col

from feedlens.plans import estimates
from feedlens.plans.estimates.sketches import estimate_distinct_posts
from feedlens.workspace import Workspace
from tests.comparing import select
from tests.feeds import timestamp_at, line, write_tables


@pytest.fixture(params=["large_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact):
    """Assert that distinct counts are within tolerance. Rows are (*keys, exact count, distinct count)."""
    estimates_by_key = {row[:-1]: row[-1] for row in estimated}
    assert len(estimated) == len(exact)
    errors = [(abs(estimates_by_key[row[:-1]] - row[-1]), row[-1]) for row in exact]
    assert all(error <= max(0.15 * expected, 3) for error, expected in errors)
    assert sum(
        error > max(0.05 * expected, 2) for error, expected in errors
    ) <= 0.01 * len(errors)


def test_approx_distinct_posts_by_day_overall_and_by_date_range(
    spark, data_dir, tmp_path
):
    counts_sql = "count(*), count(DISTINCT post_id) FROM listings"
    assert_counts_close(
        estimates.approx_distinct_posts(spark, data_dir, str(tmp_path)).collect(),
        select(
            f"SELECT subreddit, fetched_at::DATE, {counts_sql} GROUP BY 1, ROLLUP (2)",
            data_dir,
        ),
    )
    sketches_df = Workspace(spark, str(tmp_path)).table("post_sketches").read()
    weekend_df = sketches_df.filter(col("fetched_day") >= date(2024, 3, 9))
    assert_counts_close(
        estimate_distinct_posts(weekend_df, "subreddit").collect(),
        select(
            f"SELECT subreddit, {counts_sql} WHERE fetched_at >= '2024-03-09' GROUP BY 1",
            data_dir,
        ),
    )


def test_approx_active_subreddits_are_within_tolerance(spark, data_dir):
    exact_sql = (
        "SELECT window_start, count(*), count(DISTINCT subreddit) FROM lines GROUP BY 1"
    )
    estimated_df = estimates.stream_approx_active_subreddits(spark, data_dir)
    ntz_df = estimated_df.withColumn(
        "window_start", col("window_start").cast("timestamp_ntz")
    )
    assert_counts_close(ntz_df.collect(), select(exact_sql, data_dir))


def test_active_subreddit_state_persists_across_restarts(spark, tmp_path):
    for offset in (0, 2000):
        lines = [
            line(2 * offset + n, timestamp_at(), subreddit=f"s{offset + n}")
            for n in range(3000)
        ]
        data_dir = write_tables(tmp_path / "data", socket_lines=lines)
        result_df = estimates.stream_approx_active_subreddits(
            spark, data_dir, str(tmp_path / "work")
        )
    assert_counts_close(result_df.drop("window_start").collect(), [(6000, 5000)])


def test_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    scores_sql = """
        SELECT if(grouping(subreddit) = 1, 'all', 'subreddit'), subreddit, list_sort(list(score))
        FROM (FROM archive_rows UNION ALL BY NAME FROM core_archive)
        WHERE score IS NOT NULL GROUP BY ROLLUP (subreddit)"""
    scores_by_group = {row[:2]: row[2] for row in select(scores_sql, data_dir)}
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == {
        (*g, p): 1 for g in scores_by_group for p in (50, 90, 99)
    }
    for grain, subreddit, percent, count, estimate in rows:
        scores = scores_by_group[grain, subreddit]
        min_rank = bisect_left(scores, estimate) + 1
        max_rank = bisect_right(scores, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(scores) and min_rank <= max_rank
        assert min_rank - tolerance <= percent * count / 100 <= max_rank + tolerance


def test_reports_all_frequent_words_and_no_rare_words(spark, data_dir):
    counts_sql = r"""
        SELECT archive_no, word, count(*), sum(count(*)) OVER (PARTITION BY archive_no)::BIGINT
        FROM (SELECT archive_no, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
            FROM archives)
        GROUP BY 1, 2"""
    exact = {row[:2]: row[2:] for row in select(counts_sql, data_dir)}
    rows = estimates.approx_frequent_title_words(spark, data_dir).collect()
    frequent = {
        word for word, (count, total) in exact.items() if count >= 0.002 * total
    }
    assert frequent and frequent <= {row[:2] for row in rows}
    for row in rows:
        count, total = exact[row[:2]]
        assert row.total_words == total and count >= 0.001 * total
        assert abs(row.estimated_count - count) <= 0.001 * total


def test_seen_filter_has_no_false_negatives(spark, data_dir):
    listings_sql = (
        "SELECT post_id, count(*), post_id IN (FROM seen_ids) FROM listings GROUP BY 1"
    )
    exact = {row[:2]: row[2] for row in select(listings_sql, data_dir)}
    estimated = {
        row[:2]: row[2]
        for row in estimates.approx_seen_filter(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(estimated[post] for post, seen in exact.items() if seen)
    false_positive_flags = [estimated[post] for post, seen in exact.items() if not seen]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_samples_are_source_rows_and_approximate_the_mean(spark, data_dir, tmp_path):
    stats_sql = """
        SELECT subreddit, count(*), avg(score), stddev_pop(score)
        FROM archives WHERE score IS NOT NULL GROUP BY 1"""
    exact = {row[0]: row[1:] for row in select(stats_sql, data_dir)}
    rows = estimates.sampled_average_score(spark, data_dir, str(tmp_path)).collect()
    assert len(rows) == len(exact)
    assert set(rows) == set(estimates.sampled_average_score(spark, data_dir).collect())

    exceeds_tolerance = []
    for row in rows:
        count, mean, stddev = exact[row.subreddit]
        assert (row.score_count, row.sample_size) == (count, min(count, 200))
        if count <= 200:
            assert row.sample_average == pytest.approx(mean)
        else:
            exceeds_tolerance.append(
                abs(row.sample_average - mean) > 5 * stddev / sqrt(200)
            )
    assert sum(exceeds_tolerance) <= ceil(0.05 * len(exceeds_tolerance))

    stored = Workspace(spark, str(tmp_path)).table("sampled_posts").read().collect()
    assert Counter(map(tuple, stored)) <= Counter(select("FROM archive_rows", data_dir))
