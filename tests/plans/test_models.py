"""Tests that models beat their baselines on held-out data and handle edge cases and small inputs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import unix_seconds

from feedlens.plans import models
from feedlens.plans.models.themes import compute_theme_distribution
from tests.comparing import assert_same_rows, select
from tests.feeds import timestamp_at, line, write_tables

ROUTED_TITLES_SQL = (
    "FROM archives SEMI JOIN routes USING (subreddit) WHERE text IS NOT NULL"
)

HELD_OUT_POSTS_SQL = """
    SELECT post_id, arg_min(score, fetched_at), arg_max(score, fetched_at)
    FROM listings WHERE score IS NOT NULL GROUP BY post_id
    HAVING max(fetched_at) - min(fetched_at) >= INTERVAL 1 HOUR
    QUALIFY row_number() OVER (ORDER BY min(fetched_at), post_id) > count(*) OVER () * 4 // 5"""

LAST_DAY_SQL = "(SELECT max(received_at)::DATE FROM lines)"
COUNTS_AND_BASELINE_SQL = f"""
    SELECT subreddit, epoch(window_start)::BIGINT, coalesce(actual, 0), coalesce(earlier, 0) / 48
        / (SELECT count(DISTINCT received_at::DATE) FROM lines WHERE received_at < {LAST_DAY_SQL})
    FROM (SELECT subreddit, {LAST_DAY_SQL} + to_minutes(unnest(range(0, 1440, 30))) AS window_start
        FROM routes)
    LEFT JOIN (SELECT subreddit, window_start, count(*) AS actual FROM lines GROUP BY ALL)
        USING (subreddit, window_start)
    LEFT JOIN (SELECT subreddit, count(*) AS earlier FROM lines WHERE received_at < {LAST_DAY_SQL}
        GROUP BY ALL) USING (subreddit)"""


@pytest.fixture(params=["large_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def log_error(predictions, targets) -> float:
    log_pred, log_true = (
        np.sign(values) * np.log1p(np.abs(values)) for values in (predictions, targets)
    )
    return np.mean((log_pred - log_true) ** 2)


def test_classification_depends_only_on_title_text(spark, data_dir, large_tables):
    texts = dict(
        select("SELECT line_id, text FROM lines WHERE text IS NOT NULL", data_dir)
    )
    class_counts = dict(
        select(f"SELECT subreddit, count(*) {ROUTED_TITLES_SQL} GROUP BY 1", data_dir)
    )
    rows = models.classify_subreddit_from_title(spark, data_dir).collect()

    assert sorted(row.line_id for row in rows) == sorted(texts)
    assert {row.predicted_subreddit for row in rows} <= set(class_counts)
    predictions = {(texts[row.line_id], row.predicted_subreddit) for row in rows}
    assert len(predictions) == len(set(texts.values()))
    if data_dir == large_tables:
        majority_class = max(class_counts, key=class_counts.get)
        correct_count = sum(row.subreddit == row.predicted_subreddit for row in rows)
        assert correct_count >= 2 * sum(row.subreddit == majority_class for row in rows)


def test_saved_classifier_predicts_without_training_data(spark, tmp_path):
    titles = {"pets": ["my cat naps"] * 5, "news": ["vote on my tax"] * 9}
    training_dir = write_tables(
        tmp_path / "training",
        routes=[dict(subreddit=name, topic="posts_1") for name in titles],
        archive_1=[
            dict(text=text, subreddit=name) for name in titles for text in titles[name]
        ],
    )
    lines = [
        line(n, timestamp_at(), text=text)
        for n, text in enumerate(["My CAT!", "tax", "unheard", ""])
    ]
    inference_dir = write_tables(tmp_path / "later", socket_lines=lines)
    for data_dir in (training_dir, inference_dir):
        predictions_df = models.classify_subreddit_from_title(
            spark, data_dir, str(tmp_path / "work")
        )
    predicted = [row.predicted_subreddit for row in sorted(predictions_df.collect())]
    assert predicted == ["pets", "news", "news", "news"]


def test_later_scores_are_predicted_by_a_saved_model(
    spark, data_dir, large_tables, tmp_path
):
    rows = models.predict_later_score(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:3] for row in rows], select(HELD_OUT_POSTS_SQL, data_dir))
    _, first_scores, later_scores, predicted = zip(*rows)
    assert np.isfinite(predicted).all()
    if data_dir == large_tables:
        assert log_error(predicted, later_scores) <= 0.8 * log_error(
            first_scores, later_scores
        )
    assert (tmp_path / "score_model").is_dir()
    assert_same_rows(
        models.predict_later_score(spark, data_dir, str(tmp_path)).collect(), rows
    )


def test_forecast_covers_every_half_hour_window_per_route(
    spark, data_dir, large_tables
):
    result_df = models.forecast_window_counts(spark, data_dir)
    rows = sorted(
        result_df.withColumn("window_start", unix_seconds("window_start")).collect()
    )
    baseline_rows = sorted(select(COUNTS_AND_BASELINE_SQL, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in baseline_rows]
    *_, actual, forecast = zip(*rows)
    assert np.isfinite(forecast).all() and min(forecast) >= 0
    if data_dir == large_tables:
        assert log_error(forecast, actual) < log_error(
            [row[3] for row in baseline_rows], actual
        )


def test_forecast_beats_mean_baseline_by_20_percent_on_300k_lines(spark, tmp_path):
    rng = np.random.default_rng(0)
    subreddits = np.minimum(rng.zipf(1.3, 360_000), 400)
    peak_hours = rng.uniform(0, 24, 401)
    days = rng.integers(7, size=len(subreddits))
    hours = (
        peak_hours[subreddits] + rng.vonmises(0, 0.8, len(days)) * 12 / np.pi
    ) % 24 + 24 * days
    assert (days < 6).sum() >= 300_000
    data_dir = write_tables(
        tmp_path,
        socket_lines=[
            line(n, timestamp_at(hours=hour), subreddit=f"s{subreddit_no}")
            for n, (hour, subreddit_no) in enumerate(zip(hours.tolist(), subreddits))
        ],
        routes=[
            dict(subreddit=f"s{subreddit_no}", topic="posts_1")
            for subreddit_no in range(1, 401)
        ],
    )
    *_, actual, forecast = zip(
        *models.forecast_window_counts(spark, data_dir).collect()
    )
    *_, baseline_actual, baseline = zip(*select(COUNTS_AND_BASELINE_SQL, data_dir))
    assert log_error(forecast, actual) <= 0.8 * log_error(baseline, baseline_actual)


def test_forecast_captures_daily_seasonality_without_target_leakage(spark, tmp_path):
    evenings = [
        timestamp_at(days=day, minutes=minute)
        for day in range(4)
        for minute in range(960, 1320, 5)
    ]

    def run_forecast(folder, last_day_times):
        lines = [
            line(n, time, subreddit="a")
            for n, time in enumerate(evenings + last_day_times)
        ]
        routes = [dict(subreddit="a", topic="posts_1")]
        data_dir = write_tables(tmp_path / folder, socket_lines=lines, routes=routes)
        return [
            row[3]
            for row in sorted(models.forecast_window_counts(spark, data_dir).collect())
        ]

    counts = run_forecast("calm", [timestamp_at(days=4)])
    assert counts == pytest.approx(
        run_forecast("stormy", [timestamp_at(days=4, hours=6)] * 500)
    )
    assert counts[12] < 1 and counts[38] > 4


def test_subreddits_are_assigned_to_nearest_centroid(spark, data_dir):
    hours_sql = """
        SELECT subreddit, list(hour(created_at)) FROM archives
        WHERE subreddit IS NOT NULL AND created_at IS NOT NULL GROUP BY 1 HAVING count(*) >= 20"""
    subreddit_hours = sorted(select(hours_sql, data_dir))
    rows = sorted(models.cluster_subreddits_by_hours(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (name, len(hours)) for name, hours in subreddit_hours
    ]

    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in subreddit_hours]
    )
    clusters = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(clusters)) == [1, 2, 3, 4]
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), clusters - 1]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert assigned_distances == pytest.approx(distances.min(axis=1))


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    hours = {"a": 20, "b": 3, "c": 20}
    posts = [
        dict(subreddit=name, created_utc=timestamp_at(hours=hours[name]).timestamp())
        for name in hours
    ]
    result_df = models.cluster_subreddits_by_hours(
        spark, write_tables(tmp_path, archive_2=posts * 20)
    )
    assert sorted(result_df.collect()) == [
        ("a", 20, 1, 0.0),
        ("b", 20, 2, 0.0),
        ("c", 20, 1, 0.0),
    ]


def test_recovers_synthetic_themes(spark):
    rng = random.Random(0)
    vocabularies = {
        name: [f"{name}{n}" for n in range(12)] for name in ("pets", "news")
    }
    posts = [
        (" ".join(["the", *rng.sample(vocabulary, 5)]), name, 1)
        for name, vocabulary in vocabularies.items()
        for _ in range(200)
    ]
    posts += [("of the", "filler", 3), ("", "filler", None), (None, "filler", 9)]
    titles_df = spark.createDataFrame(posts, "text string, subreddit string, score int")
    filler_row, *theme_rows = sorted(
        compute_theme_distribution(titles_df, themes=2).collect()
    )

    assert filler_row == ("filler", None, None, 2, 1.0, 3.0)
    assert sorted(row.theme_no for row in theme_rows) == [1, 2]
    assert all(
        set(row.theme_words.split()) <= set(vocabularies[row.subreddit])
        for row in theme_rows
    )


def test_small_subreddit_retains_theme_despite_large_vocabulary(spark):
    rng = random.Random(0)
    large_vocab = [f"big{n}" for n in range(22_000)]
    small_vocab = [f"tiny{n}" for n in range(1000)]
    posts = [(" ".join(rng.sample(large_vocab, 12)), "large", 1) for _ in range(30_000)]
    posts += [(" ".join(rng.sample(small_vocab, 5)), "small", 1) for _ in range(2000)]
    titles_df = spark.createDataFrame(posts, "text string, subreddit string, score int")
    distribution = (
        compute_theme_distribution(titles_df, themes=4)
        .filter("subreddit = 'small'")
        .collect()
    )
    assert all(row.theme_no for row in distribution)
    assert (
        sum(row.post_share for row in distribution if "tiny" in row.theme_words) > 0.9
    )


def test_themes_account_for_every_titled_post(spark, odd_tables):
    themes_df = models.discover_title_themes(spark, odd_tables)
    expected_sql = "SELECT subreddit, count(*), 1e0 FROM archives WHERE text IS NOT NULL GROUP BY 1"
    totals_df = themes_df.groupBy("subreddit").sum("post_count", "post_share")
    assert_same_rows(totals_df.collect(), select(expected_sql, odd_tables))
