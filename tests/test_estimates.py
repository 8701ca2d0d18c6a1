"""Tests that compare estimates with exact counts and forecasts with held-out data."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from quayside.operators.key_filter import build_bloom_filter, probe_bloom_filter
from quayside.operators.sketches import (
    build_daily_distinct_sketches,
    estimate_rolling_distinct,
)
from quayside.operators.words import line_length_quantiles
from quayside.plans.bike_forecast import forecast_bikes
from quayside.plans.volume_forecast import DayRange, forecast_volume
from quayside.queries import estimates
from quayside.queries.stations import TYPED_STATIONS_SQL
from quayside.sources.datasets import DATASET_SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    to_multiset,
    run_sql,
)

SECONDS_PER_HOUR = 3600


def assert_rank_within(sorted_values, value, quantile, relative_error):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_distinct_plays_are_within_five_percent(spark, rough_data):
    sql = """
        WITH plays AS (SELECT date_time::DATE AS day, play_id FROM play_records WHERE play_id IS NOT NULL)
        SELECT day, count(*), count(DISTINCT play_id),
               (SELECT count(DISTINCT play_id) FROM plays week WHERE week.day BETWEEN plays.day - 6 AND plays.day)
        FROM plays WHERE day IS NOT NULL GROUP BY day
    """
    estimated_rows = sorted(
        to_multiset(estimates.approx_distinct_plays(spark, rough_data))
    )
    for estimate, exact in zip(
        estimated_rows, sorted(to_multiset(run_sql(sql, rough_data))), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_rolling_distinct_uses_calendar_days_and_counts_empty_ids(frame):
    rows = [(1, "a"), (1, "a"), (1, ""), (7, "b"), (8, "c"), (9, None)]
    plays_df = frame(
        [(date(2018, 11, day), play) for day, play in rows] + [(None, "d")],
        "day date, play string",
    )
    weekly_df = estimate_rolling_distinct(
        build_daily_distinct_sketches(plays_df, F.col("day"), F.col("play")), days=7
    )
    assert_rows_equal(
        weekly_df.withColumn("partition_day", F.day("partition_day")),
        [(1, 3, 2, 2), (7, 1, 1, 3), (8, 1, 1, 2)],
    )


def test_line_length_quantiles_are_within_rank_error(spark, frame, rough_data):
    lengths = run_sql("SELECT length(line) FROM text_lines ORDER BY 1", rough_data)[
        0
    ].to_pylist()
    rows = sorted(
        to_multiset(estimates.approx_line_length_quantiles(spark, rough_data))
    )
    assert [(permille, count) for permille, _, count in rows] == [
        (p, len(lengths)) for p in (250, 500, 900, 990, 999)
    ]
    for permille, length, _ in rows:
        assert_rank_within(lengths, length, permille / 1000, 0.0005)
    assert_rows_equal(line_length_quantiles(frame([], "line string"), [500]), [])


def test_lag_quantiles_are_within_rank_error(spark, rough_data):
    sql = """
        SELECT date_trunc('minute', publish_ts), list_sort(list(epoch_us(delivered_ts) - epoch_us(publish_ts)))
        FROM topic_messages GROUP BY 1
    """
    lags_by_minute = dict(to_multiset(run_sql(sql, rough_data)).elements())
    for minute, count, max_lag, *percentiles in to_multiset(
        estimates.approx_delivery_lag_quantiles(spark, rough_data)
    ):
        lags = lags_by_minute.pop(minute)
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip([0.5, 0.95, 0.99], percentiles, strict=True):
            assert_rank_within(lags, lag, quantile, 0.005)
    assert not lags_by_minute


def test_finds_all_hot_keys_with_correct_counts(spark, rough_data):
    sql = """
        SELECT body, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_count
        FROM topic_messages WHERE body IS NOT NULL GROUP BY body QUALIFY estimated_count >= 0.0015 * total_count
    """
    assert_matches_sql(
        estimates.approx_hot_message_keys(spark, rough_data), sql, rough_data
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, rough_data):
    sql = """
        SELECT body, count(*), EXISTS (SELECT 1 FROM lookup_snapshots WHERE event_id = body)
        FROM topic_messages WHERE body IS NOT NULL GROUP BY body
    """
    estimated_rows = sorted(
        to_multiset(estimates.approx_lookup_prefilter(spark, rough_data))
    )
    exact_rows = sorted(to_multiset(run_sql(sql, rough_data)))
    assert [row[:2] for row in estimated_rows] == [row[:2] for row in exact_rows]
    outcomes = [
        (exact[2], estimate[2])
        for exact, estimate in zip(exact_rows, estimated_rows, strict=True)
    ]
    assert (True, False) not in outcomes
    assert outcomes.count((False, True)) <= 0.02 * outcomes.count((False, False)) + 3


def test_large_stored_bloom_filter_uses_under_four_bytes_per_key(spark, workspace):
    table = workspace.table("filter")
    table.replace(build_bloom_filter(spark.range(200_000), F.col("id")))
    assert (
        sum(
            Path(urlsplit(uri).path).stat().st_size for uri in table.read().inputFiles()
        )
        < 4 * 200_000
    )
    candidates_df = probe_bloom_filter(
        spark.range(400_000), F.col("id"), table.read()
    ).filter("maybe_known")
    assert candidates_df.filter("id < 200000").count() == 200_000
    assert candidates_df.filter("id >= 200000").count() < 0.005 * 200_000


def test_empty_bloom_filter_matches_no_keys(spark):
    assert_rows_equal(
        probe_bloom_filter(
            spark.range(1), F.col("id"), build_bloom_filter(spark.range(0), F.col("id"))
        ),
        [(0, False)],
    )


def test_volume_forecast_mae_is_comparable_to_hourly_mean_baseline(spark, rough_data):
    sql = """
        WITH counts AS (
            SELECT date_trunc('hour', date_time) AS start, count(*) AS n
            FROM play_records JOIN landed_files USING (file_id)
            WHERE file_kind = 'avro' AND write_mode = 'append' GROUP BY 1)
        SELECT start, coalesce(n, 0) AS actual, avg(actual) FILTER (day(start) <= 25) OVER (PARTITION BY hour(start))
        FROM range(TIMESTAMPTZ '2018-11-15', TIMESTAMPTZ '2018-11-29', INTERVAL 1 HOUR) hours(start)
        LEFT JOIN counts USING (start) QUALIFY day(start) > 25
    """
    forecast = sorted(
        to_multiset(estimates.forecast_hourly_load_volume(spark, rough_data))
    )
    baseline = sorted(to_multiset(run_sql(sql, rough_data)))
    assert [row[:2] for row in forecast] == [row[:2] for row in baseline]
    model_mae, baseline_mae = (
        sum(abs(actual - predicted) for _, actual, predicted in rows) / 72
        for rows in (forecast, baseline)
    )
    assert model_mae <= 1 + 1.1 * baseline_mae


def test_volume_forecast_is_unaffected_by_training_outlier_or_holdout_data(
    workspace, frame
):
    records_per_day = [5, 5, 10, 5, 5, 5, 40]
    times = [
        (at((24 * day + 20) * SECONDS_PER_HOUR),)
        for day, count in enumerate(records_per_day)
        for _ in range(count)
    ]
    training = DayRange(date(1970, 1, 1), date(1970, 1, 6))
    horizon = DayRange(date(1970, 1, 7), date(1970, 1, 7))
    model = workspace.table("model")
    scores = workspace.table("scores")
    forecast_df = forecast_volume(
        frame([*times, (None,)], "date_time timestamp"),
        training,
        horizon,
        model,
        scores,
    )
    assert_rows_equal(forecast_df.drop("hour_start"), [(40, 5.0), *[(0, 0.0)] * 23])
    assert model.read().count() == 24
    assert_rows_equal(scores.read(), [(35 / 24, (40 - 35 / 6) / 24)])


def test_bike_forecast_outperforms_previous_reading_baseline(spark, rough_data):
    sql = f"""
        SELECT text_id AS station_id, fetched_ts, max(bikes)::INT AS bikes,
               lag(max(bikes)::INT) OVER (PARTITION BY text_id ORDER BY fetched_ts) AS previous_bikes
        FROM ({TYPED_STATIONS_SQL}) WHERE text_id IS NOT NULL AND bikes BETWEEN 0 AND 10000
        GROUP BY text_id, fetched_ts
        QUALIFY previous_bikes IS NOT NULL AND fetched_ts >= TIMESTAMPTZ '2018-11-25 12:00:00Z'
    """
    forecast_df = estimates.forecast_station_bikes(spark, rough_data)
    assert_matches_sql(forecast_df.drop("predicted_bikes"), sql, rough_data)
    rows = forecast_df.collect()
    assert all(0 <= row.predicted_bikes < math.inf for row in rows)
    model_error = sum((row.predicted_bikes - row.bikes) ** 2 for row in rows)
    assert model_error < sum((row.previous_bikes - row.bikes) ** 2 for row in rows)


def test_bike_forecast_avoids_data_leakage_and_uses_previous_count_for_new_station(
    workspace, frame
):
    def run_forecast(last_count):
        rng = random.Random(0)
        counts = [
            int(20 + 10 * math.sin(hour * math.tau / 24)) + rng.randrange(3)
            for hour in range(39)
        ]
        feed_rows = []
        for hour, count in enumerate([*counts, last_count]):
            stations = [
                {"id": "old", "bikes": count},
                {"id": "new", "bikes": 7 if hour >= 38 else None},
            ]
            feed_rows.append(
                (
                    hour,
                    at(hour * SECONDS_PER_HOUR),
                    json.dumps({"data": {"stations": stations}}),
                )
            )
        feed_df = frame(feed_rows, DATASET_SCHEMAS["station_feeds"])
        return to_multiset(
            forecast_bikes(
                feed_df,
                at(36 * SECONDS_PER_HOUR),
                workspace.table("model"),
                workspace.table("scores"),
            ).drop("bikes")
        )

    baseline = run_forecast(last_count=13)
    assert baseline == run_forecast(last_count=9000)
    assert baseline[("new", at(39 * SECONDS_PER_HOUR), 7, 7.0)] == 1
