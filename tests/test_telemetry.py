import math

import pytest

from plumbline import schemas
from plumbline.plans import telemetry as plans
from plumbline.sources.frames import create_dataframe
from plumbline.telemetry import counters, gauges, serving
from tests.builders import time_at, make_log_row, sample
from tests.comparing import assert_quantiles_close, run_sql, collect_sorted_tuples


def make_metric_samples_df(spark, records):
    return create_dataframe(spark, records, schemas.METRIC_SAMPLES)


def test_serving_metrics_deduplicate_rows_and_use_first_row_per_request(spark):
    batch_rows = [
        make_log_row(1, 2, latency_ms=999.0),
        make_log_row(1, 1),
        make_log_row(1, 1),
    ]
    rows = [
        *batch_rows,
        make_log_row(2, status="error", model_name=""),
        make_log_row(3, status="error", model_name=None),
    ]
    log_df = create_dataframe(spark, rows, schemas.PREDICTION_LOG)
    totals = collect_sorted_tuples(
        serving.count_by_status(log_df), "model_name", "prediction_total", "grand_total"
    )
    assert totals == [("m", 2, 4), ("unknown", 2, 4)]
    buckets_df = serving.compute_latency_histogram(log_df).filter("model_name = 'm'")
    assert collect_sorted_tuples(buckets_df, "le_ms", "bucket_count")[:3] == [
        (5, 0),
        (10, 0),
        (25, 1),
    ]
    batch_size_histogram = collect_sorted_tuples(
        serving.compute_batch_size_histogram(log_df),
        "requests",
        "records",
        "le_1",
        "le_2",
    )
    assert batch_size_histogram == [(1, 2, 0, 1)]


@pytest.mark.parametrize(
    ("latencies", "p95"),
    [
        ([1.0], 4.75),
        ([20.0] * 19 + [90.0], 25),
        ([20.0, 30.0], 47.5),
        ([6e4], 10000),
    ],
)
def test_p95_is_interpolated_within_its_bucket(spark, latencies, p95):
    rows = [
        make_log_row(request_id, latency_ms=latency)
        for request_id, latency in enumerate(latencies)
    ]
    latency_df = serving.compute_rolling_latency(
        create_dataframe(spark, rows, schemas.PREDICTION_LOG)
    )
    assert collect_sorted_tuples(latency_df, "p95_ms") == [(pytest.approx(p95),)] * 5


def test_request_rates_handle_counter_resets_nan_samples_and_gaps(spark):
    scrapes = [(0, 100), (15, 110), (15, 110), (30, math.nan), (45, 4), (7200, 9)]
    other_instance_sample = sample(20, 5000, instance="b")
    rates_df = counters.compute_request_rates(
        make_metric_samples_df(
            spark, [*(sample(*scrape) for scrape in scrapes), other_instance_sample]
        )
    )
    increases = dict(collect_sorted_tuples(rates_df, "window_end", "increase"))
    actual = [increases.get(time_at(minutes=minute)) for minute in (0, 1, 5, 6, 120)]
    assert actual == [0, 14, 14, None, 5]


def test_handler_p95_handles_histogram_edge_cases(spark):
    bucket_increases = {
        "ordinary": {"0.1": 50, "1": 40, "1.0": 60, "+Inf": 100, "soon": 900},
        "falling": {"0.5": 10, "+Inf": 4},
        "slow": {"0.5": 1, "+Inf": 10},
        "idle": {"0.5": 0, "+Inf": 0},
        "unbounded": {"+Inf": 3},
        "open": {"0.5": 3},
    }
    records = [
        sample(seconds, value, counters.DURATION_METRIC, handler=handler, le=bound)
        for handler, counts in bucket_increases.items()
        for bound, count in counts.items()
        for seconds, value in ((1, 0), (2, count))
    ]
    latency_df = (
        counters.compute_handler_p95_latency(make_metric_samples_df(spark, records))
        .drop("window_end")
        .distinct()
    )
    assert collect_sorted_tuples(latency_df) == [
        ("falling", 10, pytest.approx(475)),
        ("idle", 0, None),
        ("open", None, None),
        ("ordinary", 100, pytest.approx(910)),
        ("slow", 10, 500),
        ("unbounded", 3, None),
    ]


def test_max_drift_score_uses_latest_value_per_series(spark):
    records = [
        sample(1, 0.9, gauges.DATA_DRIFT_METRIC),
        sample(2, 0.1, gauges.DATA_DRIFT_METRIC),
    ]
    records.append(sample(-200, 0.4, gauges.PREDICTION_DRIFT_METRIC))
    max_scores = collect_sorted_tuples(
        gauges.compute_max_drift_scores(make_metric_samples_df(spark, records)).drop(
            "model_name"
        )
    )
    assert (time_at(minutes=1), 2, 0.4) in max_scores and (
        time_at(minutes=2),
        1,
        0.1,
    ) in max_scores


def test_drift_intervals_span_gaps_nan_samples_and_partitions(spark):
    flags = [0] * 100 + [1, math.nan, 1] + [0] * 50
    records = [
        sample(900 * step, flag, gauges.DRIFT_FLAG_METRIC)
        for step, flag in enumerate(flags)
    ]
    start_times = [time_at(seconds=900 * step) for step in (0, 100, 103)]
    intervals_df = gauges.compute_drift_intervals(
        make_metric_samples_df(spark, records)
    )
    assert collect_sorted_tuples(
        intervals_df, "started_at", "ended_at", "drift_detected", "scrapes"
    ) == [
        (start_times[0], start_times[1], False, 100),
        (start_times[1], start_times[2], True, 2),
        (start_times[2], None, False, 50),
    ]


def test_approximate_latency_percentiles_are_within_rank_tolerance(spark, medium_data):
    sql = """
        SELECT logged_at::DATE AS day, endpoint, list(latency_ms) AS latencies FROM (
            SELECT DISTINCT ON (request_id) * FROM prediction_log ORDER BY request_id, record_no
        ) GROUP BY ALL"""
    latencies_by_group = {
        (row["day"], row["endpoint"]): row["latencies"]
        for row in run_sql(sql, medium_data).to_pylist()
    }
    for row in plans.latency_percentiles_approx(spark, medium_data).collect():
        latencies = latencies_by_group.pop((row.log_date, row.endpoint))
        assert (row.requests, row.max_ms) == (len(latencies), max(latencies))
        assert_quantiles_close(
            latencies, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}
        )
    assert not latencies_by_group
