import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from plumbline.functions.times import HOUR
from plumbline.operators import joins, latest, summaries, windows
from plumbline.operators.order_statistics import values_at_ranks
from plumbline.operators.scans import (
    exclusive_scan,
    row_number,
    scan,
    inclusive_scan,
    total,
)
from plumbline.sources.frames import create_dataframe
from tests.builders import time_at
from tests.comparing import (
    assert_same_rows,
    is_close,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)


def skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", None, f"cold-{rng.randrange(60)}"])


def largest_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.fixture
def shuffles_as_written(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize("count", [0, 5, 3000])
def test_scan_matches_per_key_python_loop(spark, count):
    rng = random.Random(count)
    records = [
        (skewed_key(rng), step, rng.choice([None, *range(-5, 9)]))
        for step in range(count)
    ]
    df = create_dataframe(
        spark, rng.sample(records, count), "key string, step int, x int"
    )
    aggregations = {
        "n": row_number(),
        "sum": exclusive_scan(F.sum, "x"),
        "max": inclusive_scan(F.max, "x"),
        "all": total("x"),
    }

    seen_by_key = defaultdict(list)
    values_by_key = defaultdict(list)
    expected = []
    for key, _, x in records:
        values_by_key[key] += [] if x is None else [x]
    for key, step, x in records:
        preceding = [value for value in seen_by_key[key] if value is not None]
        seen_by_key[key].append(x)
        expected_aggregates = {
            "n": len(seen_by_key[key]),
            "sum": sum(preceding) if preceding else None,
            "max": max(preceding + ([] if x is None else [x]), default=None),
            "all": sum(values_by_key[key]) if values_by_key[key] else None,
        }
        expected.append({"key": key, "step": step, "x": x, **expected_aggregates})
    assert_same_rows(
        collect_dicts(scan(df, ["key"], ["step"], **aggregations)), expected
    )


def test_scan_distributes_hot_key_across_partitions(spark, shuffles_as_written):
    df = spark.range(40_000).withColumn("key", lit("hot"))
    assert largest_partition_fraction(scan(df, ["key"], ["id"], n=row_number())) < 0.3


def test_values_at_ranks_are_exact_for_sparse_dense_and_duplicate_values(spark):
    rng = random.Random(9)
    values = [
        -(2**63),
        2**63 - 1,
        *[7] * 300,
        *range(-200, 200),
        *range(2**60, 2**60 + 300),
    ]
    values += [
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63) for _ in range(20)
    ]
    df = create_dataframe(spark, zip([None, *values]), "x bigint")
    actual = values_at_ranks(
        df, "x", lambda count: [0, *range(1, count + 1, 37), count + 1]
    )
    assert actual == [None, *sorted(values)[::37], None]


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(3)

    def random_timestamp():
        return rng.choice([None, *(time_at(hours=hour) for hour in range(60))])

    history = [
        (skewed_key(rng), random_timestamp(), n, rng.choice([None, "x", "y"]))
        for n in range(300)
    ]
    lookups = [(n, skewed_key(rng), random_timestamp()) for n in range(1500)]
    ttl = timedelta(hours=2)
    joined_df = joins.as_of_join(
        create_dataframe(spark, lookups, "id int, key string, asked timestamp"),
        create_dataframe(
            spark, history, "key string, happened timestamp, tie int, value string"
        ),
        ["key"],
        "asked",
        ["happened", "tie"],
        ttl,
    )

    def find_latest_match(key, as_of):
        candidates = [
            row[1:] for row in history if key and as_of and row[0] == key and row[1]
        ]
        return max(
            (row for row in candidates if as_of - ttl <= row[0] <= as_of),
            default=(None,) * 3,
        )

    expected = [
        (lookup_id, *find_latest_match(key, as_of)) for lookup_id, key, as_of in lookups
    ]
    assert collect_sorted_tuples(joined_df, "id", "match.*") == expected


def test_as_of_join_distributes_hot_key_and_timestamp_across_partitions(
    spark, shuffles_as_written
):
    lookups_df = spark.range(40_000).withColumns(
        {"key": lit("hot"), "asked": lit(time_at(days=1))}
    )
    history_df = create_dataframe(
        spark, [("hot", time_at(), 7)], "key string, happened timestamp, value int"
    )
    joined_df = joins.as_of_join(lookups_df, history_df, ["key"], "asked", ["happened"])
    assert largest_partition_fraction(joined_df) < 0.3
    assert joined_df.filter("match.value = 7").count() == 40_000


def test_lookup_salts_hot_and_null_keys_and_keeps_every_row(spark, shuffles_as_written):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id"))
    fact_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 20_000, 3).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = joins.lookup(fact_df, lookup_df, ["key"])
    assert largest_partition_fraction(joined_df) < 0.3
    assert collect_sorted_tuples(joined_df, "id", "value") == collect_sorted_tuples(
        fact_df.join(lookup_df, "key", "left"), "id", "value"
    )


def test_dimension_is_broadcast_only_within_row_limit(spark, shuffles_as_written):
    fact_df = spark.range(100)
    dimension_df = spark.range(50).withColumn("value", col("id") * 2)
    broadcast_join_df, shuffle_join_df = (
        joins.lookup_dimension(fact_df, dimension_df, ["id"], max_rows=n)
        for n in (50, 49)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_tuples(broadcast_join_df) == collect_sorted_tuples(
        shuffle_join_df
    )


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    records = [
        ("a", 1, "x", 1.0),
        ("a", 2, None, 2.0),
        ("a", 2, "", None),
        (None, 1, "y", 4.0),
    ]
    df = create_dataframe(
        spark, records, "key string, time int, tie string, value double"
    )
    latest_df = latest.latest_per_key(df, ["key"], ["time", "tie"])
    assert collect_sorted_tuples(latest_df) == [(None, 1, "y", 4.0), ("a", 2, "", None)]


def test_top_n_per_key_limits_rows_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_n_df = latest.top_n_per_key(df, ["key"], ["id"], 2, "place")
    assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)
    assert collect_sorted_tuples(top_n_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]


@pytest.mark.parametrize(("aggregate", "in_python"), [(F.sum, sum), (F.max, max)])
def test_rolling_window_start_is_exclusive_at_microsecond_precision(
    spark, aggregate, in_python
):
    rng = random.Random(5)
    timestamps = [
        time_at(minutes=20 * step, microseconds=jitter)
        for step in range(30)
        for jitter in (-1, 0, 1)
    ]
    records = [
        (rng.choice(["a", None]), rng.choice(timestamps), rng.random())
        for _ in range(120)
    ]
    df = create_dataframe(spark, records, "key string, time timestamp, x double")

    def aggregate_trailing_hour(key, window_end):
        return in_python(
            x for k, t, x in records if k == key and window_end - HOUR < t <= window_end
        )

    expected = [
        {"key": k, "time": t, "x": aggregate_trailing_hour(k, t)}
        for k, t in {row[:2] for row in records}
    ]
    actual_df = windows.rolling_aggregate(df, "time", ["key"], HOUR, aggregate, "x")
    assert_same_rows(collect_dicts(actual_df), expected)


def test_trailing_sums_window_end_is_inclusive(spark):
    df = create_dataframe(
        spark, [(time_at(),), (time_at(microseconds=1),)], "time timestamp"
    )
    sums_df = windows.trailing_sums(
        df, "time", [], timedelta(minutes=2), {"rows": F.count("*")}
    )
    assert collect_sorted_tuples(sums_df) == [
        (time_at(), 1),
        (time_at(minutes=1), 2),
        (time_at(minutes=2), 1),
    ]


def test_describe_matches_numpy(spark):
    large_sample = (
        np.random.default_rng(2).integers(0, 900, 2001).astype(float).tolist()
        + [5.0] * 1000
    )
    groups = {"few": [1.0, 2.0, 3.0, 10.0], "many": large_sample, "same": [0.1] * 3}
    records = [
        (name, x)
        for name, values in groups.items()
        for x in [*values, None, math.nan, math.inf]
    ]
    df = create_dataframe(spark, [*records, ("single", 7.0)], "name string, x double")
    expected = [
        (
            name,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in groups.items()
    ]
    expected.append(("single", 1, 7.0, None, *[7.0] * 5))
    assert is_close(
        collect_sorted_tuples(summaries.describe(df, "x", ["name"])), expected
    )
