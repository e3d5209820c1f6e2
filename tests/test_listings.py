import math

import numpy as np
import pytest

from plumbline.jobs.splits import read_listings, read_splits, write_splits
from plumbline.listings import cleaning
from plumbline.plans import listings as plans
from plumbline.plans.shared_sql import PROPERTY_TYPE
from plumbline.schemas import MissingColumnsError
from plumbline.sources.csv_files import write_csv
from plumbline.sources.tables import load, read_table
from tests.builders import make_city_prices_df, listings, make_priced_listings
from tests.comparing import (
    assert_quantiles_close,
    assert_same_rows,
    is_close,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def make_listings_with_overrides(spark, *overrides: dict):
    return listings(
        spark,
        [
            row | override
            for row, override in zip(make_priced_listings(len(overrides)), overrides)
        ],
    )


def test_invalid_listings_are_excluded_and_report_offending_columns(spark):
    listings_df = make_listings_with_overrides(
        spark,
        {"city": None},
        {"floor": None, "price": math.nan},
        {"condo_fee": -math.inf},
    )
    valid_df = cleaning.get_training_rows(listings_df)
    assert collect_sorted_tuples(valid_df, "listing_id") == [(0,)]
    assert collect_dicts(cleaning.get_training_rows(valid_df)) == collect_dicts(
        valid_df
    )
    invalid_rows = collect_sorted_tuples(
        cleaning.get_invalid_listings(listings_df), "listing_id", "offending_columns"
    )
    assert invalid_rows == [(1, ["floor", "price"]), (2, ["condo_fee"])]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="floor, price"):
        cleaning.get_training_rows(
            make_listings_with_overrides(spark, {}).drop("floor", "price")
        )


def test_base_prices_update_only_on_exact_city_match(spark):
    listings_df = make_listings_with_overrides(
        spark,
        {"city": "Lagoa Alta", "base_price_m2": None},
        {"city": "Lagoa Alta", "base_price_m2": 8600.0},
        {"city": "lagoa alta", "base_price_m2": math.nan},
        {"city": None, "base_price_m2": None},
    )
    refreshed_df = cleaning.with_current_base_prices(
        listings_df, make_city_prices_df(spark)
    )
    expected = [
        (0, 8600, True),
        (1, 8600, False),
        (2, math.nan, False),
        (3, None, False),
    ]
    assert is_close(
        collect_sorted_tuples(refreshed_df, "listing_id", "base_price_m2", "changed"),
        expected,
    )


def test_house_rule_skips_apartments_and_is_idempotent(spark):
    inputs = [
        ("casa", 650.0, 0),
        ("house", None, None),
        ("house", math.nan, 3),
        ("loft", None, None),
    ]
    columns = ("property_type", "condo_fee", "parking_spaces")
    adjusted_df = cleaning.with_house_rule(
        make_listings_with_overrides(
            spark, *(dict(zip(columns, values), floor=8) for values in inputs)
        )
    )
    actual = collect_sorted_tuples(
        adjusted_df, "listing_id", "property_type_label", "floor", *columns[1:]
    )
    expected = [
        (0, "Casa", 0, 350, 1),
        (1, "Casa", 0, 0, 1),
        (2, "Casa", 0, math.nan, 3),
    ]
    assert is_close(actual, [*expected, (3, "Apartamento", 8, None, None)])
    assert_same_rows(
        collect_dicts(cleaning.with_house_rule(adjusted_df)), collect_dicts(adjusted_df)
    )


def test_assigned_listing_ids_are_independent_of_row_order(spark, tmp_path):
    listings_df = listings(spark, make_priced_listings(40) * 2).drop("listing_id")
    results = []
    for sort_column in ("price", "floor"):
        write_csv(listings_df.orderBy(sort_column), str(tmp_path / sort_column))
        results.append(
            collect_sorted_tuples(
                read_listings(spark, str(tmp_path / sort_column), assign_ids=True)
            )
        )
    assert results[0] == results[1]
    assert [row[0] for row in results[0]] == list(range(1, 81))


def test_write_splits_preserves_all_listings_and_overwrites_on_rerun(
    spark, medium_data, tmp_path
):
    source_df = load(spark, medium_data, "listings")
    write_splits(source_df.limit(10), str(tmp_path))
    write_splits(source_df, str(tmp_path))
    splits = read_splits(spark, str(tmp_path))
    assert_same_rows(
        [row for split_df in splits for row in collect_dicts(split_df)],
        collect_dicts(source_df),
    )
    for name, split_df in {"reference": splits.train, "current": splits.test}.items():
        expected_df = split_df.drop("price")
        written_df = read_table(spark, f"{tmp_path}/{name}", expected_df.schema.toDDL())
        assert_same_rows(collect_dicts(written_df), collect_dicts(expected_df))


def test_split_query_returns_each_price_once(spark, small_data):
    actual_df = plans.split_listings(spark, small_data).drop("split")
    assert_same_rows(
        collect_dicts(actual_df),
        collect_dicts(load(spark, small_data, "listings").select(*actual_df.columns)),
    )


def test_approximate_quartiles_are_within_rank_tolerance(spark, medium_data):
    sql = f"SELECT region, {PROPERTY_TYPE} AS kind, list(price) AS prices FROM listings"
    reference_rows = run_sql(
        f"{sql} WHERE isfinite(price) GROUP BY ALL", medium_data
    ).to_pylist()
    prices_by_group = {
        (row["region"], row["kind"]): row["prices"] for row in reference_rows
    }
    for row in plans.describe_prices_approx(spark, medium_data).collect():
        prices = prices_by_group.pop((row.region, row.property_type))
        assert (row.price_count, row.price_min, row.price_max) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert_quantiles_close(prices, {0.25: row.p25, 0.5: row.p50, 0.75: row.p75})
    assert not prices_by_group
