"""Approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest

from hailstone import schemas
from hailstone.plans.exploration import estimates
from hailstone.plans.exploration.sql import IS_POSITIVE
from hailstone.plans.sql import VALID_TRIPS, number
from tests.builders import day, trip, write_tables
from tests.compare import run_sql, to_sorted_tuples


def compute_exact_rows(data_dir, query):
    return sorted(tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_fare_quartiles_are_within_rank_error_bound(spark, either_dir):
    fares = compute_exact_rows(
        either_dir,
        f"SELECT file_month, fare_amount FROM trip_files WHERE {IS_POSITIVE}",
    )
    actual = to_sorted_tuples(estimates.approx_fare_quartiles(spark, either_dir))
    assert [row[0] for row in actual] == [*sorted({month for month, _ in fares}), "all"]
    for month, trip_count, *quartiles, iqr in actual:
        values = np.array(
            [fare for file_month, fare in fares if month in (file_month, "all")]
        )
        assert (trip_count, iqr) == (len(values), quartiles[2] - quartiles[0])
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (probability + 0.001) * trip_count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * trip_count - 1


def test_column_cardinalities(spark, either_dir):
    exprs = {
        f.name: number(f.name) if f.dataType == schemas.DOUBLE else f.name
        for f in schemas.RAW_TRIPS
    }
    queries = (
        f"SELECT '{name}', count({x}), count(DISTINCT {x}) FROM yellow_trips"
        for name, x in exprs.items()
    )
    expected = [
        (name, non_null, about(n))
        for name, non_null, n in compute_exact_rows(
            either_dir, " UNION ALL ".join(queries)
        )
    ]
    assert (
        to_sorted_tuples(estimates.approx_column_cardinality(spark, either_dir))
        == expected
    )


def test_all_null_or_nan_column_has_zero_cardinality(spark, data_dir):
    write_tables(data_dir, yellow_trips=[trip(extra=None), trip(extra=float("nan"))])
    assert ("extra", 0, 0) in to_sorted_tuples(
        estimates.approx_column_cardinality(spark, data_dir)
    )


def test_busy_routes(spark, either_dir):
    query = """
        SELECT pulocationid, dolocationid, count(*) AS n, (sum(n) OVER ())::BIGINT AS total FROM yellow_trips
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2 QUALIFY n >= 0.0045 * total"""
    assert to_sorted_tuples(
        estimates.approx_busy_routes(spark, either_dir)
    ) == compute_exact_rows(either_dir, query)


def test_routes_by_period(spark, either_dir):
    queries = (
        f"""SELECT '{grain}', date_trunc('{grain}', partition_date)::DATE, count(*),
            count(DISTINCT (pulocationid, dolocationid)) FROM ({VALID_TRIPS}) GROUP BY 2"""
        for grain in ("day", "week", "month")
    )
    expected = [
        (*period, about(route_count))
        for *period, route_count in compute_exact_rows(
            either_dir, " UNION ALL ".join(queries)
        )
    ]
    assert (
        to_sorted_tuples(estimates.approx_routes_by_period(spark, either_dir))
        == expected
    )


def test_weekly_rollup_uses_stored_daily_aggregates_after_source_trips_are_deleted(
    spark, data_dir, warehouse_dir
):
    write_tables(
        data_dir,
        yellow_trips=[
            trip("2025-01-06 10:00"),
            trip("2025-01-06 10:00", dolocationid=3),
        ],
    )
    estimates.approx_routes_by_period(spark, data_dir, warehouse_dir)
    write_tables(data_dir, yellow_trips=[trip("2025-01-12 10:00")])
    periods_df = estimates.approx_routes_by_period(
        spark, data_dir, warehouse_dir, first_day=day("2025-01-12")
    )
    assert to_sorted_tuples(periods_df.filter("grain = 'week'")) == [
        ("week", day("2025-01-06"), 3, 2)
    ]
