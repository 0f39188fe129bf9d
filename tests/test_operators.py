"""Test the general-purpose operators against brute-force reference results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from hailstone.functions.values import cents, magnitude_bucket
from hailstone.operators.cumulative import exact_quantiles, running_totals
from hailstone.operators.layout import is_clustered, ensure_parallelism
from hailstone.operators.lookup import LookupTable, bloom_filter_by_keys
from hailstone.operators.places import parse_map_elements
from hailstone.operators.ranking import sample_per_group
from hailstone.operators.spans import merge_spans
from hailstone.plans.permits import events
from hailstone.plans.places import flatten
from hailstone.plans.weather import nested, series
from hailstone.sources.literal import create_literal_df
from tests.builders import (
    NAN,
    at,
    poi_extract,
    make_df,
    node,
    permit,
    weather,
    write_tables,
)
from tests.compare import assert_same_rows, records, to_sorted_tuples


def test_cents_are_exact_for_every_two_decimal_amount(spark):
    amounts_df = spark.range(-200_000, 200_000).selectExpr(
        "id * 7919 AS expected", "id * 7919 / 100 AS amount"
    )
    assert amounts_df.filter(cents("amount") != col("expected")).count() == 0
    edge_cases_df = create_literal_df(
        spark, [(None,), (NAN,), (0.125,), (-0.125,)], "amount DOUBLE"
    )
    assert to_sorted_tuples(edge_cases_df.select(cents("amount"))) == [
        (-13,),
        (0,),
        (0,),
        (13,),
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_quantiles_match_numpy(spark, bucketed):
    rng = random.Random(1)
    groups = {
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [5.0],
        "hot": [7.0] * 500 + [rng.uniform(-1e6, 1e6) for _ in range(400)],
        None: [rng.gauss(0, 1) for _ in range(301)],
    }
    df = create_literal_df(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        "key STRING, x DOUBLE",
    )
    probabilities = {"least": 0, "q1": 0.25, "p90": 0.9, "most": 1}
    actual_df = exact_quantiles(
        df,
        ["key"],
        "x",
        probabilities,
        bucket=magnitude_bucket("x") if bucketed else None,
    )
    expected = [
        (key, len(xs), *map(float, np.quantile(xs, list(probabilities.values()))))
        for key, xs in groups.items()
    ]
    assert_same_rows(to_sorted_tuples(actual_df), expected)


def test_running_totals_carry_across_buckets(spark):
    amounts = [random.Random(n).randint(-5, 9) for n in range(100)]
    df = create_literal_df(
        spark,
        [(None, n, amount) for n, amount in enumerate(amounts)],
        "k INT, n INT, a BIGINT",
    )
    totals_df = running_totals(df, ["k"], "n", ["a"], expr("n div 7")).select(
        "n", "a_so_far", "a_in_all"
    )
    assert to_sorted_tuples(totals_df) == [
        (n, cumsum, sum(amounts)) for n, cumsum in enumerate(accumulate(amounts))
    ]


def joined_names(spark):
    lookup = LookupTable(
        create_literal_df(
            spark, [(1, "one"), (2, "two"), (None, "none")], "id INT, name STRING"
        ),
        "id",
    )
    facts_df = create_literal_df(spark, [(1,)] * 50 + [(3,), (None,)], "code INT")
    joined_df = lookup.join(facts_df, "code", prefix="code_")
    assert joined_df.columns == ["code", "code_name"]
    assert Counter(to_sorted_tuples(joined_df)) == {
        (1, "one"): 50,
        (3, None): 1,
        (None, None): 1,
    }
    return lookup


def test_small_lookup_is_broadcast(spark):
    assert joined_names(spark).is_small


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookup_is_salted_without_dropping_or_duplicating_rows(spark):
    assert not joined_names(spark).is_small


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    num_groups = 3000
    df = spark.range(num_groups).selectExpr(
        "id", "explode(array('a', 'b', 'c', 'hot', 'hot', 'hot')) AS kind"
    )
    sample = to_sorted_tuples(sample_per_group(df, ["id"], 2, 1, "place"))
    counts = Counter(kind for _, kind, _ in sample)
    assert counts == pytest.approx(
        {"a": 1000, "b": 1000, "c": 1000, "hot": 3000}, abs=120
    )
    duplicate_pairs = sum(
        first[1] == second[1]
        for first, second in zip(sample[::2], sample[1::2], strict=True)
    )
    assert duplicate_pairs == pytest.approx(num_groups / 5, abs=90)

    assert (
        to_sorted_tuples(sample_per_group(df.repartition(3), ["id"], 2, 1, "place"))
        == sample
    )
    assert to_sorted_tuples(sample_per_group(df, ["id"], 2, 2, "place")) != sample


@pytest.mark.parametrize("limit", [1, 5, 6, 200, 1000])
def test_latest_permits_limit_handles_tied_start_dates(spark, limit):
    starts = (
        ["2024-01-09 10:00"] * 5
        + ["2024-01-08 10:30", "2024-01-08 10:00"] * 100
        + ["2024-01-01 00:00"]
    )
    rows = [permit(index % 70, start) for index, start in enumerate(starts)]
    expected = sorted(
        rows, key=lambda row: (-row["start_date"].timestamp(), row["event_id"])
    )[:limit]
    actual_df = events.get_latest_by_start_date(make_df(spark, "permits", rows), limit)
    assert_same_rows(
        records(actual_df),
        [{"row_no": row_no, **row} for row_no, row in enumerate(expected, 1)],
    )


def test_spans_merge_when_within_max_gap_or_contained_in_longer_span(spark):
    def make_span(start_minute, end_minute):
        return tuple(
            at("2025-03-09 01:30") + timedelta(minutes=minutes)
            for minutes in (start_minute, end_minute)
        )

    spans = [
        make_span(0, 0),
        make_span(10, 10),
        make_span(20.001, 21),
        make_span(100, 300),
        make_span(120, 121),
        make_span(310, 311),
    ]
    df = create_literal_df(
        spark,
        [(None, *s, 1) for s in spans],
        "k INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ, n INT",
    )
    merged_df = merge_spans(df, ["k"], "a", "b", 600, expr("sum(n) AS n")).drop("k")
    assert to_sorted_tuples(merged_df) == [
        (*make_span(0, 10), 2),
        (*make_span(20.001, 21), 1),
        (*make_span(100, 311), 3),
    ]


def test_gaps_are_interpolated_once_regardless_of_block_boundaries(spark):
    hours = list(accumulate(random.Random(2).choices([1, 2, 3, 4], k=300)))
    start = at("2025-01-01 00:00")
    readings_df = create_literal_df(
        spark,
        [(1.0, 2.0, start + timedelta(hours=hour), hour / 100) for hour in hours],
        "request_lat DOUBLE, request_lon DOUBLE, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE",
    )
    expected = [
        (1.0, 2.0, start + timedelta(hours=hour), next_hour - prev_hour - 1, hour / 100)
        for prev_hour, next_hour in zip(hours, hours[1:], strict=False)
        if next_hour - prev_hour <= 3
        for hour in range(prev_hour + 1, next_hour)
    ]
    assert_same_rows(
        to_sorted_tuples(series.interpolate_gaps(readings_df, 3)), expected
    )


def test_clustering_is_detected_from_values_per_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 6400, numPartitions=8 * cores).selectExpr(
        "id div 100 AS sorted", "id % 64 AS mixed"
    )
    assert is_clustered(df, "sorted")
    assert not is_clustered(df, "mixed")
    assert ensure_parallelism(df) is df


def test_strict_flattening_fails_on_a_malformed_row(spark, data_dir):
    write_tables(data_dir, weather=[weather()])
    assert nested.flatten_weather_typed(spark, data_dir, strict=True).count() == 2
    write_tables(
        data_dir,
        weather=[weather(), weather(rain=[0.0]), weather(times=["--:--", None])],
    )
    with pytest.raises(ValueError, match="2 rows"):
        nested.flatten_weather_typed(spark, data_dir, strict=True)


def test_wide_pois_have_same_tags_as_long_format(spark, sample_dir):
    long_rows = records(flatten.flatten_pois(spark, sample_dir))
    wide_rows = records(flatten.flatten_pois_wide(spark, sample_dir))
    assert len(wide_rows) == len(
        {(row["extract_id"], row["element_index"]) for row in long_rows}
    )
    assert {
        (row["extract_id"], row["element_index"], name.removesuffix("#2"), value)
        for row in wide_rows
        for name, value in row.items()
        if name.startswith("tags.") and value is not None
    } == {
        (row["extract_id"], row["element_index"], row["column_name"], row["tag_value"])
        for row in long_rows
        if row["tag_value"] is not None
    }


def test_pivot_column_names_for_special_keys_are_independent_of_frequency(spark):
    special_tags = {
        "": "empty",
        "FIXME": "1",
        "_corrupt_record": "{",
        "a.b`c": '"\n',
        "fixme": "",
    }
    elements_df = parse_map_elements(
        make_df(
            spark,
            "poi_extracts",
            [poi_extract(1, [node(1, 0, 0, **special_tags), {"id": 2}])],
        )
    )
    wide_df = flatten.pivot_map_column(elements_df.select("id", "tags"))
    assert wide_df.columns == [
        "id",
        "tags.",
        "tags.FIXME",
        "tags._corrupt_record",
        "tags.a.b`c",
        "tags.fixme#2",
    ]
    assert to_sorted_tuples(wide_df) == [(1, *special_tags.values()), (2, *[None] * 5)]
    augmented_df = elements_df.select("id", "tags").union(
        spark.sql("SELECT 3L, map('fixme', 'again')")
    )
    assert flatten.pivot_map_column(augmented_df).columns == wide_df.columns
    assert flatten.pivot_map_column(augmented_df, ["fixme"]).columns == [
        "id",
        "tags.fixme",
    ]
    assert flatten.pivot_map_column(
        elements_df.select("id", "tags").filter("id = 2")
    ).columns == ["id"]


def test_wide_pois_preserve_fields_not_in_schema(spark, data_dir):
    way = {
        "type": "way",
        "id": 2,
        "ID": "x",
        "nodes": [1, 2],
        "center": {"lat": 1.5, "box": {"top": None}},
    }
    write_tables(
        data_dir,
        poi_extracts=[poi_extract(1, [node(1, 40.7, -74, name="Quay"), way, None])],
    )
    wide_df = flatten.flatten_pois_wide(spark, data_dir)
    assert wide_df.columns[3:] == [
        "id",
        "lat",
        "lon",
        "ID#2",
        "center.box.top",
        "center.lat",
        "nodes",
        "tags.name",
    ]
    assert [row[3:] for row in to_sorted_tuples(wide_df)] == [
        (1, 40.7, -74.0, None, None, None, None, "Quay"),
        (2, None, None, "x", None, "1.5", "[1,2]", None),
        (None,) * 8,
    ]


def test_pivot_creates_one_column_per_key_for_thousands_of_keys(spark):
    elements_df = spark.range(0, 2005, numPartitions=1).selectExpr(
        "id", "map(format_string('k%04d', id), 'x') AS tags"
    )
    wide_df = flatten.pivot_map_column(elements_df)
    assert wide_df.columns == ["id", *(f"tags.k{n:04d}" for n in range(2005))]
    assert to_sorted_tuples(wide_df.filter("`tags.k2004` = 'x'").select("id")) == [
        (2004,)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    facts_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    matched_keys = {
        key
        for (key,) in to_sorted_tuples(
            bloom_filter_by_keys(
                facts_df, facts_df.filter("nvl(key, 0) % 100 = 0"), ["key"]
            )
        )
    }
    assert {None, *range(100, 100_000, 100)} <= matched_keys and len(
        matched_keys
    ) < 1010


def test_prefiltering_large_groups_does_not_change_sample(spark, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "nullif(id % 2, 0) AS kind", "IF(id % 3 = 0, -1, id) AS value"
    )
    sample = to_sorted_tuples(
        sample_per_group(df, ["kind"], 10, 1, "place", size="rows")
    )
    monkeypatch.setattr("hailstone.operators.ranking._BUCKETS_PER_DRAW", 1)
    assert (
        to_sorted_tuples(sample_per_group(df, ["kind"], 10, 1, "place", size="rows"))
        == sample
    )
    assert len(sample) == 20 and {size for _, _, size, _ in sample} == {30_000}
    assert 2 <= sum(value == -1 for _, value, *_ in sample) <= 12
