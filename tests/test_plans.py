"""Test the physical plan properties that the jobs rely on at scale."""

import math
import re

import pytest

from hailstone.catalog import JOBS
from hailstone.operators import layout
from hailstone.operators.lookup import LookupTable
from hailstone.plans.loading.ingest import select_loadable_trips
from hailstone.plans.marts.curated import build_curated_trips
from hailstone.sources.landed import LandingZone
from hailstone.sources.warehouse import TRIPS, WEATHER, ZONES, Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_validation_uses_pruned_scan_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["validate_trips"](spark, awkward_dir))
    assert "Exchange" not in operators(plan)
    assert "GreaterThanOrEqual(partition_date,2025-01-01)" in plan


def test_daily_load_pushes_down_month_and_timestamp_filters(
    spark, awkward_dir, plan_of
):
    trips_df = select_loadable_trips(
        LandingZone(spark, awkward_dir).trip_files(["2025-01"])
    )
    plan = plan_of(trips_df.where("partition_date = DATE '2025-01-05'"))
    assert "EqualTo(file_month,2025-01)" in plan
    assert "LessThan(tpep_pickup_datetime,2025-01-06T00:00)" in plan


def test_reports_prune_unused_columns(spark, awkward_dir, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(JOBS["route_travel_times"](spark, awkward_dir)),
    )
    assert len(read_schema.split(",")) == 6


def test_curated_trips_use_broadcast_joins_without_shuffle(spark, awkward_dir, plan_of):
    warehouse = Warehouse(spark, awkward_dir)
    plan_nodes = operators(
        plan_of(build_curated_trips(*map(warehouse.read, (TRIPS, ZONES, WEATHER))))
    )
    assert (plan_nodes.count("BroadcastHashJoin"), plan_nodes.count("Exchange")) == (
        3,
        0,
    )


def test_duplicate_trips_are_counted_in_tasks_of_bounded_size(
    spark, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10, raising=False)
    num_partitions = math.ceil(Warehouse(spark, sample_dir).read(TRIPS).count() / 10)
    plan = plan_of(JOBS["drop_repeated_loads"](spark, sample_dir))
    plan_nodes = [
        node for node in operators(plan) if node in ("Exchange", "HashAggregate")
    ]
    assert plan_nodes[:3] == ["Exchange", "HashAggregate", "HashAggregate"]
    assert f", {num_partitions}), REPARTITION_BY_NUM" in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, plan_of):
    plan = plan_of(LookupTable(spark.range(3), "id").join(spark.range(9)))
    assert "SortMergeJoin" in operators(plan)
    assert re.search(r"hashpartitioning\(_key_id#\w+, _salt", plan)


@pytest.mark.parametrize(
    "name", ["preview_trips", "daily_weather_summary", "quarantine_review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(JOBS[name](spark, awkward_dir))
    )


@pytest.mark.parametrize("name", ["fare_reversals", "quarantine_review_sample"])
def test_trips_are_filtered_by_broadcast_join_before_first_shuffle(
    spark, awkward_dir, plan_of, name
):
    plan_nodes = operators(plan_of(JOBS[name](spark, awkward_dir)))
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")


@pytest.mark.parametrize(
    "name", ["flatten_pois", "slice_weather_days", "fill_weather_gaps"]
)
def test_each_json_payload_is_parsed_once(spark, awkward_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, awkward_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "pois_in_areas",
        "nearest_transit_stop",
        "permit_window_pickups",
        "rain_demand_lift",
        "zone_demand_forecast",
    ],
)
def test_range_and_grid_jobs_use_equi_joins_and_no_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan_nodes = " ".join(operators(plan_of(JOBS[name](spark, awkward_dir))))
    assert "Join" in plan_nodes
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_nodes)
