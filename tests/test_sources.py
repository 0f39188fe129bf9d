"""Tests for reading raw source files, writing them to the landing zone, and exporting to text formats."""

import json
import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hailstone import schemas, scratch
from hailstone.operators.conform import conform_to_schema
from hailstone.operators.documents import parse_json_documents
from hailstone.periods import Period
from hailstone.plans.landing import exports, land
from hailstone.plans.loading import audits, daily, ingest
from hailstone.plans.permits import fields
from hailstone.plans.places import flatten
from hailstone.sources import text
from hailstone.sources.landed import LandingZone
from hailstone.sources.literal import create_literal_df
from hailstone.sources.raw_folder import RawFolder
from hailstone.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import (
    NAN,
    at,
    csv_lines,
    day,
    document,
    poi_extract,
    make_df,
    hours_after_load,
    node,
    permit,
    trip,
    write_tables,
)
from tests.compare import records, to_sorted_tuples


@pytest.fixture
def folder(spark, tmp_path):
    return RawFolder(spark, str(tmp_path))


def write_file(path, content):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    if isinstance(content, pa.Table):
        pq.write_table(content, path)
    else:
        Path(path).write_bytes(content.encode())


def test_conform_to_schema_converts_unrepresentable_values_to_null(spark):
    values = [1.0, -2.0, 1.5, NAN, None, 2.0**63, -(2.0**63), 1e300]
    doubles_df = create_literal_df(
        spark, [(value, value) for value in values], "N DOUBLE, x DOUBLE"
    )
    conformed_rows = records(
        conform_to_schema(
            doubles_df, schemas.struct(n=schemas.BIGINT, x=schemas.DOUBLE)
        )
    )
    assert [row["n"] for row in conformed_rows] == [
        1,
        -2,
        None,
        None,
        None,
        None,
        -(2**63),
        None,
    ]
    assert [row["x"] for row in conformed_rows] == [*values[:3], None, *values[4:]]


def test_monthly_files_with_schema_drift_read_as_one_table(folder):
    old_columns = {
        "VendorID": pa.array([1], pa.int32()),
        "Airport_fee": [1.25],
        "passenger_count": [2.0],
        "extra": [[1]],
    }
    new_columns = {
        "note": ["x"],
        "airport_fee": ["free"],
        "passenger_count": ["3"],
        "tpep_pickup_datetime": [datetime(2025, 3, 9, 2, 30, tzinfo=UTC)],
        "vendorid": [2],
    }
    write_file(folder.trip_file_path("2024-12"), pa.table(old_columns))
    write_file(folder.trip_file_path("2025-03"), pa.table(new_columns))

    trips_df = folder.trip_files(["2024-12", "2025-01", "2025-03"], schemas.TRIP)
    assert trips_df.drop("file_month").schema.toNullable() == schemas.TRIP
    assert to_sorted_tuples(
        trips_df.select(
            "vendorid",
            "tpep_pickup_datetime",
            "passenger_count",
            "airport_fee",
            "extra",
        )
    ) == [
        (1, None, 2, 1.25, None),
        (2, at("2025-03-09 02:30"), 3, None, None),
    ]
    assert folder.trip_files([]).count() == 0


def test_zone_csv_file_and_line_table_parse_identically(spark, folder, awkward_dir):
    write_file(
        folder.zones_path,
        "".join(f"{line['line_text']}\n" for line in awkward.TABLES["zone_csv"]),
    )
    assert to_sorted_tuples(folder.zones()) == to_sorted_tuples(
        LandingZone(spark, awkward_dir).zones()
    )
    assert (3, None, " N/A", None) in to_sorted_tuples(folder.zones())
    assert (5, "Aerlund", 'Quay, "Lower" \\', None) in to_sorted_tuples(folder.zones())


def test_landing_zone_reads_downloaded_json_files(spark, folder):
    event = {
        "event_id": "7",
        "start_date": "2024-01-05T08:00:00.000",
        "police_precinct": "1,",
    }
    poi_response = {
        "version": 0.6,
        "elements": [node(1, 40.7, -74.0, amenity="theatre")],
    }
    write_file(
        f"{folder.root}/weather/archive_2024-01-01_2024-01-31.json",
        json.dumps(document(), indent=1),
    )
    write_file(
        folder.weather_path(-33.9, 18.4, day("2025-01-01"), day("2025-01-01"), "json"),
        "{}",
    )
    write_file(
        f"{folder.root}/events/january.json", json.dumps([event, event], indent=1)
    )
    write_file(f"{folder.root}/pois/centre.json", json.dumps(poi_response, indent=1))

    landing_zone = LandingZone(spark, folder.root)
    assert to_sorted_tuples(
        landing_zone.weather_responses().select(
            "request_lat", "request_lon", "start_date", "end_date"
        )
    ) == [
        (-33.9, 18.4, day("2025-01-01"), day("2025-01-01")),
        (40.71, -74.01, day("2024-01-01"), day("2024-01-31")),
    ]
    assert (
        len(
            landing_zone.weather_responses(
                Period(day("2025-01-01"), day("2025-01-01"))
            ).inputFiles()
        )
        == 1
    )
    permits_df = landing_zone.permits().selectExpr(
        "event_id", "start_date", "fetched_at IS NOT NULL"
    )
    assert to_sorted_tuples(permits_df) == [(7, at("2024-01-05 08:00"), True)] * 2
    assert to_sorted_tuples(
        flatten.flatten_pois(spark, folder.root).select("id", "tag_value")
    ) == [(1, "theatre")]


def test_permit_schema_evolution_is_independent_of_file_order(spark, folder, tmp_path):
    first_records = [
        {
            "event_id": 1,
            "event_name": "",
            "crew size": 12,
            "stage": {"side": "north"},
            "venue": {"borough": "A"},
        }
    ]
    second_records = [
        {
            "event_id": "2",
            "stage": "none",
            "streets": ["a", "b"],
            "venue": {"gate.no": 3},
        }
    ] * 2
    write_file(
        f"{folder.root}/events/first one.json",
        json.dumps(first_records, separators=(",\n", ":")),
    )
    write_file(f"{folder.root}/events/second+.json", json.dumps(second_records))
    for index, patterns in enumerate([("f*", "s*", "f*"), ("s*", "*")]):
        for pattern in patterns:
            permits_df = fields.ingest_permit_files(
                spark, folder.root, f"{tmp_path}/{index}", pattern=f"events/{pattern}"
            )
        assert to_sorted_tuples(
            fields.with_extra_fields(permits_df).select(
                "event_id", "event_name", "further_fields"
            )
        ) == [
            (1, "", ["crew size=12", 'stage={"side":"north"}', "venue.borough=A"]),
            *[(2, None, ["stage=none", 'streets=["a","b"]', "venue.gate.no=3"])] * 2,
        ]


def test_permit_json_array_with_one_record_per_line_is_split_across_tasks(
    spark, folder, tmp_path
):
    lines = [
        json.dumps({"event_id": n, **({"last": True} if n == 299 else {})})
        for n in range(300)
    ]
    write_file(f"{folder.root}/events/long [1].json", "[\n" + ",\n".join(lines) + "\n]")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        permits_df = fields.ingest_permit_files(spark, folder.root, f"{tmp_path}/split")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert to_sorted_tuples(permits_df.select("event_id", "last")) == [
        (n, "true" if n == 299 else None) for n in range(300)
    ]
    assert len(permits_df.inputFiles()) > 1


def test_permit_json_arrays_load_in_any_layout_and_raise_when_truncated(
    spark, folder, tmp_path
):
    high_precision_json = '{"fee": 0.12345678901234567890}'
    write_file(
        f"{folder.root}/events/a.json",
        f'[{{"event_id":1,"x":"none"}}\n,{{"event_id":2,"x":{high_precision_json}}}]',
    )
    write_file(
        f"{folder.root}/events/b.json",
        '[{"event_id":3},{"event_id":4},\n{"event_id":5}]',
    )
    write_file(f"{folder.root}/events/c.json", '[{"event_id":6},\n{"event_id":7}]')
    permits_df = fields.ingest_permit_files(spark, folder.root, f"{tmp_path}/mixed")
    assert to_sorted_tuples(permits_df.select("event_id", "x")) == [
        (1, "none"),
        (2, high_precision_json),
        *((n, None) for n in range(3, 8)),
    ]
    # Synthetic case: a download truncated at a line boundary.
    write_file(f"{folder.root}/events/d.json", '[{"event_id":8}\n,{"event_id":9}\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        fields.ingest_permit_files(spark, folder.root, f"{tmp_path}/cut")


def test_field_audit_traverses_nested_fields_and_skips_malformed_json(spark, data_dir):
    nested_json = (
        '{"elements":[{"id":1,"tags":{"\\u00e9":"1"},"c":[[true,null],{}]},{"id":2}]}'
    )
    bodies = [nested_json, '{"elements":[]}', '{"x":1']
    write_tables(
        data_dir,
        weather_responses=[],
        poi_extracts=[
            poi_extract(n, body, hours_after_load(n)) for n, body in enumerate(bodies)
        ],
    )
    audit_df = audits.audit_json_fields(spark, data_dir).drop("source", "first_seen")
    assert to_sorted_tuples(audit_df) == [
        ("elements", "array", 2, 2, hours_after_load(1), True),
        ("elements[]", "object", 2, 1, hours_after_load(0), True),
        ("elements[].c", "array", 1, 1, hours_after_load(0), False),
        ("elements[].c[]", "array", 1, 1, hours_after_load(0), False),
        ("elements[].c[]", "object", 1, 1, hours_after_load(0), False),
        ("elements[].c[][]", "boolean", 1, 1, hours_after_load(0), False),
        ("elements[].c[][]", "null", 1, 1, hours_after_load(0), False),
        ("elements[].id", "number", 2, 1, hours_after_load(0), True),
        ("elements[].tags", "object", 1, 1, hours_after_load(0), True),
        ("elements[].tags.é", "string", 1, 1, hours_after_load(0), True),
    ]


def test_landing_is_idempotent_and_feeds_daily_run(spark, awkward_dir, tmp_path):
    new_year = day("2025-01-01")
    options = {
        "first_month": "2024-12",
        "last_month": "2025-01",
        "first_day": new_year,
        "last_day": new_year,
    }
    first_report = to_sorted_tuples(
        land.land_all_sources(spark, awkward_dir, str(tmp_path), **options)
    )
    assert (
        to_sorted_tuples(
            land.land_all_sources(spark, awkward_dir, str(tmp_path), **options)
        )
        == first_report
    )
    landed_counts = {dataset: count for dataset, _, count in first_report}

    landing_dir = str(tmp_path / "landing")
    assert (
        LandingZone(spark, landing_dir).permits().count()
        == landed_counts["permits"]
        == 5
    )
    assert (
        flatten.merge_poi_extracts(spark, landing_dir).count()
        == landed_counts["pois"]
        == 3
    )
    assert to_sorted_tuples(
        daily.daily_run(spark, landing_dir).select(
            "source_table", "action", "table_rows"
        )
    ) == [
        ("raw.taxi_zones", "replace", 7),
        ("raw.weather", "load", 1),
        ("raw.yellow_trips", "load", 22),
    ]


def test_landing_skips_disabled_sources_and_tolerates_hourly_weather_write_failure(
    spark, awkward_dir, tmp_path, caplog
):
    landing = Warehouse(spark, root=str(tmp_path)).landing
    write_file(
        landing.weather_path(
            40.71, -74.01, day("2024-01-01"), day("2024-01-31"), "parquet"
        ),
        "in the way",
    )
    with caplog.at_level(logging.WARNING, "hailstone"):
        report_df = land.land_all_sources(
            spark,
            awkward_dir,
            str(tmp_path),
            last_month="2024-02",
            permits=False,
            pois=False,
        )
    counts = dict(to_sorted_tuples(report_df.select("dataset", "records")))
    assert counts == {
        "trips": 2,
        "zones": 7,
        "weather": 1,
        "weather_hourly": 0,
        "permits": 0,
        "pois": 0,
    }
    assert "without a trip file: 2024-02" in caplog.text
    assert "Hourly weather was not written" in caplog.text
    assert {path.name for path in Path(landing.root).iterdir()} == {
        "trips",
        "geo",
        "weather",
    }


def test_reversed_month_range_lands_nothing(spark, awkward_dir):
    assert (
        land.land_trip_months(
            spark, awkward_dir, first_month="2025-01", last_month="2024-01"
        ).count()
        == 0
    )


def test_parse_json_documents_requires_exactly_one_json_object(spark):
    # The invalid bodies are synthetic test data.
    valid_bodies = [
        "{}",
        ' {"n": 1}\n',
        '{"other": {"n": "x"}, "N": 2, "broken": 1, "complete": false}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "[{}]",
        '{"n": 1',
        '{"n": 1}}',
        "{} x",
        "{}{}",
        "{'n': 1}",
    ]
    invalid_bodies += [
        '{"n":1},"x":2',
        '{"n":1},"complete":true} junk',
        "{},{}",
        "{},{}]} junk",
        '{}],"x":[{}',
        "{},",
    ]
    bodies_df = create_literal_df(
        spark, [(body,) for body in valid_bodies + invalid_bodies], "body STRING"
    )
    parsed_rows = records(
        parse_json_documents(bodies_df, schemas.struct(n=schemas.BIGINT))
    )
    assert [row["document"] for row in parsed_rows] == [
        {"n": None},
        {"n": 1},
        {"n": None},
    ] + [None] * len(invalid_bodies)


@pytest.mark.parametrize("file_format", text.FORMATS)
@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.none() | st.text('",\\ \t\r\n#aé🎭\0\ufeff') | st.text(),
        min_size=40,
        max_size=60,
    )
)
@example(
    texts=[
        None,
        "",
        " ",
        "N/A",
        "null",
        '""',
        '"',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "\n\n",
        "\\N",
        '"\0',
    ]
)
def test_text_export_round_trips_losslessly(spark, file_format, texts):
    rows = [
        permit(
            None,
            "2025-03-09 02:30:00.000001",
            None,
            event_name=value,
            event_location=value,
        )
        for value in texts
    ]
    permits_df = make_df(spark, "permits", rows)
    exported_df = exports.export_text(
        permits_df, scratch.new_folder(spark, "export"), file_format
    )
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(permits_df)


def test_export_overwrites_previous_output_and_validates_arguments(
    spark, data_dir, warehouse_dir
):
    for pickup in ("2025-01-01 10:00", "2025-01-02 10:00"):
        write_tables(data_dir, yellow_trips=[trip(pickup)])
        exported_df = exports.export_clean_trips(spark, data_dir, warehouse_dir)
        assert to_sorted_tuples(exported_df.select("first_pickup", "trips")) == [
            (at(pickup), 1)
        ]
    with pytest.raises(ValueError, match="nothing to export"):
        exports.export_parquet(None, warehouse_dir)
    with pytest.raises(ValueError, match="csv, json"):
        exports.export_text(spark.range(1), warehouse_dir, "xml")


def test_registered_tables_are_queryable_and_reregistering_discovers_new_partitions(
    spark, data_dir, warehouse_dir
):
    write_tables(
        data_dir,
        trip_files=[trip(passenger_count=0), trip("2025-01-02 10:00")],
        zone_csv=csv_lines(),
    )
    daily.daily_run(spark, data_dir, warehouse_dir)
    registered_df = exports.register_tables(spark, data_dir, warehouse_dir)
    assert [name for name, _ in to_sorted_tuples(registered_df)] == [
        "quarantine.dq_failures",
        "raw.taxi_zones",
        "raw.yellow_trips",
    ]
    quarantine_df = spark.sql(
        "SELECT source_table, ingestion_date FROM quarantine.dq_failures"
    )
    assert to_sorted_tuples(quarantine_df) == [("raw.yellow_trips", day("2025-01-01"))]

    ingest.ingest_trips(spark, data_dir, warehouse_dir, run_date=day("2025-01-02"))
    exports.register_tables(spark, data_dir, warehouse_dir)
    assert spark.table("raw.yellow_trips").count() == 2
