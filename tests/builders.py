"""Test data builders. Each row builder has valid defaults, so tests override only the relevant fields."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from hailstone import schemas

NAN = float("nan")
LOADED_AT = datetime(2025, 4, 1, 2, 3, 4, 567891, tzinfo=UTC)

SCHEMAS = {
    "yellow_trips": schemas.RAW_TRIPS,
    "trip_files": schemas.TRIP_FILES,
    "weather": schemas.RAW_WEATHER,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "taxi_zones": schemas.RAW_ZONES,
    "zone_csv": schemas.ZONE_CSV,
    "permits": schemas.PERMITS,
    "poi_extracts": schemas.POI_EXTRACTS,
    "areas": schemas.AREAS,
}

at = datetime.fromisoformat
day = date.fromisoformat


def hours_after_load(hours):
    return LOADED_AT + timedelta(hours=hours)


def trip(pickup="2025-01-01 10:00", seconds=600, **changes):
    """Build a trip row with the columns of both the landing table and the raw table."""
    start = at(pickup)
    return {
        **dict.fromkeys(schemas.CHARGE_COLUMNS, 0.0),
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
        "partition_date": start.date(),
        "ingestion_date": LOADED_AT,
        "file_month": pickup[:7],
    } | changes


def document(
    first_hour="2025-01-01T00:00",
    temperatures=(1.0, 2.0),
    rain=None,
    times=None,
    **changes,
):
    """Build a weather document with one reading per hour."""
    hours = [
        (at(first_hour) + timedelta(hours=n)).isoformat()[:16]
        for n in range(len(temperatures))
    ]
    return {
        "latitude": 40.7,
        "longitude": -74.0,
        "timezone": "GMT",
        "hourly_units": {
            "time": "iso8601",
            "temperature_2m": "°C",
            "precipitation": "mm",
        },
        "hourly": {
            "time": hours if times is None else times,
            "temperature_2m": list(temperatures),
            "precipitation": [0.0] * len(hours) if rain is None else rain,
        },
    } | changes


def weather(first_hour="2025-01-01T00:00", *args, **changes):
    lineage = {"partition_date": day(first_hour[:10]), "ingestion_date": LOADED_AT}
    return document(first_hour, *args, **changes) | lineage


def response(response_id, body, start="2025-01-01", end=None, **changes):
    return {
        "response_id": response_id,
        "request_lat": 40.71,
        "request_lon": -74.01,
        "start_date": day(start),
        "end_date": day(end or start),
        "fetched_at": LOADED_AT,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | changes


def zone(locationid, borough="Midholm", name="Old Town", service_zone="Core"):
    values = (locationid, borough, name, service_zone, LOADED_AT)
    return dict(zip(schemas.RAW_ZONES.names, values, strict=True))


def csv_lines(*lines):
    all_lines = ['"LocationID","Borough","Zone","service_zone"', *lines]
    return [
        {"line_no": line_no, "line_text": f"{text}\r"}
        for line_no, text in enumerate(all_lines, 5)
    ]


def permit(event_id=1, start="2025-01-01 09:00", end="2025-01-01 12:00", **changes):
    return {
        "event_id": event_id,
        "event_name": "Parade",
        "event_type": "Street",
        "start_date": start and at(start),
        "end_date": end and at(end),
        "event_borough": "Midholm",
        "event_location": "Main Street",
        "fetched_at": LOADED_AT,
    } | changes


def node(node_id, lat, lon, **tags):
    return {"type": "node", "id": node_id, "lat": lat, "lon": lon, "tags": tags}


def poi_extract(extract_id, elements, fetched_at=LOADED_AT):
    body = (
        json.dumps({"elements": elements}, indent=1)
        if isinstance(elements, list)
        else elements
    )
    return {"extract_id": extract_id, "fetched_at": fetched_at, "body": body}


def area(area_id, vertices, name="Midholm", kind="borough", locationid=None):
    """Build an area row from (lon, lat) polygon vertices."""
    ring = vertices and [{"lon": lon, "lat": lat} for lon, lat in vertices]
    return {
        "area_id": area_id,
        "area_name": name,
        "area_kind": kind,
        "locationid": locationid,
        "ring": ring,
    }


def arrow_table(name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name, rows):
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, **tables):
    """Write each table as ``<name>.parquet`` and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def append_source_file(data_dir, name, rows):
    """Add a file to the ``<name>.parquet`` directory to simulate a streaming source."""
    source_dir = Path(data_dir, f"{name}.parquet")
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), source_dir / "_upload")
    (source_dir / "_upload").rename(
        source_dir / f"delivery-{len(list(source_dir.iterdir()))}.parquet"
    )


def list_data_files(directory):
    """List Parquet part files recursively. Spark never reuses a name, so equal sets mean nothing was written."""
    return set(Path(directory).rglob("part-*.parquet"))


@contextmanager
def stopping(owner, method, when=lambda *args: True, after=False):
    """Inject a failure just before or after a matching call to the method, and assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
