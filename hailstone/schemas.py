"""Explicit schemas for all landed and stored data. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINEAGE = struct(partition_date=DATE, ingestion_date=TIMESTAMP)

TRIP = struct(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)

ROUTE_KEY = ("pulocationid", "dolocationid")

# The amounts that add up to a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# The monthly source files store two of the integer columns as doubles.
SOURCE_TRIP = struct(
    **{field.name: field.dataType for field in TRIP}
    | {"passenger_count": DOUBLE, "ratecodeid": DOUBLE}
)

WEATHER_DOCUMENT = struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    generationtime_ms=DOUBLE,
    utc_offset_seconds=BIGINT,
    timezone=STRING,
    timezone_abbreviation=STRING,
    elevation=DOUBLE,
    hourly_units=struct(time=STRING, temperature_2m=STRING, precipitation=STRING),
    hourly=struct(
        time=ArrayType(STRING),
        temperature_2m=ArrayType(DOUBLE),
        precipitation=ArrayType(DOUBLE),
    ),
)

ZONE = struct(locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING)

MAP_ELEMENT = struct(
    type=STRING, id=BIGINT, lat=DOUBLE, lon=DOUBLE, tags=MapType(STRING, STRING)
)
MAP_DOCUMENT = struct(elements=ArrayType(MAP_ELEMENT))

# Stored tables.

RAW_TRIPS = struct(TRIP, LINEAGE)
RAW_WEATHER = struct(WEATHER_DOCUMENT, LINEAGE)
RAW_ZONES = struct(ZONE, ingestion_date=TIMESTAMP)
QUARANTINE = struct(
    source_table=STRING,
    failure_reason=STRING,
    record_content=STRING,
    ingestion_date=DATE,
    ingestion_timestamp=TIMESTAMP,
)

# Landing zone tables.

TRIP_FILES = struct(SOURCE_TRIP, file_month=STRING)
WEATHER_REQUEST = struct(
    response_id=BIGINT,
    request_lat=DOUBLE,
    request_lon=DOUBLE,
    start_date=DATE,
    end_date=DATE,
    fetched_at=TIMESTAMP,
)
WEATHER_RESPONSES = struct(WEATHER_REQUEST, body=STRING)
ZONE_CSV = struct(line_no=BIGINT, line_text=STRING)
PERMITS = struct(
    event_id=BIGINT,
    event_name=STRING,
    event_type=STRING,
    start_date=TIMESTAMP_NTZ,
    end_date=TIMESTAMP_NTZ,
    event_borough=STRING,
    event_location=STRING,
    fetched_at=TIMESTAMP,
)
POI_EXTRACTS = struct(extract_id=BIGINT, fetched_at=TIMESTAMP, body=STRING)
AREAS = struct(
    area_id=BIGINT,
    area_name=STRING,
    area_kind=STRING,
    locationid=BIGINT,
    ring=ArrayType(struct(lon=DOUBLE, lat=DOUBLE)),
)
