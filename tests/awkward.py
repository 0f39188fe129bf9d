"""Edge-case input tables for the jobs. The malformed documents are synthetic test data."""

import json

from tests.builders import (
    NAN,
    area,
    csv_lines,
    document,
    poi_extract,
    hours_after_load,
    node,
    permit,
    response,
    trip,
    weather,
    zone,
)

_RULE_BOUNDARY_TRIPS = [
    trip(),
    trip(),
    trip(seconds=59),
    trip(seconds=60),
    trip(seconds=43_200),
    trip(seconds=43_201),
    trip(seconds=-0.5),
    trip(seconds=None),
    trip("2025-01-01 00:00:00.9", 59.2),
    trip("2025-01-01 10:10", passenger_count=None),
    trip("2025-01-01 10:20", passenger_count=0),
    trip("2025-01-01 10:30:00.000001", passenger_count=-1, trip_distance=NAN),
    trip(passenger_count=0, trip_distance=None, vendorid=None),
    trip(dolocationid=1, trip_distance=-0.0),
    trip(pulocationid=None),
    trip(dolocationid=0),
    trip(pulocationid=9999, dolocationid=4, total_amount=NAN, tip_amount=None),
    trip(fare_amount=-10.0, total_amount=-10.01, payment_type=None),
    trip(fare_amount=-10.0, vendorid=None),
    trip(fare_amount=1.15, total_amount=1.16, store_and_fwd_flag=""),
]

_TIME_BOUNDARY_TRIPS = [
    trip("2024-12-31 23:55", 1200),
    trip("2024-12-31 23:50", 600),
    trip("2024-12-31 23:59:59.999999", passenger_count=0),
    trip("2025-01-08 09:00"),
    trip("2025-01-08 11:59:30.5", pulocationid=3),
    trip("2025-01-08 12:00"),
    # This hour falls in the local DST gap, but the meters still report it.
    trip("2025-03-09 02:30"),
    trip("2025-03-09 01:59:30", 3645),
]

_COMPLETE_JSON_BODY = json.dumps(document())

TABLES = {
    "yellow_trips": [
        *_RULE_BOUNDARY_TRIPS,
        *_TIME_BOUNDARY_TRIPS,
        trip("2025-01-02 08:00"),
        trip("2025-01-03 08:00", passenger_count=0),
        trip("2025-01-04 08:00", trip_distance=NAN),
        trip("2025-01-05 08:00"),
        trip("2025-01-05 08:00", extra=NAN, ingestion_date=hours_after_load(1)),
        trip("2025-01-05 08:00", extra=NAN, ingestion_date=hours_after_load(1)),
    ],
    "trip_files": [
        *_RULE_BOUNDARY_TRIPS,
        trip(passenger_count=1.5, ratecodeid=NAN),
        trip(passenger_count=1e19, fare_amount=NAN),
        trip("2025-01-02 08:00", fare_amount=11.0),
        trip("2025-01-04 08:00", trip_distance=None),
        trip("2025-01-31 23:59:59.999999"),
        trip("2025-02-01 00:00", file_month="2025-01"),
        trip(
            "2025-01-01 10:00",
            file_month="2024-01",
            cbd_congestion_fee=None,
            tip_amount=None,
        ),
        trip(
            "2024-01-15 10:00", cbd_congestion_fee=None, tip_amount=NAN, fare_amount=0.0
        ),
        trip("2009-01-01 00:00", file_month="2025-01"),
        trip(tpep_pickup_datetime=None),
    ],
    "weather": [
        weather("2025-01-01T14:00", [1.0, 2.0, None], [0.0, 0.5, NAN]),
        weather(
            "2025-01-01T15:00",
            [-60.0, 60.0],
            latitude=90.0,
            longitude=-180.0,
            timezone=" ",
        ),
        weather("2025-01-01T15:00", [61.0, None]),
        weather("2025-01-02T13:00", [5.0, 6.0, 7.0]),
        weather("2025-01-02T13:00", [NAN], [-0.1], latitude=NAN, timezone=""),
        weather("2025-01-03T13:00", rain=[0.0]),
        weather("2025-01-03T13:00", times=["2025-02-30T00:00", "2025-01-03T13:30"]),
        weather("2025-01-03T13:00", times=["2025-01-03 13:00", None]),
        weather("2025-01-06T00:00", []),
        weather("2025-01-06T00:00", hourly=None, longitude=None),
        weather("2024-11-03T04:00", [1.0, 2.0, 3.0, 4.0]),
        weather("2025-03-09T02:00", [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]),
    ],
    "weather_responses": [
        response(
            1,
            document(
                temperatures=[1.0, None, 99.0, 4.0, 5.0],
                rain=[1.0, 1.0, -1.0, 1.0, 1.0],
            ),
        ),
        response(2, document(temperatures=[9.0]), fetched_at=hours_after_load(-1)),
        response(
            3,
            document(times=["2025-01-01T03:30"] * 2, rain=[0.0, 2.0]),
            "2025-01-01",
            "2025-01-02",
        ),
        response(4, document(temperatures=[8.0, 9.0]), request_lat=40.8),
        response(
            5,
            document(temperatures=[7.0, None], timezone=None, unknown=[1]),
            request_lat=40.8,
        ),
        response(6, document("2025-01-03T04:00", [17.0]), "2025-01-03"),
        response(7, document("2025-01-05T05:00", [0.0]), "2025-01-04"),
        response(
            8,
            document("2024-01-30T22:00", [1.0] * 30, [0.1] * 30),
            "2024-01-01",
            "2024-01-31",
        ),
        response(
            9,
            _COMPLETE_JSON_BODY[:-1],
            "2024-01-01",
            "2024-01-31",
            fetched_at=hours_after_load(1),
        ),
        response(10, document(rain=[0.0]), "2025-01-02"),
        response(
            11, document(times=["2025-01-07T24:00", "2025-1-7T1:00"]), "2025-01-07"
        ),
        response(12, {}, "2025-01-06"),
        *(
            response(response_id, body, "2025-01-09")
            for response_id, body in enumerate(
                [
                    None,
                    "",
                    "null",
                    "<html>",
                    f"[{_COMPLETE_JSON_BODY}]",
                    f"{_COMPLETE_JSON_BODY} x",
                ],
                20,
            )
        ),
    ],
    "taxi_zones": [
        zone(1),
        zone(1),
        zone(1, "Wendle Mere"),
        zone(2, "", "Harbour"),
        zone(3, " Sütherby", "Quay"),
        zone(4, " ", None),
        zone(0, None, ""),
        zone(None),
    ],
    "zone_csv": csv_lines(
        '1,"Midholm","Old Town","Core"',
        "1,Wendle Mere,Old Town,Core,surplus",
        '2,"","Harbour","Core"',
        '3,"N/A"," N/A","None"',
        "",
        '5,"Aerlund","Quay, ""Lower"" \\"',
        '1.5,"none","#7"',
        "#N/A,,,",
    ),
    "permits": [
        permit(),
        permit(),
        permit(end="2025-01-01 10:00", fetched_at=hours_after_load(-1)),
        permit(end=None, event_name=None),
        permit(2, "2025-01-08 09:00", "2025-01-08 12:00", event_borough=" MIDHOLM "),
        permit(
            3, "2025-01-08 11:59:30.5", "2026-01-08 00:00", event_borough="SÜTHERBY"
        ),
        permit(
            4, "2025-01-08 11:00", "2025-01-08 11:59:30.5", event_borough="sütherby"
        ),
        permit(None, event_borough=" ", event_location='a, "b"\\\r\n\tc '),
        permit(None, None, event_borough="", event_name="N/A"),
        permit(
            5,
            "2024-01-31 23:59:59.999",
            "2024-01-01 00:00",
            event_borough=None,
            event_name="",
        ),
        permit(None, "2024-01-31 23:59:59.999", None),
        permit(6, "2024-01-31 23:59:59.9995", None),
        permit(7, "2024-01-01 00:00", None),
    ],
    "poi_extracts": [
        poi_extract(
            1,
            [
                node(1, 40.701, -74.009, amenity="theatre", name='The "Globe"'),
                node(2, 40.7015, -74.009, amenity="bus_station", fixme="a", FIXME="b"),
                node(
                    3,
                    40.7015,
                    -74.009,
                    amenity="amphitheatre;ferry_terminal",
                    aeroway="aerodrome",
                ),
                node(
                    4,
                    40.708,
                    -74.005,
                    amenity="theatre",
                    **{"ref.local": "", "höhe": None},
                ),
                node(5, 40.702, -74.001, amenity="Theatre"),
                node(6, 40.701, -74.001, amenity="theatre"),
                node(6, None, None, amenity="theatre"),
                node(7, 40.701, -74.002, amenity="cafe"),
                node(8, 10.0, 10.0, amenity="theatre"),
                node(None, 40.701, -74.002),
                {"type": "way", "id": 1},
                {"id": 9},
                None,
            ],
        ),
        poi_extract(
            2, [node(7, 40.701, -74.002, amenity="theatre")], hours_after_load(-1)
        ),
        poi_extract(3, json.dumps({"elements": [node(10, 40.701, -74.003)]})[:-2]),
        poi_extract(4, "{}"),
        poi_extract(5, None),
    ],
    "areas": [
        area(
            1,
            [
                (-74.01, 40.7),
                (-74.0, 40.7),
                (-74.0, 40.71),
                (-74.005, 40.704),
                (-74.01, 40.71),
            ],
        ),
        area(2, [(-74.02, 40.69), (-74.0, 40.69), (-74.009, 40.703), (-74.02, 40.69)]),
        area(
            3,
            [(-75.0, 40.0), (-75.0, 41.0), (-73.0, 41.0), (-73.0, 40.0)],
            "midholm",
            "zone",
            1,
        ),
        area(4, [(-100.0, 0.0), (100.0, 0.0), (-74.0, 80.0)], None, "zone", 1),
        area(5, [(-75.0, 40.0), (-73.0, 41.0)], "Strip", "zone", 2),
        area(6, None, "Planned", "zone"),
        area(7, [], "Empty", "district"),
    ],
}
