"""Sessionize rejected trips into incidents, so a meter fault affecting many trips is reported once.

Spark's session windows need a watermark to emit updates, and would shuffle all of a vendor's failures to one
task. Instead, the incident table serves as the state, and each batch is pre-aggregated before it is merged.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, explode, expr, lit, when

from hailstone import scratch
from hailstone.functions.clock import MINUTE
from hailstone.operators.spans import merge_spans
from hailstone.periods import Period
from hailstone.schemas import BIGINT, TIMESTAMP_NTZ, DATE, INT, struct
from hailstone.sources.table import Table
from hailstone.sources.warehouse import TRIPS
from hailstone.streaming.runner import Stream

INCIDENT_GAP_SECONDS = 10 * MINUTE
_GAP = f"INTERVAL {INCIDENT_GAP_SECONDS} SECONDS"

_INCIDENT_SCHEMA = struct(
    vendorid=BIGINT,
    rule_no=INT,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    failures=BIGINT,
    batch_id=BIGINT,
    day=DATE,
)


def explode_rule_failures(trips: DataFrame) -> DataFrame:
    """Return a single-failure incident for each trip and failed rule."""
    rule_numbers = [
        when(rule.condition, rule_no) for rule_no, rule in enumerate(TRIPS.rules, 1)
    ]
    return (
        trips.filter(coalesce(*rule_numbers).isNotNull())
        .withColumn("rule_no", explode(array(*rule_numbers)))
        .filter("rule_no IS NOT NULL")
        .selectExpr(
            "vendorid",
            "rule_no",
            "tpep_pickup_datetime AS first_pickup",
            "tpep_pickup_datetime AS last_pickup",
            "1L AS failures",
        )
    )


def merge_batch(incidents: Table, trips: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch's rule failures into the stored incidents.

    Incidents are partitioned by end date. Only the partitions for the batch's failures, and for incidents within the
    session gap of a failure, are rewritten. Each incident records the last batch that updated it, which is used to
    detect replayed batches.
    """
    incidents.recover()
    failures = _with_day(
        explode_rule_failures(trips).withColumn("batch_id", lit(batch_id))
    )
    spans, days = scratch.save_and_measure(
        _merge_incidents(failures, "day"), collect_set("day")
    )
    if not days:
        return
    if candidate_days := incidents.days(Period(min(days) - timedelta(days=1))):
        keys_match = expr(
            "old.vendorid <=> new.vendorid AND old.rule_no = new.rule_no AND near_day = new.day"
        )
        within_gap = expr(
            f"greatest(new.first_pickup - old.last_pickup, old.first_pickup - new.last_pickup) <= {_GAP}"
        )
        join_days = expr(
            f"explode(sequence(date(first_pickup - {_GAP}), date(last_pickup + {_GAP})))"
        )
        existing = incidents.read_days(candidate_days).withColumn("near_day", join_days)
        affected = existing.alias("old").join(
            spans.alias("new"), keys_match & within_gap, "left_semi"
        )
        last_batch_by_day = dict(
            affected.groupBy("day").agg(F.max("batch_id")).collect()
        )
        if max(last_batch_by_day.values(), default=-1) >= batch_id:
            return
        days = {*days, *last_batch_by_day}
    incidents.rewrite(
        _with_day(_merge_incidents(incidents.read_days(days).unionByName(spans))), days
    )


def stream_reject_incidents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a live incident table, grouping failures at most ten minutes apart by vendor and rule.

    A late-arriving failure can extend an incident or merge two incidents into one.
    """
    stream = Stream(spark, data_dir, warehouse_dir, "reject_incidents", every_seconds)
    incidents = stream.warehouse.table("live.reject_incidents", _INCIDENT_SCHEMA, "day")
    stream.run(
        stream.read_trips("vendorid").writeStream.foreachBatch(
            partial(merge_batch, incidents)
        )
    )
    return incidents.read().drop("batch_id", "day")


def _merge_incidents(spans: DataFrame, *extra_keys: str) -> DataFrame:
    aggregates = expr("sum(failures) AS failures"), expr("max(batch_id) AS batch_id")
    keys = ["vendorid", "rule_no", *extra_keys]
    return merge_spans(
        spans, keys, "first_pickup", "last_pickup", INCIDENT_GAP_SECONDS, *aggregates
    )


def _with_day(spans: DataFrame) -> DataFrame:
    return spans.withColumn("day", expr("date(last_pickup)"))
