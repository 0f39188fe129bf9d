"""Detect anomalies by scoring how far valid trips deviate from their peer group."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, floor, lit, posexplode, struct

from hailstone import scratch
from hailstone.operators.cumulative import running_totals
from hailstone.operators.lookup import LookupTable
from hailstone.rules import TRIP_SECONDS, filter_valid_trips
from hailstone.schemas import ROUTE_KEY
from hailstone.sources.warehouse import TRIPS, Warehouse

PEER_GROUP_KEYS = ("tariff", "distance_band")
FEATURES = ("distance", "duration", "fare", "tip", "surcharges")

# Peer group size at which the group baseline and the global baseline have equal weight.
_PRIOR_PEERS = 30
# Histogram bin width for features, equivalent to 2% on their log scale.
_STEP = 0.02
# Lower bound on the spread. Without it, a one-cent deviation from a flat fare would look extreme.
_MIN_SPREAD = 0.15
# Tail probability and its z-score: the distance from a normal distribution's median to its 5th or 95th percentile.
_TAIL, _TAIL_DEVIATIONS = 0.05, 1.645


def score_trips(trips: DataFrame, threshold: float) -> DataFrame:
    """Return each valid trip with its ``anomaly_score``, top contributing feature (``reason``) and ``is_anomaly``.

    Peer groups are defined by tariff and distance band. Each feature's baseline is the group's median and its
    lower and upper spread, estimated from percentiles to be robust to outliers.
    Smaller groups are shrunk more strongly towards the global baseline.
    The score is the Euclidean norm of the trip's robust z-scores. Missing values contribute zero.
    """
    trip_features = filter_valid_trips(trips).withColumns(_build_feature_columns())
    baselines = scratch.save(_compute_peer_baselines(trip_features))
    global_baseline = baselines.filter("tariff IS NULL").select("norms").scalar()
    peer_baselines = baselines.filter("tariff IS NOT NULL").withColumn(
        "overall", global_baseline
    )
    peer_weight = f"peers / (peers + {_PRIOR_PEERS})"
    smoothed_stats = (
        F.expr(
            f"overall.{name} + {peer_weight} * coalesce(norms.{name} - overall.{name}, 0) AS {name}"
        )
        for name in baselines.schema["norms"].dataType.names
    )
    with_baselines = LookupTable(
        peer_baselines.select(*PEER_GROUP_KEYS, struct(*smoothed_stats).alias("norms")),
        *PEER_GROUP_KEYS,
    ).join(trip_features)
    deviations = with_baselines.withColumns(
        {f"_{name}": _deviation_score(name) for name in FEATURES}
    )
    score = F.expr(f"sqrt({' + '.join(f'_{name} * _{name}' for name in FEATURES)})")
    deviation_structs = ", ".join(
        f"struct(_{name} AS size, '{name}' AS name)" for name in FEATURES
    )
    return deviations.select(
        "partition_date",
        "vendorid",
        "tpep_pickup_datetime",
        *ROUTE_KEY,
        "ratecodeid",
        "trip_distance",
        F.expr(f"{TRIP_SECONDS} AS duration_seconds"),
        "fare_amount",
        "tip_amount",
        "total_amount",
        score.alias("anomaly_score"),
        F.expr(f"greatest({deviation_structs}).name AS reason"),
        (score > threshold).alias("is_anomaly"),
    )


def trip_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    threshold: float = 6.0,
) -> DataFrame:
    """Score each valid trip against its peer group to detect anomalies that the validation rules miss."""
    return score_trips(Warehouse(spark, data_dir, warehouse_dir).read(TRIPS), threshold)


def _build_feature_columns() -> dict[str, Column]:
    """Build the column expressions for a trip's peer group keys and features.

    Duration and fare are normalised by distance, and tip by fare, so a long trip is an outlier on distance only.
    """
    feature_exprs = {
        "distance": "trip_distance",
        "duration": f"{TRIP_SECONDS} / 60 / (trip_distance + 1)",
        "fare": "fare_amount / (trip_distance + 1)",
        "tip": "tip_amount / (abs(fare_amount) + 1)",
        "surcharges": "total_amount - fare_amount - tip_amount",
    }
    return {
        "tariff": F.expr("coalesce(ratecodeid, 0)"),
        "distance_band": coalesce(floor(4 * _log_scale("trip_distance")), lit(-1)),
        **{f"_{name}": _log_scale(feature_exprs[name]) for name in FEATURES},
    }


def _log_scale(expr: str) -> Column:
    """Apply asinh, a log-like transform that handles zeros and negatives (refunds). Always finite; null for NaN."""
    # Spark's asinh squares its argument, which can overflow. For x >= 1e8 it equals ln(2x) to double precision.
    magnitude = f"least(abs({expr}), {sys.float_info.max!r}D)"
    return F.expr(
        f"nanvl(signum({expr}) * IF({magnitude} < 1e8, asinh({magnitude}), ln({magnitude}) + ln(2)), NULL)"
    )


def _compute_peer_baselines(trip_features: DataFrame) -> DataFrame:
    """Compute each feature's 5th, 50th and 95th percentiles per peer group, plus a global row with a null tariff."""
    bins = array(*(F.expr(f"bigint(rint(_{name} / {_STEP}))") for name in FEATURES))
    binned = trip_features.select(
        *PEER_GROUP_KEYS, posexplode(bins).alias("measure", "step")
    ).filter("step IS NOT NULL")
    bin_counts = binned.groupBy(*PEER_GROUP_KEYS, "measure", "step").count()
    histograms = bin_counts.groupingSets(
        [[*PEER_GROUP_KEYS, "measure", "step"], ["measure", "step"]],
        *PEER_GROUP_KEYS,
        "measure",
        "step",
    ).agg(F.expr("sum(count) AS n"))
    cumulative = running_totals(
        histograms, [*PEER_GROUP_KEYS, "measure"], "step", ["n"], None
    )

    def build_quantile_sql(feature_index: int, probability: float) -> str:
        return f"{_STEP}D * min(IF(measure = {feature_index} AND n_so_far >= {probability} * n_in_all, step, NULL))"

    probabilities = {"low": _TAIL, "middle": 0.5, "high": 1 - _TAIL}
    fields = ", ".join(
        f"{build_quantile_sql(feature_index, probability)} AS {name}_{suffix}"
        for feature_index, name in enumerate(FEATURES)
        for suffix, probability in probabilities.items()
    )
    return cumulative.groupBy(*PEER_GROUP_KEYS).agg(
        F.expr("max(n_in_all) AS peers"), F.expr(f"struct({fields}) AS norms")
    )


def _deviation_score(name: str) -> Column:
    value, median = f"_{name}", f"norms.{name}_middle"
    spread = f"abs(IF({value} < {median}, norms.{name}_low, norms.{name}_high) - {median}) / {_TAIL_DEVIATIONS}"
    return F.expr(
        f"coalesce(abs({value} - {median}) / greatest({spread}, {_MIN_SPREAD}), 0)"
    )
