"""Split a backlog of downloads into batches that can be merged sequentially."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros


def split_by_fetch_time(
    downloads: DataFrame, num_batches: int, fetched_from: date | None = None
) -> list[DataFrame]:
    """Split downloads into consecutive ``fetched_at`` ranges with roughly equal row counts.

    Each row is in exactly one batch. If `fetched_from` is set, only rows from that UTC date onwards are included.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch.")
    if fetched_from:
        downloads = downloads.filter(
            f"fetched_at >= TIMESTAMP_LTZ '{fetched_from} 00:00:00Z'"
        )
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        downloads.agg(
            percentile_approx(unix_micros("fetched_at"), probabilities, 100)
        ).first()[0]
        or []
    )
    batches, remaining = [], downloads
    for upper_bound in sorted(set(upper_bounds[:-1])):
        is_later = f"fetched_at > timestamp_micros({upper_bound})"
        batches.append(remaining.filter(f"NOT {is_later} OR fetched_at IS NULL"))
        remaining = downloads.filter(is_later)
    return [*batches, remaining]
