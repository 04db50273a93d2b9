"""Bounded samples for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, seed: int = 7) -> list[Row]:
    """At most ``most`` rows drawn from all of ``rows``, whatever their order."""
    count = rows.count()
    if count <= most:
        return rows.collect()
    # A few rows too many are drawn; which of them go is left to chance as well.
    return rows.sample(min(1.0, 1.1 * most / count), seed).orderBy(F.rand(seed)).limit(most).collect()
