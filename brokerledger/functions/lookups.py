"""Joins against the platform's bounded dimension tables.

Code tables (classifiers) and broker positions are fixed-size master data:
their row counts follow the business (a few thousand positions, a few hundred
codes), not the transaction volume.  Joins against them are broadcast so the
fact side is never shuffled for a lookup.  Tables that grow with the data are
never hinted; adaptive execution chooses their strategy from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def dimension(df: DataFrame) -> DataFrame:
    """Mark a master-data frame (code table or broker positions) for broadcast."""
    return F.broadcast(df)


def first_by(df: DataFrame, keys: list[str], order: list, cols: list[str]) -> DataFrame:
    """One row per key: the first row in ``order``; for small master data only."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .select(*keys, *[c for c in cols if c not in keys]))
