"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.storage import stored


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, with a true diagonal, the first row that links lead to."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: (id, component).

    ``links`` has ``a`` and ``b``.  Each round ties the larger neighbours of
    every id to its smallest neighbour, then the smaller ones; links turn into
    stars in about as many rounds as the logarithm of the longest chain.  The
    rounds run on Spark tables; ids without a link to another id don't appear.
    """
    star = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .filter("high > low").distinct(), "links")
    mark = _mark(star)
    while True:
        both = star.select(F.col("high").alias("id"), F.col("low").alias("other")).union(
            star.select(F.col("low"), F.col("high")))
        least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        large = (both.join(least, "id").filter("other > id")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).union(
                     both.join(least, "id").filter("other < id").select(F.col("id"), F.col("least")))
                 .filter("high > low").distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).filter("high > low")
                 .union(lowest.select("high", F.col("least").alias("low"))).distinct())
        star = stored(small, "links")
        if (now := _mark(star)) == mark:
            return star.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                star.select(F.col("low"), F.col("low")).distinct())
        mark = now


def _mark(links: DataFrame) -> tuple:
    """Two tables of links with equal marks are equal, but for chance in 2**64."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
