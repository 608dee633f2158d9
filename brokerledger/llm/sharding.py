"""Reproducible shuffle of a table into shards.

Every row gets a global row number, and a Feistel permutation of the numbers
0..n-1 says where the row goes.  The permutation is a formula: the shard and
slot of a row number can be computed without looking at any other row, and the
same seed gives the same shuffle again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
NUMBERING_RANGES_BITS = 12


def with_row_numbers(df: DataFrame, key: str, ties: list[Column], name: str = "row_number") -> DataFrame:
    """Number all rows 0..n-1 in the order of a hash of ``key`` and ``ties``, then of these themselves.

    The hash space is cut into 4,096 equal ranges; a range's offset comes from
    the row counts of the ranges before it, so no task ever sees all rows.
    Rows that are equal in key and ties get different numbers in any order.
    """
    hashed = F.xxhash64(F.col(key), *ties)
    span = F.shiftrightunsigned(hashed, 64 - NUMBERING_RANGES_BITS)
    ranges = (df.select(span.alias("_range")).groupBy("_range").count()
              .withColumn("_before", F.sum("count").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_range", F.coalesce("_before", F.lit(0)).alias("_before")))
    in_range = Window.partitionBy("_range").orderBy("_hash", F.col(key), *ties)
    return (df.withColumn("_hash", hashed).withColumn("_range", span)
            .withColumn("_place", F.row_number().over(in_range) - 1)
            .join(F.broadcast(ranges), "_range")  # at most 4,096 rows
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_hash", "_range", "_place", "_before"))


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """Where the permutation of 0..n-1 chosen by ``seed`` sends ``number``.

    The number is written as a pair (left < a, right < b) with a*b just above
    n.  Each Feistel round adds a hash of one half to the other, so a round can
    be undone and the whole is a permutation of the pairs.  A result of n or
    more walks on along its cycle until it falls below n again.
    """
    a = max(1, math.isqrt(max(n, 1) - 1) + 1)
    b = max(1, -(-n // a))
    rounds = F.array(*(F.struct(F.lit(seed * ROUNDS + i).cast("long").alias("key"),
                                F.lit(b if i % 2 else a).cast("long").alias("size"))
                       for i in range(ROUNDS)))

    def once(x: Column) -> Column:
        halves = F.struct(F.floor(x / F.lit(b)).cast("long").alias("left"), F.pmod(x, F.lit(b)).alias("right"))
        return F.aggregate(
            rounds, halves,
            lambda h, r: F.struct(h["right"].alias("left"),
                                  F.pmod(h["left"] + F.pmod(F.xxhash64(h["right"], r["key"]), r["size"]),
                                         r["size"]).alias("right")),
            lambda h: h["left"] * F.lit(b) + h["right"])

    # Fewer than a numbers lie outside, which bounds the walk; longer walks than 64 steps
    # have a chance of about n * a**-64 and stop the job instead of giving a wrong place.
    steps = min(a * b - n, 63)
    start = once(number.cast("long"))
    if steps == 0:
        return start
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start,
                         lambda x, _: F.when(x < F.lit(n), x).otherwise(once(x)))
    return F.when(walked < F.lit(n), walked).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))


def shard_rows(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (0.. without gaps in each shard) to every row.

    Row counts of the shards differ by one at most, whatever the rows hold: a
    hot key or many copies of one text spread like any other rows.  A null key
    counts as one more key.  Repeated rows each get a place.  An empty table
    stays empty.  Existing columns called ``shard`` or ``slot`` are replaced.
    """
    n = df.count()
    rows = df.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.crc32(F.col(text).cast("binary")).alias("crc"), F.length(text).alias("length"))
    place = permuted(F.col("number"), n, seed)
    others = [F.col(f"row.`{c}`") for c in df.columns if c not in ("shard", "slot")]
    return (with_row_numbers(rows, "key", [F.col("crc"), F.col("length")], "number").withColumn("place", place)
            .select(*others, F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot")))


def shard_listing(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Where each document goes, with its size in UTF-8 bytes plus 16 and the CRC-32 of its text.

    A null text has size 16 and the CRC-32 of no bytes (0).
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    facts = documents.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"),
                             F.crc32(data).alias("text_crc32"))
    n = facts.select("doc_id").count()
    place = permuted(F.col("_number"), n)
    return (with_row_numbers(facts, "doc_id", [F.col("text_crc32"), F.col("size")], "_number")
            .withColumn("_place_of_row", place)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.pmod("_place_of_row", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("_place_of_row") / F.lit(shards)).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
