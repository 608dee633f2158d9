"""Premium-receipt files that may be delivered again, corrected or broken.

A delivery replaces everything its file loaded before.  Rows are stored with
their file and revision and never rewritten: a registry row, written last,
makes a revision count, and readers take each file's newest one.  So a file
whose new delivery has no valid line leaves nothing behind, and a load that
stops halfway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.operators import ingest
from brokerledger.operators.deliveries import ERROR_LENGTH, FAILED, SUCCESS

REVISION = ["batchname", "revision"]
REGISTRY_SCHEMA = ("batchname string, revision int, lines bigint, rejected bigint, removed bigint, appended bigint, "
                   "status string, error string, load string, folder string, loaded_at timestamp_ntz")
BEFORE_ALL = -1


def in_name_order(lines: DataFrame) -> DataFrame:
    """One delivery per file, numbered in the order of the file names."""
    # One row per file reaches the window.
    return lines.select("batchname").distinct().withColumn("delivery", F.row_number().over(Window.orderBy("batchname")).cast("long"))


def number_revisions(deliveries: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each delivery's ``revision`` and ``until``, the delivery that replaces it (NULL when none does)."""
    in_order = Window.partitionBy("batchname").orderBy("delivery")
    last = registry.groupBy("batchname").agg(F.max("revision").alias("_last"))
    return (deliveries.join(last, "batchname", "left")
            .select("batchname", "delivery", (F.row_number().over(in_order) + F.coalesce("_last", F.lit(0))).cast("int").alias("revision"),
                    F.lead("delivery").over(in_order).alias("until")))


def newest_revisions(registry: DataFrame) -> DataFrame:
    """The newest revision of each file that loaded, with what it appended and where it is stored."""
    row = F.struct("revision", "appended", "folder")
    return (registry.where(F.col("status") == SUCCESS).groupBy("batchname")
            .agg(F.max_by(row, "revision").alias("_row")).select("batchname", "_row.*"))


def _taken(start: Column, until: Column) -> Column:
    """Deliveries that get a movement, given all that hold it.

    In order of delivery, each takes the movement if nobody holds it at that
    moment; it holds it until its file is delivered again.
    """
    spans = F.array_sort(F.collect_set(F.struct(start.alias("start"), until.alias("until"))).over(
        Window.partitionBy(*ingest.RECEIPT_MOVEMENT_KEY)))
    nobody = F.struct(F.lit(BEFORE_ALL).cast("long").alias("free"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(spans, nobody, lambda held, s: F.when(
        s["start"] >= held["free"], F.struct(s["until"].alias("free"), F.array_append(held["taken"], s["start"]).alias("taken"))).otherwise(held),
        lambda held: held["taken"])


def appended_rows(lines: DataFrame, numbered: DataFrame, history: DataFrame) -> DataFrame:
    """The typed history rows that each delivery appends, with its revision.

    A delivery's accepted lines are made distinct; a line is dropped when
    another file has its movement in history at that moment (a NULL in the key
    never matches), and doesn't come back when that file loses it.  ``history``
    holds what earlier runs left; only movements that arrive again are looked up.
    Lines are shuffled once, on the movement key, which equal lines share.
    """
    never = F.lit(2 ** 62)
    accepted = lines.where(ingest.receipt_rejection().isNull())
    new = (ingest.type_receipts(accepted, "delivery")
           .join(numbered.select("delivery", "revision", F.coalesce("until", never).alias("_until")), "delivery"))
    again = numbered.groupBy("batchname").agg(F.min("delivery").alias("_until"))
    key = list(ingest.RECEIPT_MOVEMENT_KEY)
    held = (history.select("batchname", *key).join(new.select(*key).distinct(), key, "left_semi").distinct().join(again, "batchname", "left")
            .select(*key, F.lit(BEFORE_ALL).cast("long").alias("delivery"), F.coalesce("_until", never).alias("_until")))
    unmatched = F.greatest(*[F.col(c).isNull() for c in key])
    return (new.unionByName(held, allowMissingColumns=True).withColumn("_taken", _taken(F.col("delivery"), F.col("_until")))
            .where((F.col("delivery") > BEFORE_ALL) & (unmatched | F.array_contains("_taken", F.col("delivery"))))
            .select("delivery", "revision", *ingest.RECEIPT_HISTORY_COLUMNS).distinct())


def registry_rows(lines: DataFrame, numbered: DataFrame, rejected: DataFrame, appended: DataFrame, registry: DataFrame) -> DataFrame:
    """One registry row per delivery, also for one without lines: what it held, took out of history and put in."""
    read = lines.groupBy("delivery").agg(F.count(F.lit(1)).alias("lines"))
    refused = rejected.groupBy("delivery").agg(F.count(F.lit(1)).alias("rejected"))
    stored = appended.groupBy("delivery").agg(F.count(F.lit(1)).alias("appended"))
    before = newest_revisions(registry).select("batchname", F.col("appended").alias("_before"))
    zero = F.lit(0).cast("long")
    counted = (numbered.join(read, "delivery", "left").join(refused, "delivery", "left").join(stored, "delivery", "left").join(before, "batchname", "left")
               .withColumns({c: F.coalesce(c, zero) for c in ("lines", "rejected", "appended", "_before")}))
    removed = F.coalesce(F.lag("appended").over(Window.partitionBy("batchname").orderBy("delivery")), F.col("_before"))
    return counted.select(*REVISION, "lines", "rejected", removed.alias("removed"), "appended", F.lit(SUCCESS).alias("status"),
                          F.lit(None).cast("string").alias("error"))


def failed_rows(numbered: DataFrame, error: str) -> DataFrame:
    """Registry rows of deliveries whose load failed; they count as revisions but hold nothing."""
    nothing = [F.lit(0).cast("long").alias(c) for c in ("lines", "rejected", "removed", "appended")]
    return numbered.select(*REVISION, *nothing, F.lit(FAILED).alias("status"), F.lit(error[:ERROR_LENGTH]).alias("error"))
