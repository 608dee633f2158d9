"""Mixing sources to target weights.

Each source gets a budget of words.  Documents get hash-random keys; within a
source they are taken in key order until the budget is spent, and a budget
above the source's size repeats whole epochs first.  The cut is found from
word totals of key ranges, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.llm.storage import stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
KEY_RANGES_BITS = 12
BROADCAST_SOURCES = 100_000
SPACES = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.lit(0)).otherwise(
        F.size(F.split(trimmed, r"[ \t-\r]+"))).cast("long")


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``totals`` (source, source_size): the words the mix takes from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the size of all sources.  No target exceeds ``most_epochs`` times its
    source; the excess goes to the others by weight until none is above.
    That end state is min(weight * level, cap) with one level for all, which is
    read off the sources sorted by cap over weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    levels = (totals.withColumn("_weight", weight.cast("double"))
              .withColumn("_cap", F.col("source_size") * F.lit(float(most_epochs)))
              .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
              .withColumn("_capped", F.coalesce(F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_open", F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open"))
              .withColumn("_first", F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", "_level"))).over(everything)))
    target = F.least(F.col("_cap"), F.col("_weight") * F.col("_first")["_level"])
    return levels.select("source", "source_size", target.alias("target"))


def mix_cuts(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: full ``epochs`` and the place up to which one more copy is taken.

    ``sized`` has source, size, the random key and the row's number, which
    orders rows with one key.  Rows before (cut.key, cut.row) are taken once
    more; the row at the cut gives ``cut.words`` of its words.  The cut is
    narrowed down by totals: first to a range of keys, then to the rows of one
    key in one partition, and only those are put in order.
    """
    same = lambda a, b, *others: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source")) & reduce(
        lambda x, c: x & (F.col(f"{a}.{c}") == F.col(f"{b}.{c}")), others, F.lit(True))
    placed = sized.select("source", "size", "row", F.shiftrightunsigned("key", 64 - KEY_RANGES_BITS).alias("span"),
                          F.shiftrightunsigned("key", 1).alias("key"), F.shiftright("row", 33).alias("part"))
    spans = placed.groupBy("source", "span").agg(F.sum("size").alias("words"))
    totals = spans.groupBy("source").agg(F.sum("words").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    budgets = (source_targets(totals, weights, most_epochs)
               .withColumn("budget", F.round("target").cast("long"))
               .withColumn("epochs", whole.cast("long"))
               .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")))

    def holding_the_cut(groups: DataFrame, *order: str) -> DataFrame:
        """The group of each source in which its ``rest`` runs out, with what is left of it there."""
        earlier = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
        return groups.withColumn("left", left).filter("left > 0 AND left <= words").drop("rest").withColumnRenamed("left", "rest")

    span = holding_the_cut(spans.alias("g").join(budgets.alias("b"), same("g", "b")).select("g.*", "rest"), "span")
    groups = (placed.alias("g").join(span.alias("b"), same("g", "b", "span")).groupBy("g.source", "key", "part", "rest")
              .agg(F.sum("size").alias("words")))
    group = holding_the_cut(groups, "key", "part")
    rows = placed.alias("g").join(group.alias("b"), same("g", "b", "key", "part")).select("g.source", "g.key", "row", F.col("size").alias("words"), "rest")
    cut = holding_the_cut(rows, "row").select("source", F.struct("key", "row", F.col("rest").alias("words"), F.col("words").alias("size")).alias("cut"))
    return (budgets.alias("b").join(cut.alias("c"), same("b", "c"), "left")
            .select("b.source", "source_size", "target", "epochs", "cut"))


def _cuts_of(documents: DataFrame, weights: tuple[int, ...], seed: int) -> tuple[DataFrame, DataFrame]:
    """Sized documents and the cuts of their sources, which go to every task if they are few."""
    sized = stored(_sized(documents, seed), "mix-sizes")
    cuts = stored(mix_cuts(sized, weights), "mix-cuts")
    return sized, F.broadcast(cuts) if cuts.count() <= BROADCAST_SOURCES else cuts


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), *_place(seed))


def _place(seed: int) -> tuple[Column, Column]:
    """A row's random key, equal only for rows equal in doc_id and text, and its number."""
    return F.xxhash64("doc_id", "text", F.lit(seed)).alias("key"), F.monotonically_increasing_id().alias("row")


def _before_cut(otherwise: Column, once: Column) -> Column:
    """``once`` for rows before their source's cut, ``otherwise`` at it, else 0."""
    mine = F.struct(F.shiftrightunsigned("key", 1).alias("key"), "row")
    last = F.struct(F.col("cut.key"), F.col("cut.row"))
    return F.when(F.col("cut").isNull(), 0).when(mine < last, once).when(mine == last, otherwise).otherwise(0)


def mix_listing(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Each source's words add up to its target, rounded; the last document taken
    gives only the words still missing.  Null texts and texts without words
    have size 0 and give none.  Rows count each by itself, also those that
    share a doc_id or have none.  An empty table gives no rows.
    """
    sized, cuts = _cuts_of(documents, weights, seed)
    more = _before_cut(F.col("cut.words"), F.col("size"))
    return (sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + more).cast("long").alias("taken"),
                    "d.source"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mixed corpus: whole documents, repeated as often as the mix takes them.

    Columns stay as they are, whatever their names.  The document at a source's
    cut is taken when at least half of it fits the budget.  Documents without
    words, which cost nothing, are taken once.
    """
    _, cuts = _cuts_of(documents, weights, seed)
    more = _before_cut((2 * F.col("cut.words") >= F.col("cut.size")).cast("int"), F.lit(1))
    empty = F.coalesce(F.length(F.btrim("document.text", F.lit(SPACES))), F.lit(0)) == 0
    copies = F.when(empty, 1).otherwise(F.col("epochs") + more).cast("int")
    return (documents.select(F.struct("*").alias("document"), *_place(seed)).alias("d")
            .join(cuts.alias("c"), F.col("d.document.source").eqNullSafe(F.col("c.source")))
            .withColumn("copies", copies).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))
