"""Find benchmark passages in training documents, tolerating substituted words.

Spaced seeds are windows of words of which a mask ignores some.  A document
and a benchmark item that differ in a few words still share windows whose
ignored places cover the differences.  Equal seeds are joined; around each hit
the two texts are laid over each other and the equal words counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Which words of a window of 8 a seed looks at.
MASKS = ("11101011", "11011101", "10110111")
SPAN = len(MASKS[0])
STRETCH = 16
LEAST_SHARE = 0.75
BROADCAST_SEEDS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and spacing don't count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(df: DataFrame, keep: list[str]) -> DataFrame:
    """A row for each window and mask: ``keep``, ``place`` and the seed's hash."""
    n = F.size("words")
    count = F.greatest(n - F.lit(SPAN - 1), F.lit(0))
    at = [F.slice("words", i + 1, count).alias(f"w{i}") for i in range(SPAN)]
    seeds = [F.xxhash64(F.lit(m), *(F.col(f"w{i}") for i in range(SPAN) if mask[i] == "1")) for m, mask in enumerate(MASKS)]
    windows = df.filter(n >= SPAN).select(*keep, F.posexplode(F.arrays_zip(*at)).alias("place", "w"))
    return (windows.select(*keep, "place", *(F.col(f"w.w{i}") for i in range(SPAN)))
            .select(*keep, "place", F.explode(F.array(*seeds)).alias("seed")))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: doc_id, item_id, place, matched, compared.

    An overlap counts where 16 words in a row (all words of a shorter item)
    agree in at least three quarters of their places.  ``place`` is the word of
    the document where the item's first word would stand; of several overlaps
    with one item the best is given, the first of equals.  Items and documents
    of fewer than 8 words hold no seed and match nothing; null texts neither.
    Repeated items and documents give the rows of one.  Documents without an
    overlap, and empty tables, give no rows.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") >= SPAN).distinct()
    item_seeds = _seeds(items, ["item_id", "words"]).select(
        "item_id", F.col("words").alias("item_words"), F.col("place").alias("item_place"), "seed")
    if item_seeds.count() <= BROADCAST_SEEDS:  # a larger benchmark meets the documents in a shuffle
        item_seeds = F.broadcast(item_seeds)
    seeds = _seeds(documents.select("doc_id", words(F.col("text")).alias("words")), ["doc_id", "words"])
    start = F.col("place") - F.col("item_place")
    skip = F.greatest(-start, F.lit(0))
    laid = (seeds.join(item_seeds, "seed")
            .select("doc_id", "item_id", start.alias("place"),
                    F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("item_words") - skip).alias("here"),
                    F.slice("item_words", skip + 1, F.size("item_words")).alias("there")))
    equal = F.zip_with("here", "there", lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    length = F.least(F.lit(STRETCH), F.size("equal"))
    sums = F.transform(F.sequence(F.lit(1), F.size("equal") - length + 1),
                       lambda i: F.aggregate(F.slice("equal", i, length), F.lit(0), lambda s, x: s + x))
    return (laid.dropDuplicates(["doc_id", "item_id", "place"]).withColumn("equal", equal)
            .select("doc_id", "item_id", "place", F.array_max(sums).alias("matched"), length.alias("compared"))
            .filter(F.col("matched") >= F.ceil(F.col("compared") * LEAST_SHARE))
            .filter(F.col("compared") >= SPAN)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched", (-F.col("place")).alias("first"), "compared")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.first")).alias("place"), "best.matched", "best.compared"))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that hold a benchmark passage; other rows and all columns stay as they are."""
    found = benchmark_overlaps(documents, benchmark).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
