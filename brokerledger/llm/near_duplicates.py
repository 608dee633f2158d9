"""Near-duplicate texts by probability Jaccard similarity of their five-word runs.

ProbMinHash gives each text a signature: every run of words is a Poisson
process of arrivals whose rate is the run's weight, and each register keeps the
run that arrived there first.  A run stops as soon as its next arrival is later
than all registers.  Texts that agree in a whole band of registers are
compared run by run, so a reported link is always a true one.  That comparison
takes each run once, so texts that repeat runs have bands of a second signature
too, in which every run weighs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.components import connected_components, first_reached
from brokerledger.llm.storage import stored
from brokerledger.llm.words import U64, mixed, shingles_of, words_of

BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
SIMILARITY = 0.8
TILE = 512  # texts compared with one another at a time
BROADCAST_IDS = 2_000_000
_COLUMNS = 4096
_POINTS = 200_000


def signatures(runs: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The run that arrives first at each register of each text.

    ``runs`` are hashes, distinct within a text; text ``t`` has ``first[t]:first[t + 1]``.
    """
    n_texts = len(first) - 1
    text = np.repeat(np.arange(n_texts), np.diff(first))
    arrival = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, U64)
    clock, turn = np.zeros(len(runs)), 1
    while len(runs):
        step = max(1, min(256, _POINTS // len(runs)))
        draws = mixed(runs[:, None] + np.arange(turn, turn + step, dtype=U64) * U64(0xD1342543DE82EF95))
        waits = -np.log(((draws >> U64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weight[:, None]
        times = clock[:, None] + (waits if step == 1 else np.cumsum(waits, axis=1))
        at = text[:, None] * REGISTERS + ((draws & U64(0xFFF)) * U64(REGISTERS) >> U64(12)).astype(np.int64)
        early = np.flatnonzero(times < arrival[at])
        times_of, at_of = times.ravel()[early], at.ravel()[early]
        np.minimum.at(arrival, at_of, times_of)
        won = times_of == arrival[at_of]
        winner[at_of[won]] = runs[early[won] // step]
        clock, turn = times[:, -1], turn + step
        go = clock < arrival.reshape(n_texts, REGISTERS).max(axis=1)[text]
        runs, weight, text, clock = runs[go], weight[go], text[go], clock[go]
    return winner.reshape(n_texts, REGISTERS)


def _bands(runs: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    fold = np.multiply.accumulate(np.full(ROWS, 0x9E3779B97F4A7C15, U64))
    rows = signatures(runs, weight, first).reshape(-1, BANDS, ROWS)
    return mixed((rows * fold).sum(axis=2, dtype=U64) + np.arange(BANDS, dtype=U64)).view(np.int64)


def _all_bands(runs: np.ndarray, times: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Bands of each text by how often its runs occur and, if any occurs again, by its set of runs; null without runs."""
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    repeats = np.bincount(text[times > 1], minlength=len(size)) > 0
    offsets = np.concatenate([[0], np.cumsum(BANDS * (1 + repeats))])
    bands, place = np.empty(offsets[-1], np.int64), offsets[:-1, None] + np.arange(BANDS)
    bands[place] = _bands(runs, 1 + np.log2(times), first)
    again = runs[repeats[text]]
    bands[place[repeats] + BANDS] = _bands(again, np.ones(len(again)), np.concatenate([[0], np.cumsum(size[repeats])]))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands), mask=pa.array(size == 0))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text key, bands and distinct runs (32 bits each) of every text; no bands for a text without words."""
    for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
        words = words_of(batch["text"])
        place = mixed(np.arange(len(words.hash), dtype=U64) - np.repeat(words.first[:-1], np.diff(words.first)).astype(U64))
        keys = [_sums(x, words.first).view(np.int64) for x in (words.hash * (place | U64(1)), mixed(words.hash ^ place))]
        shingles, first = shingles_of(words)
        for lo, hi in zip(first[:-1], first[1:], strict=True):
            shingles[lo:hi].sort()
        new = np.concatenate([[True], shingles[1:] != shingles[:-1]])[:len(shingles)]
        new[first[:-1][np.diff(first) > 0]] = True
        at = np.flatnonzero(new)
        times = np.diff(np.append(at, len(shingles)))
        distinct, first = shingles[at], np.searchsorted(at, first)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "key_a": keys[0], "key_b": keys[1],
            "bands": _all_bands(distinct, times, first),
            "runs": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array((distinct >> U64(32)).astype(np.uint32).view(np.int32)))})


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2**64."""
    upto = np.concatenate([np.zeros(1, U64), np.cumsum(values, dtype=U64)])
    return upto[first[1:]] - upto[first[:-1]]


def links_within(runs: list[np.ndarray], side: np.ndarray) -> np.ndarray:
    """For each text the first text of the same component; ``side`` 0 and 1 are compared with each other, 2 with all.

    Components join texts whose sets of runs have a Jaccard similarity of ``SIMILARITY``.
    """
    size = np.array([len(r) for r in runs], np.float64)
    values = np.concatenate(runs)
    text = np.repeat(np.arange(len(runs)), size.astype(np.int64))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    text = text[shared]
    common = np.zeros((len(runs), len(runs)), np.float32)
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + _COLUMNS])
        block = np.zeros((len(runs), _COLUMNS), np.float32)
        block[text[lo:hi], column[lo:hi] - at] = 1
        common += block @ block.T
    linked = common >= SIMILARITY * (size[:, None] + size[None, :] - common) - 1e-6
    linked &= (side[:, None] != side[None, :]) | (side == 2)[:, None]
    np.fill_diagonal(linked, True)
    return first_reached(linked)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each tile; the rows of a tile follow one another."""
    def found(rows: list[tuple]) -> pa.RecordBatch:
        ids, side = np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows])
        label = links_within([r[3] for r in rows], side)
        moved = label != np.arange(len(rows))
        return pa.RecordBatch.from_pydict({"a": ids[moved], "b": ids[label[moved]]})

    tile: list[tuple] = []
    for batch in batches:
        runs = batch["runs"]
        flat, offsets = runs.values.to_numpy(zero_copy_only=False), runs.offsets.to_numpy()
        for i, (key, doc, side) in enumerate(zip(batch["tile"].to_pylist(), batch["doc_id"].to_pylist(), batch["side"].to_pylist(), strict=True)):
            if tile and tile[0][0] != key:
                yield found(tile)
                tile = []
            tile.append((key, doc, side, flat[offsets[i]:offsets[i + 1]].copy()))
    if tile:
        yield found(tile)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near-duplicates of every document: doc_id, group_id, kept.

    ``group_id`` is the smallest doc_id of the group, whose document is the one
    kept.  Two texts are linked if the Jaccard similarity of their five-word
    runs is 0.8 or more; groups are what links connect.  Case and the kind of
    white space don't count.  A text of fewer than five words is one run.
    Texts without words, null ones included, are groups of their own.
    Repeated rows with one doc_id are one document.

    Texts with equal words are one text from the start, so thousands of copies
    cost no comparison.  The texts of a band meet in tiles of bounded size.
    """
    sketch = stored(documents.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, key_a long, key_b long, bands array<long>, runs array<int>"), "sketches")
    worded = sketch.filter("bands IS NOT NULL")
    first = worded.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first"))
    texts = stored(worded.select("doc_id", "key_a", "key_b").join(first, ["key_a", "key_b"]).select("doc_id", "first"), "texts")
    ones = texts.filter("doc_id = first").select("doc_id").distinct()

    entries = (worded.select("doc_id", "bands").join(ones, "doc_id", "left_semi").dropDuplicates(["doc_id"])
               .select("doc_id", F.explode(F.array_distinct("bands")).alias("band")))
    # Bands that hold the same texts need one comparison.
    bands = (entries.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"), F.min("doc_id").alias("least"))
             .filter("n > 1").groupBy("n", "members", "least").agg(F.min("band").alias("band")))
    met = stored(entries.join(bands.select("band", "n"), "band"), "bands")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    placed = (met.withColumn("tiles", tiles).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("doc_id", F.struct("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("of"),
                      F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side")))
    return _grouped(sketch, texts, placed)


def _grouped(sketch: DataFrame, texts: DataFrame, placed: DataFrame) -> DataFrame:
    compared = placed.select("doc_id").distinct()
    if compared.count() <= BROADCAST_IDS:  # more ids meet the runs in a shuffle
        compared = F.broadcast(compared)
    runs = sketch.filter("bands IS NOT NULL").select("doc_id", "runs").join(compared, "doc_id", "left_semi")
    links = (placed.join(runs, "doc_id").select(F.xxhash64("of.band", "of.low", "of.high").alias("tile"), "doc_id", "side", "runs")
             .repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare, "a long, b long"))
    group = connected_components(links)
    found = (texts.join(group, texts["first"] == group["id"], "left")
             .select("doc_id", F.coalesce("component", "first").alias("group_id")).distinct())
    alone = sketch.filter("bands IS NULL").select("doc_id", F.col("doc_id").alias("group_id"))
    return found.union(alone).select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The rows with one of each group of near-duplicates: that with the smallest doc_id.

    Rows count each by itself, also those that share a doc_id or have none.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = stored(duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "group_id"), "groups")
    kept = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("first")).select("first._row"))
    gone = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(gone, "_row", "left_anti").select(*(F.col(f"`{c}`") for c in documents.columns))
