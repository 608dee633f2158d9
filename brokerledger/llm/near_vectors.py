"""Near-duplicate vectors by sorted projection passes.

Each pass splits all vectors again and again along its own random directions,
each part near its own middle, however unevenly vectors spread.  It sorts them
by part and compares every vector with a bounded window of those next to it.
Pairs at the least cosine, made near sample vectors, tell how many passes are
needed.  Links are joined to components.
A component's members are then compared block by block, which counts all their
links however many vectors lie close together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.components import connected_components, first_reached
from brokerledger.llm.storage import stored

COSINE = 0.95
WINDOW = 256
BLOCK = 1024
RECALL = 0.999
SAMPLE = 1 << 15  # vectors on which splits are fitted
SAMPLE_NUMBERS = 1 << 23  # that they hold at most
PROBES = 2_000
FITTED = 32  # sample vectors that a part keeps at least while its own parts are split apart
FINER = 8  # splits below parts that fit a window


class Pass(NamedTuple):
    directions: np.ndarray  # by component and level
    middles: list[np.ndarray]  # by level: where each part is split
    fitted: int  # levels below this one share the parts that it has

    def keys(self, x: np.ndarray) -> np.ndarray:
        """Sides of all splits, the first most significant."""
        along, key = x @ self.directions, np.zeros(len(x), np.int64)
        for level, middle in enumerate(self.middles):
            key = key * 2 + (along[:, level] > middle[key >> max(0, level - self.fitted)])
        return key


def fit_pass(sample: np.ndarray, levels: int, seed: int) -> Pass:
    """Splits along random directions, each part between its 40th and 60th percentile."""
    rng = np.random.default_rng([41, seed])
    fitted = min(levels, max(0, int(math.log2(max(1, len(sample)) / FITTED))))
    directions, middles = rng.standard_normal((sample.shape[1], levels)), []
    along, part = sample @ directions, np.zeros(len(sample), np.int64)
    for level in range(levels):
        parts = 1 << min(level, fitted)
        order = np.lexsort((along[:, level], part))
        size = np.bincount(part, minlength=parts)
        at = np.cumsum(size) - size + (size * rng.uniform(0.4, 0.6, parts)).astype(np.int64)
        middles.append(np.where(size > 0, along[order[np.minimum(at, len(order) - 1)], level], 0.0))
        if level < fitted:
            part = part * 2 + (along[:, level] > middles[-1][part])
    return Pass(directions, middles, fitted)


def _probes(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some vectors of the sample, and for each one that it must meet.

    That is its nearest neighbour if they link, else a made vector at the least cosine in its direction.
    """
    x, nearest = sample[:PROBES], []
    for at in range(0, len(x), 128):
        cosine = x[at:at + 128] @ sample.T
        cosine[np.arange(len(cosine)), np.arange(at, at + len(cosine))] = -2
        nearest.append(cosine.argmax(axis=1))
    other = sample[np.concatenate(nearest)]
    cosine = (other * x).sum(axis=1, keepdims=True)
    away = other - cosine * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return x, np.where(cosine >= COSINE, other, COSINE * x + math.sqrt(1 - COSINE**2) * away)


def fit_passes(sample: np.ndarray, n: int) -> list[Pass]:
    """Passes in which a share ``RECALL`` of the probes' pairs meet in a window among ``n`` vectors."""
    passes: list[Pass] = []
    levels = FINER + max(0, math.ceil(math.log2(n / WINDOW)))
    (x, y), apart = _probes(sample), np.ones(min(PROBES, len(sample)), bool)
    while apart.mean() > 1 - RECALL:
        passes.append(fit_pass(sample, levels, len(passes)))
        ends, of_x, of_y = passes[-1].keys(sample), passes[-1].keys(x[apart]), passes[-1].keys(y[apart])
        met = np.zeros(len(of_x), bool)
        for level in range(levels + 1):
            # Parts too small for the sample to tell their size count as halves of the last one that isn't.
            known = min(level, passes[-1].fitted)
            sizes = np.bincount(ends >> (levels - known), minlength=1 << known) * (n / len(sample) / 2 ** (level - known))
            met |= (of_x >> (levels - level) == of_y >> (levels - level)) & (sizes[of_x >> (levels - known)] <= WINDOW)
        apart[np.flatnonzero(apart)[met]] = False
    return passes


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow list column as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _project(passes: list[Pass]) -> Callable:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and pass, with the pass's sort key."""
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _unit(batch["embedding"])
            for p, splits in enumerate(passes):
                yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "pass": pa.array([p] * len(x), pa.int32()),
                                                  "key": splits.keys(x), "embedding": batch["embedding"]})

    return keys


def _linked(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return x @ y.T >= COSINE


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A link from each vector to the first of those that links within ``WINDOW`` places join it to."""
    for block in _by_key(batches, "block"):
        x, place = _unit(block["embedding"]), block["place"].to_numpy()
        order = np.argsort(place)
        x, place, ids = x[order], place[order], block["vec_id"].to_numpy()[order]
        apart = place[None, :] - place[:, None]
        linked = _linked(x, x) & (np.abs(apart) <= WINDOW)
        np.fill_diagonal(linked, True)
        joined = ids[first_reached(linked)]
        moved = joined != ids
        yield pa.RecordBatch.from_pydict({"a": ids[moved], "b": joined[moved]})


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each vector within a tile of its component."""
    for tile in _by_key(batches, "tile"):
        x, ids, side, copies = _unit(tile["embedding"]), tile["vec_id"].to_numpy(), tile["side"].to_numpy(), tile["copies"].to_numpy()
        linked = _linked(x, x) & ((side[:, None] != side[None, :]) | (side == 2)[:, None])
        np.fill_diagonal(linked, False)
        yield pa.RecordBatch.from_pydict({"vec_id": ids, "n_links": (linked * copies[None, :]).sum(axis=1)})


def _by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of rows with one key; rows come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[-1][key][0].as_py() != keys[lo]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def vector_links(embeddings: DataFrame) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine, in double precision, is 0.95 or
    more; ``component_id`` is the smallest vec_id that links lead to.  Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing, and vectors of different lengths don't link.  Equal vectors are
    compared once and counted as often as they occur.  Repeated rows with one
    vec_id count as separate vectors and give repeated results.
    """
    whole = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))), F.lit(False))
    usable = whole & F.coalesce(F.exists("embedding", lambda v: v != 0), F.lit(False))
    marked = embeddings.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    keyed = marked.withColumn("same", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding"))) \
        .withColumn("again", F.when(F.col("embedding").isNotNull(), F.hash("embedding")))
    ones = stored(keyed.filter("same IS NOT NULL").groupBy("same", "again")
                  .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.min("embedding").alias("embedding")), "vectors")
    groups = []
    for length in sorted(r[0] for r in ones.select(F.size("embedding")).distinct().collect()):
        groups.append(_linked_components(ones.filter(F.size("embedding") == length)))
    none = ones.limit(0).select("first", F.lit(0).cast("long").alias("found"), F.col("first").alias("component"))
    found = none
    for group in groups:
        found = found.union(group)
    known = ones.select("same", "again", "first", "copies").join(found, "first", "left")
    n_links = F.when(F.col("same").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("found", F.lit(0)))
    return (keyed.select("vec_id", "same", "again").join(known, ["same", "again"], "left")
            .select("vec_id", n_links.cast("long").alias("n_links"), F.coalesce("component", "first", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _tiled(vectors: DataFrame, group: Column, tiles: Column) -> DataFrame:
    """A row of ``vectors`` for each tile that compares it: every two of a group's ``tiles`` parts meet in one."""
    own, other = F.pmod(F.xxhash64("vec_id"), tiles).cast("int"), F.col("other")
    return (vectors.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
            .withColumn("tile", F.xxhash64(group, F.least("own", other), F.greatest("own", other)))
            .withColumn("side", F.when(F.col("own") == other, 2).otherwise((F.col("own") > other).cast("int"))))


def _linked_components(ones: DataFrame) -> DataFrame:
    """(first, found, component) of the distinct vectors that have a link; all vectors have one length."""
    vectors = ones.select(F.col("first").alias("vec_id"), "embedding")
    n, length = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    links = _window_links(vectors, fit_passes(_sample(vectors, n, length), n))
    component = stored(connected_components(links), "components")
    members = component.join(ones, component["id"] == ones["first"]).withColumnRenamed("id", "vec_id")
    tiles = component.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("tiles"))
    counted = (_tiled(members.join(tiles, "component"), F.col("component"), F.col("tiles"))
               .select("tile", "vec_id", "side", "copies", "embedding")
               .repartition("tile").sortWithinPartitions("tile").mapInArrow(_count_tiles, "vec_id long, n_links long")
               .groupBy("vec_id").agg(F.sum("n_links").alias("found")))
    return counted.join(component, counted["vec_id"] == component["id"]).select(F.col("vec_id").alias("first"), "found", "component")


def _sample(vectors: DataFrame, n: int, length: int) -> np.ndarray:
    """Some of ``n`` vectors in random order, about ``SAMPLE_NUMBERS`` numbers at most."""
    share = min(1.0, min(SAMPLE, max(FITTED, SAMPLE_NUMBERS // length)) / n)
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id", F.lit(41)), F.lit(1 << 40)) < int(share * (1 << 40)))
    return _unit(drawn.orderBy(F.xxhash64("vec_id")).select("embedding").toArrow()["embedding"])


def _window_links(vectors: DataFrame, passes: list[Pass]) -> DataFrame:
    """Links (a, b) between vectors that meet in a window of any pass."""
    kind = vectors.schema["embedding"].dataType.simpleString()
    in_order = stored(
        vectors.mapInArrow(_project(passes), f"vec_id long, pass int, key long, embedding {kind}")
        .repartitionByRange("pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id")
        .withColumn("at", F.monotonically_increasing_id()), "projections")
    # Partition number and row within the partition make up ``at``; offsets of the partitions give places without gaps.
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = [(r["part"], r["count"]) for r in in_order.groupBy(part.alias("part")).count().orderBy("part").collect()]
    offsets, total = [], 0
    for p, n in sizes:
        offsets.append((p, total))
        total += n
    starts = vectors.sparkSession.createDataFrame(offsets, "part int, start long")  # one row for each task
    placed = in_order.withColumn("part", part.cast("int")).join(F.broadcast(starts), "part").withColumn("place", F.col("start") + row)
    block = F.floor(F.col("place") / BLOCK)
    # The first vectors of a block are also the last ones that the block before looks at.
    before = F.when((F.col("place") % BLOCK < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    return (placed.select("vec_id", "embedding", "place", F.explode(before).alias("block"))
            .repartition("block").sortWithinPartitions("block").mapInArrow(_link_blocks, "a long, b long"))
