"""Groups of texts that are identical but for the case of A-Z.

A text is a polynomial in its bytes.  Chunks are hashed each by itself; the
hash of a text is the sum of its chunks' hashes, each multiplied by the base to
the power of the bytes before it.  Texts with equal fingerprints and lengths are then
compared chunk by chunk, so a group never rests on a hash alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.letters import lowered, slices
from brokerledger.llm.storage import stored
from brokerledger.llm.words import U64, mixed

CHUNK = 1 << 20
HOT_GROUPS = 10_000  # at most so many groups hold more than one row in 10,000
BROADCAST_IDS = 2_000_000
_BASE = 0xD1342543DE82EF95
_LETTERS = mixed(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_KEY = ["fingerprint", "length", "apart"]


@cache
def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of ``base`` modulo 2**64."""
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def chunks_of(first: np.ndarray, size: int = CHUNK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number within the text, and start of each chunk; an empty text has none."""
    length = np.diff(first)
    count = -(-length // size)
    text = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return text, number, first[:-1][text] + number * size


def fingerprints(data: np.ndarray, first: np.ndarray, size: int = CHUNK) -> np.ndarray:
    """The fingerprint of each text ``data[first[t]:first[t + 1]]``, the same for every chunk ``size``."""
    text, number, start = chunks_of(first, size)
    end = np.minimum(start + size, first[1:][text])
    back = _powers(pow(_BASE, -1, 1 << 64), size)
    prints = np.empty(len(text), U64)
    i = 0
    while i < len(text):  # neighbouring chunks that fit in one window
        j = int(np.searchsorted(end, start[i] + size, side="right"))
        lo, hi = start[i], end[j - 1]
        sums = np.zeros(hi - lo + 1, U64)
        np.cumsum(_LETTERS[data[lo:hi]] * _powers(_BASE, size)[:hi - lo], out=sums[1:])
        prints[i:j] = (sums[end[i:j] - lo] - sums[start[i:j] - lo]) * back[start[i:j] - lo]
        i = j
    shift = _powers(pow(_BASE, size, 1 << 64), int(number.max(initial=0)) + 1)
    upto = np.concatenate([np.zeros(1, U64), np.cumsum(prints * shift[number], dtype=U64)])
    at = np.searchsorted(text, np.arange(len(first)))
    return upto[at[1:]] - upto[at[:-1]]


def _print_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, first = lowered(part["text"])
        yield pa.RecordBatch.from_pydict({
            "doc_id": part["doc_id"], "row": part["row"], "fingerprint": fingerprints(data, first).view(np.int64), "length": np.diff(first),
            "text_sha256": [hashlib.sha256(data[lo:hi]).hexdigest() for lo, hi in zip(first[:-1], first[1:], strict=True)]})


def _cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of every text, each with the fingerprint and length of the whole."""
    for part in slices(batches):
        data, first = lowered(part["text"])
        text, number, start = chunks_of(first)
        offsets = np.append(start, len(data)).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "fingerprint": fingerprints(data, first).view(np.int64)[text], "length": np.diff(first)[text], "number": number,
            "chunk": pa.BinaryArray.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(data)])})


def _grouped(prints: DataFrame) -> DataFrame:
    """Add to each row the last row of its group and the group's size; both are null for a text without copies.

    Hot groups are few by definition and go to every task, so their rows stay where they are.
    """
    groups = stored(prints.groupBy(_KEY).agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
                    .filter("group_size > 1"), "copy-groups")
    hot = F.col("group_size") * HOT_GROUPS > prints.count()
    met = prints.join(F.broadcast(groups.filter(hot)), _KEY, "left")
    others = met.filter("group_size IS NULL").drop("last", "group_size").join(groups.filter(~hot), _KEY, "left")
    return met.filter("group_size IS NOT NULL").unionByName(others)


def _only_alike(documents: DataFrame, grouped: DataFrame) -> DataFrame:
    """Fingerprints and lengths that different texts share, found by comparing the chunks of all texts that may be copies.

    All texts of a group are equal when the least and the greatest of their
    chunks are, at every place.  Both are found before the shuffle, which
    carries one pair of chunks per task however large a group is.
    """
    ids = stored(grouped.filter("group_size > 1").select(F.col("doc_id").alias("id")).distinct(), "copy-ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = documents.join(ids, documents["doc_id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    chunks = texts.mapInArrow(_cut_texts, "fingerprint long, length long, number long, chunk binary")
    return (chunks.groupBy("fingerprint", "length", "number").agg((F.min("chunk") != F.max("chunk")).alias("differ"))
            .filter("differ").select("fingerprint", "length").distinct())


def copy_groups(documents: DataFrame) -> DataFrame:
    """The group of equal texts of every row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lowering A-Z; a null text
    counts as empty.  The row with the largest doc_id stays (one of them, if
    several rows have it; a row without a doc_id only if none has one).
    ``text_sha256`` is the digest of the lowered text.  An empty table gives no rows.
    """
    rows = documents.select("doc_id", "text")
    prints = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _print_texts, "doc_id long, row long, fingerprint long, length long, text_sha256 string"), "fingerprints").withColumn("apart", F.lit(""))
    grouped = _grouped(prints)
    alike = stored(_only_alike(rows, grouped), "alike")
    if not alike.isEmpty():  # different texts under one fingerprint are told apart by their digests
        apart = prints.drop("apart").join(alike.withColumn("apart", F.lit(True)), ["fingerprint", "length"], "left")
        grouped = _grouped(apart.withColumn("apart", F.when(F.col("apart"), F.col("text_sha256")).otherwise("")))
    alone = F.col("group_size").isNull()
    return grouped.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
                          F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                          (alone | (F.col("row") == F.col("last.row"))).alias("kept"), "text_sha256")


def without_copies(documents: DataFrame) -> DataFrame:
    """The rows with one of each group of equal texts, all columns as they are, whatever their names."""
    rows = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "rows")
    kept = copy_groups(rows.select(F.col("row").alias("doc_id"), "document.text")).filter("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("document.*")
