"""Groups of equal texts, on small tables built here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from brokerledger.llm import exact_copies
from brokerledger.llm.letters import lowered

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def same_prints(size):
    """Two different strings whose polynomials are equal modulo 2**64 for every odd base."""
    odd = [bin(i).count("1") % 2 for i in range(size)]
    return "".join("xy"[i] for i in odd), "".join("yx"[i] for i in odd)


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 12])
def test_fingerprints_don_t_depend_on_the_chunks(size):
    import pyarrow as pa
    data, first = lowered(pa.array(["Some text", None, "", "some TEXT", "é" * 700, "text some", "x" * 64, "x" * 65]).slice(0))
    got = exact_copies.fingerprints(data, first, size)
    assert got.tolist() == exact_copies.fingerprints(data, first).tolist()
    assert len(np.unique(got)) == 6 and got[0] == got[3] and got[1] == got[2] == 0


def test_every_row_finds_its_copies(spark):
    one, two = same_prints(1 << 12)
    texts = ["A text", "a TEXT", "a text ", None, "", "É", "é", one, one.upper(), two, "A text", "long " * 300_000, "LONG " * 300_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, "A text"), (None, "É"), (None, "alone"), (None, "twice"), (None, "twice")]
    got = [tuple(r) for r in exact_copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()]
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = [i == keep for i in ids]
        if stays.count(True) > 1:  # one row stays
            stays[stays.index(True)] = False
        want += [(i, keep, len(ids), k, hashlib.sha256(text.encode()).hexdigest()) for i, k in zip(ids, stays)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_one_copy_stays_with_all_its_columns(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "b"), (2, "X", "c"), (3, None, "d")], "doc_id long, text string, row string")
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns and {(r["text"] or "").lower() for r in kept.collect()} == {"x", ""} and kept.count() == 2
    empty = docs.limit(0)
    assert exact_copies.copy_groups(empty).count() == 0 and exact_copies.without_copies(empty).count() == 0
