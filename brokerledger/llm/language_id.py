"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
triples.  The sum over a language's texts is its prototype, and a text belongs
to the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNDETERMINED = "und"
TRIPLES = 4096  # bound at a time, which limits memory whatever the texts hold
_LETTERS = 0x110000


@cache
def _letters() -> np.ndarray:
    """Lower-case letter of every code point; 0 for everything else."""
    out = np.zeros(_LETTERS, np.uint32)
    for c in range(_LETTERS):
        if (x := chr(c)).isalpha():
            low = x.lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


def _vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter; 0, the space between words, has one too."""
    return np.stack([np.random.default_rng([97, int(c)]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for c in letters])


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of each text, and whether it has a letter.

    Triples span one space between words; a text is padded with a space at both ends.
    """
    rows = [np.frombuffer(f" {t or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    counts, table = [], _letters()
    for codes in rows:
        low = table[codes]
        low = low[np.concatenate([[True], (low[1:] != 0) | (low[:-1] != 0)])].astype(np.uint64)
        triples = (low[:-2] << np.uint64(42)) | (low[1:-1] << np.uint64(21)) | low[2:]
        counts.append(np.unique(triples, return_counts=True))
    known, where = np.unique(np.concatenate([c[0] for c in counts]), return_inverse=True)
    text = np.repeat(np.arange(len(texts)), [len(c[0]) for c in counts])
    times = np.concatenate([c[1] for c in counts])
    order = np.argsort(where, kind="stable")
    where, text, times = where[order], text[order], times[order]
    parts = [(known >> np.uint64(s)) & np.uint64(0x1FFFFF) for s in (42, 21, 0)]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for at in range(0, len(known), TRIPLES):
        a, b, c = (p[at:at + TRIPLES] for p in parts)
        letters = np.unique(np.concatenate([a, b, c]))
        basis = _vectors(letters)
        bound = (np.roll(basis, 2, axis=1)[np.searchsorted(letters, a)] * np.roll(basis, 1, axis=1)[np.searchsorted(letters, b)]
                 * basis[np.searchsorted(letters, c)]).astype(np.float32)
        lo, hi = np.searchsorted(where, [at, at + TRIPLES])
        block = np.zeros((len(texts), len(a)), np.float32)
        block[text[lo:hi], where[lo:hi] - at] = times[lo:hi]
        out += block @ bound
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    has_letter = np.array([bool(len(t)) and bool(t.any()) for t, _ in counts], bool)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0), has_letter


def _in_groups(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of text vectors by language within a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in _in_groups(batches):
        vectors, has_letter = text_vectors(batch["text"].to_pylist())
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs[has_letter]):
            sums[lang] = sums.get(lang, 0) + vectors[has_letter & (langs == lang)].sum(axis=0, dtype=np.float64)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "dimension": pa.array(range(DIMENSIONS), pa.int32()), "total": total})


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang`` in (text, lang), over all its texts."""
    sums = (labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
            .mapInArrow(_bundle, "lang string, dimension int, total double")
            .groupBy("lang", "dimension").agg(F.sum("total").alias("total")).toPandas())
    if sums.empty:
        return {}
    wide = sums.pivot(index="lang", columns="dimension", values="total").sort_index()
    raw = wide.to_numpy() / np.linalg.norm(wide.to_numpy(), axis=1, keepdims=True)
    return dict(zip(wide.index, raw, strict=True))


def _predictor(prototypes: dict[str, np.ndarray]) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*prototypes, UNDETERMINED], object)
        for batch in _in_groups(batches):
            vectors, known = text_vectors(batch["text"].to_pylist())
            pred, score = np.full(batch.num_rows, len(prototypes)), np.zeros(batch.num_rows)
            if prototypes:
                cosines = vectors @ np.stack(list(prototypes.values())).T
                pred, score = np.where(known, cosines.argmax(axis=1), pred), np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "held_out": batch["held_out"],
                                              "lang_pred": pa.array(names[pred], pa.string()), "score": pa.array(score, pa.float64())})

    return predict


def language_listing(documents: DataFrame, held_out: Column) -> DataFrame:
    """The predicted language of every document; prototypes come from the documents that aren't held out.

    ``score`` is the cosine with the language's prototype.  Texts that are null
    or have no letter get ``und`` and 0, as does everything if no text has a
    language to learn from.  Of equal cosines the first language by name wins.
    """
    marked = documents.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    prototypes = learn_prototypes(marked.filter("NOT held_out"))
    return marked.select("doc_id", "text", "held_out").mapInArrow(
        _predictor(prototypes), "doc_id long, held_out boolean, lang_pred string, score double")
