"""Alignment of two tokenizations of the same texts: byte-level BPE against sentence pieces.

Both tokenizers first encode the whole text.  Where a token of both ends at the
same byte and both next tokens start with a space, the text splits into windows
of a word or so.  The same windows come back all the time, so what is found for
a pair of id tuples is remembered.  A link joins two tokens whose bytes overlap.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.letters import slices
from brokerledger.llm.storage import stored

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# The pattern by which the byte-level vocabulary splits texts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{5000}")
COMMON_PAIRS = 1 << 20  # at most so many pairs hold more than one in COMMON_PAIRS of all links
REMEMBERED_IDS = 1_000_000
SLICE_BYTES = 1 << 19
MARKS = "\n;,|"  # before the first id of a window, of a group, any other id, and the first id of a group's second side


class Encoder(NamedTuple):
    """Encodes texts behind a space; ``tokens`` are the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


@cache
def byte_level(path: str) -> Encoder:
    """The byte-level vocabulary of a ``tokenizers`` file.

    Its merges run in tiktoken, which gives the same ids several times as fast
    but can't split very long runs of white space; those texts take the slower way.
    """
    import tiktoken
    from tokenizers import Tokenizer

    # Bytes are written as characters: printable ones as themselves, the others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        ranks = {bytes(map(byte_of.get, token)): i for token, i in json.load(file)["model"]["vocab"].items()}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [slow.encode(f" {t}", add_special_tokens=False).ids if LONG_SPACE.search(t) else fast.encode_ordinary(f" {t}") for t in texts]

    return Encoder(encode, _by_id(ranks))


@cache
def pieces(path: str) -> Encoder:
    """A sentence-piece model, which puts the space in front by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = {model.id_to_piece(i): i for i in range(model.get_piece_size())}
    spelled = lambda i, piece: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return Encoder(lambda texts: model.encode(texts, num_threads=1), [spelled(i, p) for p, i in sorted(names.items(), key=lambda n: n[1])])


def _by_id(ids: dict[bytes, int]) -> list[bytes]:
    out = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        out[i] = token
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one behind the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts and remembers the windows it has seen, up to a bounded number of ids.

    A window is known by its ids: those of both sides as bytes, the second
    side's marked.  Of each it keeps its groups as text, their number, and its
    links as numbers a << 32 | b.
    """

    def __init__(self, a: Encoder, b: Encoder):
        self.encoders = a, b
        self.lengths = [np.array([len(t) for t in e.tokens]) for e in self.encoders]
        self.spaced = [np.array([t[:1] == b" " for t in e.tokens]) for e in self.encoders]
        self.size = max(map(len, self.lengths))
        self.names = [mark + str(i) for mark in MARKS for i in range(self.size)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.n_groups = self.links = np.empty(0, np.int64)
        self.ends = np.zeros(1, np.int64)  # where the links of each window end, behind a zero
        self.held = 0

    def encoded(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of both tokenizers; none for a null or empty text or one that their tokens don't spell."""
        def spells(encoder: Encoder, ids: list[int], text: str) -> bool:
            return b"".join([encoder.tokens[i] for i in ids]) == b" " + text.encode()

        texts = [t or "" for t in texts]
        both = zip(*(e.encode(texts) for e in self.encoders), strict=True)
        return [ids if t and all(map(spells, self.encoders, ids, (t, t))) else ([], []) for t, ids in zip(texts, both, strict=True)]

    def _cuts(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of tokens before each end of a window, for both sides."""
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids, strict=True)]
        marks = np.zeros((2, int(ends[0][-1]) + 1), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        after = [np.flatnonzero(m[e]) + 1 for m, e in zip(marks[::-1], ends, strict=True)]
        anchored = np.logical_and(*(np.append(s[i], True)[n] for s, i, n in zip(self.spaced, ids, after, strict=True)))
        return after[0][anchored], after[1][anchored]

    def aligned(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """One row per text, with the links of its windows and how often each occurs."""
        ids = self.encoded(batch["text"].to_pylist())
        a, b = (np.array([i for doc in ids for i in doc[side]], np.int64) for side in (0, 1))
        found = cut = np.empty(0, np.int64)
        if len(a):
            cut, cut_b = self._cuts([a, b])
            found = self._look_up(a, b, cut, cut_b)
        tokens = np.cumsum([0] + [len(i) for i, _ in ids])
        first = np.searchsorted(cut, tokens, side="right")  # a text's last window ends with its last token
        first[0] = 0
        texts = [self.groups[w] for w in found.tolist()]
        groups = [";".join(texts[lo:hi]) for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
        known = max(1, len(self.groups))
        of, times = np.unique(np.repeat(np.arange(len(ids)), np.diff(first)) * known + found, return_counts=True)
        text, which = np.divmod(of, known)
        size = np.diff(self.ends)[which]
        total = lambda values: np.bincount(text, weights=values, minlength=len(ids)).astype(np.int64)
        ends = pa.array(np.concatenate([[0], np.cumsum(total(size))]).astype(np.int32))
        links = self.links[_ranges(self.ends[which], size)]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_a": [len(i) for i, _ in ids], "n_b": [len(i) for _, i in ids],
            "n_groups": total(self.n_groups[which] * times), "n_links": total(size * times), "groups": groups,
            "links": pa.ListArray.from_arrays(ends, pa.array(links)),
            "times": pa.ListArray.from_arrays(ends, pa.array(np.repeat(times, size)))})

    def _look_up(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """The number of each window among those remembered; new ones are aligned."""
        if self.held > REMEMBERED_IDS:
            self.forget()
        n_a, n_b = np.diff(cut_a, prepend=0), np.diff(cut_b, prepend=0)
        ids = np.empty(len(a) + len(b), np.int32)
        ids[_ranges(cut_a - n_a + cut_b - n_b, n_a)] = a
        ids[_ranges(cut_a + cut_b - n_b, n_b)] = b + self.size
        spelled, ends = ids.tobytes(), ((cut_a + cut_b) * ids.itemsize).tolist()
        keys = [spelled[lo:hi] for lo, hi in zip([0, *ends], ends)]
        before = len(self.known)
        found = np.array([self.known.setdefault(key, len(self.known)) for key in keys], np.int64)
        numbers, at = np.unique(found, return_index=True)
        new = at[numbers >= before]
        if len(new):
            self._align(*(side[_ranges((cut - n)[new], n[new])] for side, cut, n in ((a, cut_a, n_a), (b, cut_b, n_b))), np.cumsum(n_a[new]))
        return found

    def _align(self, a: np.ndarray, b: np.ndarray, last: np.ndarray) -> None:
        """Remember new windows, given one behind the other; ``last`` counts the a tokens up to each one's end."""
        end_a, end_b = (np.cumsum(n[i]) for n, i in zip(self.lengths, (a, b), strict=True))
        shared, either, windows = np.intersect1d(end_a, end_b, assume_unique=True), np.union1d(end_a, end_b), end_a[last - 1]
        # Between two ends next to each other lies one token of each side: a link.
        links = a[np.searchsorted(end_a, either)] << 32 | b[np.searchsorted(end_b, either)]
        self.ends = np.append(self.ends, len(self.links) + np.searchsorted(either, windows, side="right"))
        self.links = np.append(self.links, links)
        self.n_groups = np.append(self.n_groups, np.diff(np.searchsorted(shared, windows, side="right"), prepend=0))
        # Written in order of groups, a before b, each id behind the mark that parts it from the one before.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        mark_a, mark_b = (np.where(np.diff(g, prepend=-1) > 0, MARKS.index(m), MARKS.index(",")) for g, m in ((group_a, ";"), (group_b, "|")))
        mark_a[np.append(0, last[:-1])] = MARKS.index("\n")
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = mark_a * self.size + a
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = mark_b * self.size + b
        self.groups += "".join([self.names[i] for i in written.tolist()]).split("\n")[1:]
        self.held += len(written)


def align_documents(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokens of every text in both vocabularies and how they meet.

    Columns: doc_id, the numbers of tokens n_a (byte level) and n_b (pieces),
    n_groups, n_links, ``groups`` as ``a1,a2|b1;a3|b2,b3`` in token ids, and
    ``links`` (a << 32 | b) with the ``times`` each occurs; a link may be listed
    more than once.  ``folder`` holds the vocabulary files on every machine and
    defaults to TOKENIZER_DIR.  Names of special tokens are plain text.  A text
    that is null or empty, or that the tokens don't spell byte for byte, has no
    tokens: zeros and empty values.  An empty table gives no rows.
    """
    paths = [os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level(paths[0]), pieces(paths[1]))
        yield from map(aligner.aligned, slices(batches, most=SLICE_BYTES))

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts, and whether it is its b token's most frequent pair (ties included)."""
    counts = (aligned.select(F.explode(F.arrays_zip("links", "times")).alias("l")).groupBy(F.col("l.links").alias("link"))
              .agg(F.sum("l.times").alias("count")).withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF)))
    highest = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(highest, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_listing(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """For every document its numbers of tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts links that are the most frequent ones of their piece,
    ``count_sum`` adds up the corpus-wide counts over all links, and
    ``groups_sha256`` is the digest of the groups ('' without tokens).
    Repeated rows count each by itself.

    Common pairs go to every task, so no task gets all links of a frequent
    word; rare pairs meet their counts in a shuffle.
    """
    aligned = stored(align_documents(documents, folder)
                     .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(link_counts(aligned), "link-counts")
    common = F.col("count") * COMMON_PAIRS > (aligned.agg(F.sum("n_links")).first()[0] or 0)
    links = aligned.select("row", F.explode(F.arrays_zip("links", "times")).alias("l")).select("row", F.col("l.links").alias("link"), "l.times")
    met = links.join(F.broadcast(counts.filter(common)), "link", "left")
    rare = met.filter("count IS NULL").select("row", "link", "times").join(counts.filter(~common), "link")
    sums = (met.filter("count IS NOT NULL").unionByName(rare).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")
