"""Divergence of sources and alignment of tokenizers, against plain Python and SQL."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import duckdb
import pytest

from brokerledger.llm import source_divergence, token_alignment
from brokerledger.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, share string, block string"


def test_divergence_matches_sql(spark, odd_dir):
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd_dir}/documents.parquet'")
    want = duck.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, source_divergence.source_divergence(read_table(spark, odd_dir, "documents")).collect())) == sorted(want)


def test_small_blocks_give_the_same_divergence(spark, monkeypatch):
    """Many sources and terms in many cells; one language has no term of its own, one source no text."""
    words = ["été", "Red", "blue", "x", "ßa", "green", "café", "sun", "moon", "tea"]
    rows = [(i, " 1-".join(words[(i * k) % (3 + i % 7)] for k in range(12)), "en", f"s{i % 9}", "", "") for i in range(200)]
    rows += [(300, None, "en", "silent", "", ""), (301, "rare", "de", "a", "", ""), (302, "", "de", None, "", ""), (303, "word", None, "a", "", "")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    whole = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    monkeypatch.setattr(source_divergence, "SOURCES_OF_BLOCK", 2)
    monkeypatch.setattr(source_divergence, "TERMS_OF_BLOCK", 3)
    assert sorted(map(tuple, source_divergence.source_divergence(docs).collect())) == whole
    assert ("de", "", "pair", "a", 0, 1) in whole and {r[1] for r in whole if r[0] == "en" and r[2] == "pair"} == {f"s{i}" for i in range(9)} | {"silent"}
    con = duckdb.connect()
    documents = docs.toPandas()  # read by name in the SQL
    assert documents.shape[0] == len(rows)
    assert sorted(con.sql(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()) == whole
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def aligned_by_bytes(rows, folder):
    """The listing from the slower encoder and the owner of every byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    slow = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    slow.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    spelled = [token_alignment.byte_level(os.path.join(folder, token_alignment.BYTE_VOCABULARY)).tokens,
               [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in range(model.get_piece_size()) for p in [model.id_to_piece(i)]]]
    docs, counts = [], Counter()
    for doc, text in rows:
        ids = [slow.encode(f" {text or ''}", add_special_tokens=False).ids, model.encode(text or "")]
        if not text or any(b"".join(s[i] for i in x) != f" {text}".encode() for s, x in zip(spelled, ids)):
            docs.append((doc, 0, 0, 0, [], ""))
            continue
        owner = list(zip(*([n for n, i in enumerate(x) for _ in s[i]] for s, x in zip(spelled, ids))))
        links = [(ids[0][a], ids[1][b]) for a, b in sorted(set(owner))]
        starts = [0] + [k for k in range(1, len(owner)) if owner[k][0] != owner[k - 1][0] and owner[k][1] != owner[k - 1][1]] + [len(owner)]
        side = lambda k, lo, hi: ",".join(str(ids[k][n]) for n in range(owner[lo][k], owner[hi - 1][k] + 1))
        groups = ";".join(f"{side(0, lo, hi)}|{side(1, lo, hi)}" for lo, hi in zip(starts, starts[1:]))
        docs.append((doc, len(ids[0]), len(ids[1]), len(starts) - 1, links, hashlib.sha256(groups.encode()).hexdigest()))
        counts.update(links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(d, a, b, g, len(x), sum(counts[i] == highest[i[1]] for i in x), sum(counts[i] for i in x), h) for d, a, b, g, x, h in docs]


@pytest.mark.parametrize("common", [1 << 20, 50])
def test_alignment_matches_the_owner_of_every_byte(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    texts = ["Unbelievably tokenized words, twice: words words", None, "", " ", "  lead and trail  ", "naïve café ﬁ 漢字 🙂🙂", "a ▁b", "<|endoftext|> </s> <0x41>",
             "tabs\tand\r\nlines\n\n", "\x00\x01", "x" * 3000, " " * 6000 + "end", "word " * 2000, "don't we'll I'VE", "don't we'll I'VE", "1234567890" * 40]
    rows = [(i % 14 or None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, links string")
    got = [tuple(r) for r in token_alignment.alignment_listing(docs.repartition(3)).collect()]
    assert sorted(got, key=str) == sorted(aligned_by_bytes(rows, os.environ["TOKENIZER_DIR"]), key=str)
    assert token_alignment.alignment_listing(docs.limit(0)).count() == 0


def test_windows_are_forgotten_without_a_change(monkeypatch):
    import pyarrow as pa
    folder = os.environ["TOKENIZER_DIR"]
    encoders = token_alignment.byte_level(os.path.join(folder, token_alignment.BYTE_VOCABULARY)), token_alignment.pieces(os.path.join(folder, token_alignment.PIECE_MODEL))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["some uncommonly long words", "words some long"]})
    once = token_alignment.Aligner(*encoders).aligned(batch)
    monkeypatch.setattr(token_alignment, "REMEMBERED_IDS", 0)
    again = token_alignment.Aligner(*encoders)
    assert again.aligned(batch) == again.aligned(batch) == once
