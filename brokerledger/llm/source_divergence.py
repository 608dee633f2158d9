"""How far the vocabularies of a corpus's sources lie apart, language by language.

Every source of a language is compared with every other over the terms that
the language uses.  The work is cut like a cube: a task owns a block of sources,
another block of sources and a block of terms, gets the counts of both blocks
for these terms, and computes a part of each pair's divergence; the parts are
added up along the terms.  All arithmetic is on whole numbers, so results don't
depend on how the cube is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.llm.letters import lowered, slices
from brokerledger.llm.storage import stored

DOCUMENTS_OF_TERM = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
SOURCES_OF_BLOCK = 16
TERMS_OF_BLOCK = 8192
BROADCAST_GROUPS = 100_000
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

# The same rows stated in SQL; langs and sources without a value are ''.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
terms AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM terms GROUP BY ALL),
counted AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS n FROM sources LEFT JOIN counted USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, s.source, t.term, coalesce(c.n, 0) AS n, 1 + 1000000000 * (coalesce(c.n, 0)::HUGEINT + 2) // (s.n + 2 * v) AS p,
         1 + 1000000000 * (t.n::HUGEINT + 2) // (l.n + 2 * v) AS q
  FROM sizes s JOIN langs l USING (lang) JOIN terms t USING (lang) LEFT JOIN counted c USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL),
marks AS (SELECT lang, source, 'term' AS part, term AS item, ((p - q) * (p - q) // (p + q))::BIGINT AS value FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM marks) QUALIFY part = 'pair' OR rank <= 10
"""


def _terms_of(data: np.ndarray, first: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms in order, and the text each belongs to."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    edge = np.unique(first)
    edge = edge[inside[edge] & inside[edge + 1]]  # a term ends with its text
    turns = np.sort(np.concatenate([turns, edge, edge]))
    start = turns[::2]
    offsets = np.concatenate([[0], np.cumsum(turns[1::2] - start)]).astype(np.int32)
    terms = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])])
    return terms.dictionary_encode(), np.searchsorted(first, start, side="right") - 1


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold a term and its occurrences, by language and source, within slices of texts."""
    for part in slices(batches):
        terms, text = _terms_of(*lowered(part["text"]))
        size = max(1, len(terms.dictionary))
        in_text, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
        lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        in_group, which = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True)
        of_group = in_group // size
        yield pa.RecordBatch.from_pydict({
            "lang": lang.dictionary.take(pa.array(of_group // len(source.dictionary))),
            "source": source.dictionary.take(pa.array(of_group % len(source.dictionary))),
            "term": terms.dictionary.take(pa.array(in_group % size)).cast(pa.string()),
            "texts": np.bincount(which, minlength=len(in_group)),
            "times": np.bincount(which, weights=times, minlength=len(in_group)).astype(np.int64)})


def _share(times: Column, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths; decimals keep the product exact at any size."""
    exact = lambda c: c.cast("decimal(25,0)")
    above = (exact(times) + exact(F.lit(2))) * F.lit(UNIT).cast("decimal(10,0)")
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", above, exact(F.col(total)) + 2 * F.col(terms))).otherwise(1)


def _compare_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Parts of the divergences of a cell's pairs of sources, over the terms that occur in the cell.

    Every source has one row without a term, which tells its share of absent terms.
    """
    lang, low, high, _ = (k.as_py() for k in key)
    source, term = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    row, share, names = source.indices.to_numpy(), table["share"].to_numpy(), source.dictionary
    named = term.indices.is_valid().to_numpy(zero_copy_only=False)
    absent, block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    absent[row[~named]], block[row] = share[~named], table["block"].to_numpy()
    shares = np.repeat(absent[:, None], len(term.dictionary), axis=1)
    shares[row[named], term.indices.drop_null().to_numpy()] = share[named]
    pairs = [(np.empty(0, np.int64),) * 4]
    for i in range(len(names)):
        others = np.flatnonzero((np.arange(len(names)) > i) & ((low == high) | (block != block[i])))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        pairs.append((np.full(len(others), i), others, apart(shares[others], shares[i]).sum(axis=1), apart(absent[others], absent[i])))
    a, b, part, rest = map(np.concatenate, zip(*pairs, strict=True))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "part": part,
                     "seen": np.full(len(a), len(term.dictionary)), "rest": rest})


def source_divergence(documents: DataFrame) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that mark it: lang, source, part, item, value, rank.

    A term is a run of letters and characters beyond ASCII, A-Z lowered.  Each
    language keeps the terms found in ``DOCUMENTS_OF_TERM`` of its documents;
    shares are smoothed and in billionths.  For shares p and q the divergence
    is (p-q)^2/(p+q), rounded down.  Part ``pair`` adds it up over the
    language's terms for every other source; part ``term`` lists the ten terms
    that exceed their share in the language most.  Nulls count as empty
    strings, so documents without a language or source form groups too.  A
    language without terms has only pairs, of value 0.  Repeated rows count as
    documents of their own.  An empty table gives no rows.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = (texts.mapInArrow(_count_terms, "lang string, source string, term string, texts long, times long")
              .groupBy("lang", "source", "term").agg(F.sum("texts").alias("texts"), F.sum("times").alias("times")))
    by_term = Window.partitionBy("lang", "term")
    kept = stored(counts.withColumn("lang_times", F.sum("times").over(by_term)).withColumn("texts", F.sum("texts").over(by_term))
                  .filter(F.col("texts") >= DOCUMENTS_OF_TERM).drop("texts"), "terms")
    langs = kept.select("lang", "term", "lang_times").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    by_lang = Window.partitionBy("lang")
    sources = stored(texts.select("lang", "source").distinct()
                     .join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
                     .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")),
                             F.ceil(F.count("*").over(by_lang) / SOURCES_OF_BLOCK).alias("blocks"))
                     .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
                     .withColumn("slices", F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS_OF_BLOCK))), "sources")
    few = F.broadcast(sources) if sources.count() <= BROADCAST_GROUPS else sources
    shares = kept.join(few, ["lang", "source"]).withColumn("share", _share(F.col("times"), "total", "terms"))
    return _ranked(_pairs(shares, sources).unionByName(_marks(shares)))


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language, from both sides."""
    absent = (sources.withColumn("share", _share(F.lit(0), "total", "terms"))
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).withColumn("term", F.lit(None).cast("string")))
    columns = ["lang", "source", "block", "blocks", "slice", "term", "share"]
    cells = (shares.withColumn("slice", F.pmod(F.xxhash64("term"), "slices")).select(columns).unionByName(absent.select(columns))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "slice", "source", "block", "term", "share"))
    parts = cells.groupBy("lang", "low", "high", "slice").applyInArrow(
        _compare_block, "lang string, a string, b string, part long, seen long, rest long")
    langs = sources.groupBy("lang").agg(F.first("terms").alias("terms"))
    value = F.col("part") + (F.col("terms") - F.col("seen")) * F.col("rest")
    return (parts.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("part").alias("part"), F.sum("seen").alias("seen"), F.first("rest").alias("rest"))
            .join(langs, "lang").withColumn("value", value)
            .select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                              F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("side"), "value")
            .select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value"))


def _marks(shares: DataFrame) -> DataFrame:
    """The terms that a source uses more than its language does."""
    p, q = F.col("share"), F.col("usual")
    return (shares.withColumn("usual", _share(F.col("lang_times"), "lang_total", "terms")).filter(p > q)
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
            .withColumn("rank", _rank()).filter(F.col("rank") <= TOP_TERMS).drop("rank"))


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))


def _ranked(found: DataFrame) -> DataFrame:
    return found.withColumn("rank", _rank())
