"""Find credentials in texts.

An Aho-Corasick automaton finds the keywords that credentials stand next to or
start with; regular expressions are tried only where a keyword ends.  Kinds
that carry a checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "slack", "private_key")

# keyword (lower case), kind, pattern from the keyword's first letter
RULES = (
    *((word, "assign", r"(?i:%s)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)" % word)
      for word in ("password", "passwd", "secret", "token", "apikey", "api_key")),
    ("akia", "access", r"AKIA([A-Z0-9]+)"),
    *((word, "github", r"%s([A-Za-z0-9]{36})(?![A-Za-z0-9])" % word) for word in ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    ("npm_", "npm", r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    ("xoxb-", "slack", r"xoxb-([0-9]{10,13}-[0-9]{10,13}-[A-Za-z0-9]{24})(?![A-Za-z0-9])"),
    ("-----begin", "private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----()"),
)
HEX = re.compile(r"[0-9a-f]{16,}")  # has no keyword; a run of these characters is its own sign
CHECKED = ("github", "npm")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LEAST = {"assign": 12, "access": 14}  # characters of the value


def checksum_holds(value: str) -> bool:
    """The last 6 characters are the CRC-32 of the 30 before them, in base 62."""
    check = zlib.crc32(value[:-6].encode())
    digits = ""
    for _ in range(6):
        check, digit = divmod(check, 62)
        digits = BASE62[digit] + digits
    return digits == value[-6:]


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind, pattern in RULES:
        found.add_word(word, (len(word), kind, re.compile(pattern, re.ASCII)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of credentials in code points, by start, then in the order of ``KINDS``.

    Matches of one kind don't overlap; the leftmost counts.  A match whose value
    is too short is dropped, yet still covers its characters.
    """
    low = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # ASCII letters only: places stay
    hits = sorted((end + 1 - length, kind, pattern) for end, (length, kind, pattern) in _automaton().iter(low)) if low else []
    spans, covered = [], dict.fromkeys(KINDS, 0)
    for start, kind, pattern in hits:
        if start < covered[kind] or not (m := pattern.match(text, start)):
            continue
        covered[kind] = m.end()
        if len(m[1]) >= LEAST.get(kind, 0) and (kind not in CHECKED or checksum_holds(m[1])):
            spans.append((start, m.end(), kind))
    spans += ((m.start(), m.end(), "hex") for m in HEX.finditer(text))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(t.as_py() or "") for t in batch["text"]]
        base = [[s for s in spans if s[2] in KINDS[:3]] for spans in found]
        counts = {k: [sum(s[2] == k for s in spans) for spans in base] for k in KINDS[:3]}
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_assign": pa.array(counts["assign"], pa.int64()),
            "n_access": pa.array(counts["access"], pa.int64()), "n_hex": pa.array(counts["hex"], pa.int64()),
            "base_sha256": [sha256(_listed(spans).encode()).hexdigest() for spans in base],
            "spans": [_listed(spans) for spans in found]})


def secret_listing(documents: DataFrame) -> DataFrame:
    """Every document with its counts and spans of credentials.

    Spans read kind:start:end and are joined by commas; ``base_sha256`` is the
    digest of the spans of the first three kinds.  Null and empty texts have no
    spans.  Repeated rows give repeated results.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
