"""Toxicity scores from a learned lexicon, misspellings included.

Terms that set toxic texts apart from clean ones form a trie.  A Levenshtein
automaton walked together with the trie accepts every spelling within one edit
of a term; the pair is compiled into one transition table, which reads all
words of many texts at once.  What stands around a hit tells abuse from
quotation: quotation marks, and how many other terms are near.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.words import shingles_of, words_of

SAMPLE = {1: 2_000, 0: 4_000}  # labelled texts that the model is fitted on, by label, about
LEAST_RATIO = 5.0
SIGNIFICANT = 15.0  # log-likelihood ratio of a term; chance alone gives it to one term in ten thousand
STEM, FUZZY = 5, 5  # letters from which a beginning counts as a term, and a term may be misspelled
WINDOW = 12  # words on either side of a hit
THRESHOLD = 0.3
QUOTES = "\"'“”„«»‘’"
WITHIN = -1  # in a state, in place of the edits: a stem has ended before
_CODES = 0x110000


class Lexicon(NamedTuple):
    """Transitions over letter classes; ``weight`` and ``fuzzy`` tell what each state has accepted.

    Most letters lead from a state to the same next one, ``other``; the
    exceptions are sorted pairs of state and letter.
    """

    letters: dict[str, int]
    other: np.ndarray
    pairs: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    fuzzy: np.ndarray


@cache
def _folded() -> np.ndarray:
    """Lower-case form of each letter and digit, 0 for all else but quotation marks, which give 1."""
    out = np.zeros(_CODES, np.uint32)
    for c in range(_CODES):
        if (x := chr(c)).isalnum():
            low = x.lower()
            out[c] = ord(low) if len(low) == 1 else c
    out[[ord(q) for q in QUOTES]] = 1
    return out


def _codes(text: str | None) -> np.ndarray:
    return _folded()[np.frombuffer(f"{text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)]


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    within = np.concatenate([[False], codes > 1, [False]])
    edges = np.flatnonzero(within[1:] != within[:-1])
    return edges[::2], edges[1::2]


def _all_terms(word: str) -> list[str]:
    """The word, and the stems it begins with."""
    return [word, *(f"{word[:k]}*" for k in range(STEM, min(len(word), STEM + 4)))]


def _terms_of(text: str, terms: Callable[[str], list[str]]) -> set[str]:
    codes = _codes(text)
    spelled = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return {t for w in {spelled[a:b] for a, b in zip(*_words(codes), strict=True) if b - a >= 3} for t in terms(w)}


def _least_runs(texts: list[str]) -> list[int]:
    """The run of five words with the smallest hash in each text, which most near copies share."""
    least = []
    for at in range(0, len(texts), 128):
        runs, first = shingles_of(words_of(pa.array(texts[at:at + 128], pa.string())))
        least += [int(runs[lo:hi].min(initial=np.iinfo(np.uint64).max)) for lo, hi in zip(first[:-1], first[1:], strict=True)]
    return least


def learn_terms(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Terms and their weights: the log of how much likelier toxic texts hold them.

    A term is a word, or ``stem*`` for all words that begin with it.  All terms
    are kept whose share differs between toxic and clean texts by more than
    chance.  Copies count once, since what they share says nothing about labels.
    """
    texts_by_label: tuple[list[str], list[str]] = ([], [])
    for text, label in {k: (t, int(y)) for k, t, y in zip(_least_runs(texts), texts, toxic, strict=True)}.values():
        texts_by_label[label].append(text)
    texts_of = [len(x) for x in texts_by_label]
    held = (Counter(), Counter(t for text in texts_by_label[1] for t in _terms_of(text, _all_terms)))
    # A term that only n toxic texts have can't reach more than this.
    often = {t for t, n in held[1].items() if _likelihood_ratio(n, 0, texts_of) >= SIGNIFICANT}
    known: dict[str, list[str]] = {}  # the terms in question that a word stands for

    def in_question(word: str) -> list[str]:
        if word not in known:
            known[word] = [t for t in _all_terms(word) if t in often]
        return known[word]

    for text in texts_by_label[0]:
        held[0].update(_terms_of(text, in_question))
    found = []
    for term, n in held[1].items():
        if term in often:
            ratio = (n + 0.5) / (texts_of[1] + 1) / ((held[0][term] + 0.5) / (texts_of[0] + 1))
            if ratio >= LEAST_RATIO and _likelihood_ratio(n, held[0][term], texts_of) >= SIGNIFICANT:
                found.append((n * math.log(ratio), term, math.log(ratio)))
    chosen: dict[str, float] = {}
    counts: set[tuple[str, int]] = set()  # beginnings of chosen terms, with the texts that hold the term
    for _, term, weight in sorted(found, reverse=True):
        if (term, n := held[1][term]) not in counts:  # a stem that only one term has adds nothing
            chosen[term] = weight
            counts |= {(f"{term.rstrip('*')[:k]}*", n) for k in range(STEM, len(term) + 1)}
    return chosen


def _likelihood_ratio(toxic: int, clean: int, texts_of: list[int]) -> float:
    """How much better two rates explain the texts that hold a term than one common rate (G statistic)."""
    cells = [(toxic, texts_of[1]), (texts_of[1] - toxic, texts_of[1]), (clean, texts_of[0]), (texts_of[0] - clean, texts_of[0])]
    holding, total = toxic + clean, sum(texts_of)
    return 2 * sum(n * math.log(n * total / (size * (holding if i % 2 == 0 else total - holding))) for i, (n, size) in enumerate(cells) if n)


def compile_lexicon(terms: dict[str, float]) -> Lexicon:
    """Intersect the trie of ``terms`` with a Levenshtein automaton of one edit.

    A state is the set of (trie node, edits made) that the letters read so far
    allow.  Only words of ``FUZZY`` letters or more may be misspelled; a stem
    must be right.
    """
    letters = {c: i + 1 for i, c in enumerate(sorted({c for t in terms for c in t if c != "*"}))}
    children: list[dict[int, int]] = [{}]
    longest = [0]
    words: dict[int, float] = {}
    stems: dict[int, float] = {}
    for term, value in terms.items():
        node, word = 0, term.rstrip("*")
        for c in word:
            longest[node] = max(longest[node], len(word))
            if letters[c] not in children[node]:
                children[node][letters[c]] = len(children)
                children.append({})
                longest.append(0)
            node = children[node][letters[c]]
        longest[node] = max(longest[node], len(word))
        (stems if term.endswith("*") else words)[node] = value

    def closed(states: set[tuple[int, int]]) -> frozenset:
        """A letter of the term may be missing from the word."""
        return frozenset(states | {(n, 1) for s, e in states if e == 0 and longest[s] >= FUZZY for n in children[s].values()})

    def after(states: frozenset, letter: int) -> frozenset:
        exact = {(n, 0) for s, e in states if e == 0 and (n := children[s].get(letter)) is not None}
        if begun := [(s, WITHIN) for s, e in states if e == WITHIN or e == 0 and s in stems]:
            return frozenset(exact | {max(begun)})  # the rest of the word can only lead to a longer term
        out = exact | {(n, 1) for s, e in states if e == 1 and (n := children[s].get(letter)) is not None}
        for s, e in states:
            if e == 0 and longest[s] >= FUZZY:
                out |= {(s, 1), *((n, 1) for n in children[s].values())}  # a letter too many, a wrong letter
        return closed(out)

    start = closed({(0, 0)})
    ids, queue, other, exceptions = {frozenset(): 0, start: 1}, [start], [0], []

    def id_of(states: frozenset) -> int:
        if states not in ids:
            ids[states] = len(ids)
            queue.append(states)
        return ids[states]

    for states in queue:
        state = ids[states]
        other.append(id_of(after(states, 0)))
        for letter in sorted({x for s, _ in states for x in children[s]}):
            exceptions.append((state * (len(letters) + 1) + letter, id_of(after(states, letter))))
    weight, fuzzy = np.zeros(len(ids), np.float32), np.zeros(len(ids), bool)
    for states, i in ids.items():
        exact = [words[s] if s in words else stems[s] for s, e in states if e == 0 and (s in words or s in stems)]
        begun = [stems[s] for s, e in states if e == WITHIN]
        near = [words[s] for s, e in states if e == 1 and s in words]
        if exact or begun or near:
            weight[i] = max(exact or begun or near)
            fuzzy[i] = not (exact or begun)
    pairs, target = np.array([(-1, 0), *exceptions], np.int64).T
    return Lexicon(letters, np.array(other, np.int64), pairs.copy(), target.copy(), weight, fuzzy)


def _read(codes: np.ndarray, start: np.ndarray, end: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """The state in which each word ends; 0 where no term is near."""
    classes = np.zeros(_CODES, np.int64)
    for letter, i in lexicon.letters.items():
        classes[ord(letter)] = i
    final = np.zeros(len(start), np.int64)
    alive, state, at = np.arange(len(start)), np.ones(len(start), np.int64), start.copy()
    while len(alive):
        pair = state * (len(lexicon.letters) + 1) + classes[codes[at]]
        place = np.searchsorted(lexicon.pairs, pair, side="right") - 1
        state = np.where(lexicon.pairs[place] == pair, lexicon.target[place], lexicon.other[state])
        at = at + 1
        done = at >= end[alive]
        final[alive[done]] = state[done]
        go = ~done & (state > 0)
        alive, state, at = alive[go], state[go], at[go]
    return final


def features(texts: list[str | None], lexicon: Lexicon) -> np.ndarray:
    """What the lexicon finds in each text, with the surroundings of the hits; a row of zeros where it finds nothing."""
    out = np.zeros((len(texts), 8))
    codes = [_codes(t) for t in texts]
    first = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
    joined = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
    start, end = _words(joined)
    final = _read(joined, start, end, lexicon)
    text_of = np.searchsorted(first, start, side="right") - 1
    n_words = np.bincount(text_of, minlength=len(texts))
    hits = np.flatnonzero(lexicon.weight[final] > 0)
    for t, own in zip(*_runs(text_of[hits], hits), strict=True):
        weight, fuzzy = lexicon.weight[final[own]], lexicon.fuzzy[final[own]]
        quoted = np.array([(joined[max(first[t], start[i] - 1)] == 1) or (joined[end[i]] == 1) for i in own])
        near = np.searchsorted(own, own + WINDOW, side="right") - np.searchsorted(own, own - WINDOW) - 1
        clear = ~fuzzy & ~quoted
        out[t] = (math.log1p(clear.sum()), math.log1p(weight[clear].sum()), math.log1p(fuzzy.sum()), math.log1p(quoted.sum()),
                  math.log1p(near.max()), weight.max(), math.log1p(1000 * weight[clear].sum() / n_words[t]), clear.sum() >= 2)
    return out


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of each run of equal keys."""
    if not len(keys):
        return keys, []
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return keys[np.concatenate([[0], cuts])], np.split(values, cuts)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge * weight.sum() / 100)
    penalty[-1] = 1e-9
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - penalty * beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6), gradient)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


class Model(NamedTuple):
    lexicon: Lexicon
    beta: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(texts, self.lexicon) @ self.beta[:-1] + self.beta[-1], -30, 30)))


def fit_model(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> Model:
    """Learn terms from all texts; weigh what they tell on texts that had no part in choosing the terms."""
    if len(set(toxic)) < 2:  # nothing to tell apart
        rate = np.clip(np.mean(toxic) if len(toxic) else 0, 1e-4, 1 - 1e-4)
        return Model(compile_lexicon({}), np.array([0.0] * 8 + [math.log(rate / (1 - rate))]))
    half = np.array([hash_of(t) % 2 for t in texts], bool)
    seen = np.zeros((len(texts), 8))
    for part in (half, ~half):
        other = [t for t, h in zip(texts, part, strict=True) if not h]
        seen[part] = features([t for t, h in zip(texts, part, strict=True) if h], compile_lexicon(learn_terms(other, toxic[~part])))
    return Model(compile_lexicon(learn_terms(texts, toxic)), fit_logistic(seen, toxic, weight))


def hash_of(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: dict[int, int] = SAMPLE) -> Model:
    """Fit the model on about ``sample`` texts of each label; labels that are null or name no document are passed over.

    The sample is chosen by a hash of doc_id, so reruns agree.  Each label counts
    by its share of all labelled rows, not of the sample.
    """
    known = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    rows = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {y: min(1.0, sample[y] / n) for y, n in rows.items()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = known.filter(draw < F.when(F.col("toxic") == 1, share.get(1, 0) * 1e6).otherwise(share.get(0, 0) * 1e6))
    fitted = (documents.select("doc_id", "text").filter("text IS NOT NULL")
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas())  # as many rows as ``sample`` says
    toxic = fitted["toxic"].to_numpy()
    return fit_model(fitted["text"].tolist(), toxic, np.array([1 / share[y] for y in toxic]))


def _scorer(model: Model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": model.score(part["text"].to_pylist())})

    return score


def toxicity_scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; null and empty texts get the score of a text without hits."""
    return documents.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")


def toxicity_listing(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score and verdict of every document; labels of held-out documents are not learned from."""
    held = F.coalesce(held_out, F.lit(False))
    scores = toxicity_scores(documents, learn_toxicity(documents, labels.filter(~held)))
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't score as toxic, with all their columns; the model learns from every label."""
    model = learn_toxicity(documents, labels)
    names = documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                clean = model.score(part[names.index("text")].to_pylist()) < THRESHOLD
                yield part.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)
