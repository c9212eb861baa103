"""Score documents for abuse by a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: word beginnings that stand in toxic ones far more often
than chance allows. It is kept as a trie. A word is looked up by walking the trie with a
Levenshtein automaton, whose state is a few bits for each number of edits: branches on which no
state is left are never entered. Whole terms of five letters or more may have one edit; others
must match.

Each hit gets a score from its context window: one between quotation marks is talk about abuse
rather than abuse and counts little. A logistic curve over the sum gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import in_small_batches, portions

WORDS = re.compile(r"[^\W_]+")
#: Letters on each side of a hit in which a pair of quotation marks must close, what a quoted hit
#: counts, and the letters a whole term needs to be matched with an edit.
WINDOW, QUOTED, FUZZY = 60, 0.2, 5
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
SHORTEST, LONGEST = 3, 16
#: Word beginnings that training weighs, at the order of size: chance has as many tries.
CANDIDATES = 1_000_000
#: Words that a worker remembers.
REMEMBERED = 1_000_000


class Lexicon:
    """Terms in a trie: a whole term matches a word, a beginning matches all words it starts."""

    def __init__(self, whole: list[str], beginnings: list[str]):
        self.beginnings = frozenset(beginnings)
        self.lengths = sorted({len(b) for b in beginnings})
        self.trie: dict = {}
        for term in whole:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = len(term) >= FUZZY
        # One edit leaves the first or the second half of a term as it is.
        self.heads = frozenset(t[:len(t) // 2] for t in whole)
        self.tails = frozenset(t[len(t) // 2:] for t in whole)
        self.head_lengths = sorted({len(h) for h in self.heads})
        self.tail_lengths = sorted({len(t) for t in self.tails})
        self.longest = max(map(len, whole), default=0)
        self.known: dict[str, bool] = {}

    def matches(self, word: str) -> bool:
        beginnings = self.beginnings
        for n in self.lengths:
            if word[:n] in beginnings:
                return True
        if len(word) > self.longest + 1:
            return False
        heads, tails = self.heads, self.tails
        for n in self.head_lengths:
            if word[:n] in heads:
                return self._near(word)
        for n in self.tail_lengths:
            if word[-n:] in tails:
                return self._near(word)
        return False

    def _near(self, word: str) -> bool:
        """Walk trie and automaton together. Bit i of ``exact`` (``edited``) says that the branch
        so far matches the first i letters with no (one) edit."""
        at: dict[str, int] = {}
        for i, letter in enumerate(word):
            at[letter] = at.get(letter, 0) | 1 << i
        end = 1 << len(word)
        todo = [(self.trie, 1, 0b11)]
        while todo:
            node, exact, edited = todo.pop()
            for letter, below in node.items():
                if letter == "":
                    if exact & end or below and edited & end:
                        return True
                    continue
                same = at.get(letter, 0)
                now = (exact & same) << 1
                # Keep a letter after an edit; or change, leave out or add one.
                edit = ((edited & same) << 1) | (exact << 1) | exact | (now << 1)
                if edit:
                    todo.append((below, now, edit))
        return False

    def hits(self, texts: list[str]) -> list[list[re.Match]]:
        """The matching words of each text. Every distinct word is looked up once."""
        lowered = [t.lower() for t in texts]
        words = [WORDS.findall(t) for t in lowered]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in set().union(*words) - known.keys():
            known[word] = self.matches(word)
        return [[m for m in WORDS.finditer(text) if known[m[0]]]
                if any(map(known.__getitem__, own)) else [] for text, own in zip(lowered, words)]


def context_score(text: str, start: int, end: int) -> float:
    """1 for a plain hit, QUOTED for one between quotation marks on its line."""
    before = text[max(0, start - WINDOW):start].rpartition("\n")[2]
    after = text[end:end + WINDOW].partition("\n")[0]
    for opening, closing in zip(OPENING, CLOSING):
        if closing in after and (before.count(opening) % 2 if opening == closing
                                 else before.rfind(opening) > before.rfind(closing)):
            return QUOTED
    return 1.0


@dataclass
class ToxicityModel:
    """The lexicon, and the curve from the log of a document's summed hits to its score."""

    lexicon: Lexicon
    curve: np.ndarray = field(default_factory=lambda: np.array([-3.0, 4.0]))

    def evidence(self, texts: list[str]) -> np.ndarray:
        return np.array([sum(context_score(text, *m.span()) for m in found)
                         for text, found in zip(texts, self.lexicon.hits(texts))], float)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * np.log1p(evidence), -30, 30)))


def _beginnings(text: str) -> list[str]:
    """The distinct beginnings of a text's words; a whole word ends in a blank."""
    found = set()
    for word in set(WORDS.findall((text or "").lower())):
        if len(word) <= LONGEST:
            found.add(word + " ")
        found.update(word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return list(found)


def _choose(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> Lexicon:
    """Terms whose share of toxic documents chance does not explain, for all candidates at once."""
    base, limit = toxic / (toxic + clean), math.log(20 * CANDIDATES)

    def telling(term: str) -> bool:
        bad, good = counts.get(term, (0, 0))
        share = bad / (bad + good) if bad else 0
        if share < 0.9:
            return False
        apart = share * math.log(share / base) + (
            (1 - share) * math.log((1 - share) / (1 - base)) if share < 1 else 0)
        return (bad + good) * apart > limit

    longer: dict[str, list[str]] = {}
    parts = sorted((t for t in counts if t[-1] != " " and telling(t)), key=lambda t: (len(t), t))
    for part in parts:
        longer.setdefault(part[:-1], []).append(part)
    whole, beginnings, settled = [], [], set()
    for part in parts:
        if part[:-1] in settled:
            settled.add(part)
            continue
        settled.add(part)
        # The term is the longest beginning that stands in nearly all the same documents.
        term = part
        while more := [t for t in longer.get(term, ()) if counts[t][0] >= 0.9 * counts[term][0]]:
            term = more[0]
        if counts.get(term + " ", (0, 0))[0] >= 0.8 * counts[term][0]:
            whole.append(term)
        else:
            beginnings.append(term)
    return Lexicon(whole, beginnings)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample: int = 8000
                   ) -> ToxicityModel:
    """Learn lexicon and curve from at most ``sample`` labelled documents, drawn by a hash of
    their id. Labels are 1 for toxic and 0 for clean; others and null are left out. Without a
    label of each kind the lexicon is empty and all documents score alike."""
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .filter("label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit(""))
                         .alias("text")).join(F.broadcast(drawn), "id"))
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(size) < 2:
        return ToxicityModel(Lexicon([], []))
    terms = F.explode(F.udf(_beginnings, "array<string>", useArrow=True)("text"))
    # Only beginnings in several toxic documents can become terms, so only they are counted on.
    toxic = (texts.filter("label = 1").select(terms.alias("term")).groupBy("term")
             .agg(F.count("*").alias("bad")).filter("bad > 4"))
    counts = (texts.filter("label = 0").select(terms.alias("term")).groupBy("term")
              .agg(F.count("*").alias("good")).join(toxic, "term", "right")
              .select("term", "bad", F.coalesce("good", F.lit(0)).alias("good"))
              .filter("bad >= 9 * good").collect())
    model = ToxicityModel(_choose({r.term: (r.bad, r.good) for r in counts}, size[1], size[0]))
    sums = score_toxicity(texts, model, "id", "text").join(drawn, "id").select("hits", "label")
    rows = np.array([tuple(r) for r in sums.collect()], float)
    x = np.stack([np.ones(len(rows)), np.log1p(rows[:, 0])], 1)
    start = np.array([-3.0, 4.0])
    curve = start.copy()
    for _ in range(50):
        p = np.clip(1 / (1 + np.exp(-np.clip(x @ curve, -30, 30))), 1e-6, 1 - 1e-6)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        move = np.linalg.solve(hessian, x.T @ (rows[:, 1] - p) - 0.1 * (curve - start))
        curve = curve + np.clip(move, -1, 1)
    model.curve = np.array([curve[0], max(curve[1], 0.1)])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, hits (the summed context scores of its terms) and score
    (0 to 1, higher for more abuse).

    A null or empty text has no hits. Repeated rows are scored each; an empty table gives an
    empty result; other columns are not read."""
    texts = in_small_batches(docs).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            hits = sent.value.evidence(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hits), pa.array(sent.value.score(hits))],
                [id_col, "hits", "score"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(score, f"`{id_col}` {kind}, hits double, score double")
