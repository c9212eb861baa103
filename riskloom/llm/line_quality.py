"""Judge documents by their lines with a linear-chain conditional random field.

Every line is good or bad. Its own features, those of the lines around it, and the states of its
neighbours decide together. Only whole documents are labelled, so training treats the states of
lines as hidden: in a good document all lines are good, in a bad one at least one is not. A
document's share of good text is the mean of its lines' forward-backward marginals, weighted by
length; a logistic curve fitted on the same sample turns it into the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import in_small_batches, portions, utf8

_KINDS = np.full(256, 6)                       # signs of other kinds
_KINDS[[*range(97, 123), *range(128, 256)]] = 0  # small letters, and all beyond ASCII
_KINDS[65:91] = 1                              # capitals
_KINDS[48:58] = 2                              # digits
_KINDS[[9, 11, 12, 13, 32]] = 3                # blanks
_KINDS[[ord(c) for c in ".,;:'\"()-"]] = 4     # signs of prose
_KINDS[[ord(c) for c in "!?"]] = 5
_KINDS[10] = 7                                 # the line break itself
N_FEATURES = 20


def line_features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length in bytes of every line, and how many lines stand before each text."""
    data, offsets = utf8(batch.column(1))
    texts = batch.column(1).to_pylist()
    # An empty text has one empty line, which has no byte of its own.
    empty = np.diff(offsets) == 0
    breaks = np.append(0, np.cumsum(data == 10))
    lines = np.where(empty, 1, breaks[offsets[1:]] - breaks[offsets[:-1]] + 1)
    before = np.append(0, np.cumsum(lines))
    # The line of each byte: breaks before it, moved by what stood in earlier texts.
    line = breaks[:-1] + np.repeat(before[:-1] - breaks[offsets[:-1]], np.diff(offsets))
    counts = np.bincount(line * 8 + _KINDS[data], minlength=before[-1] * 8).reshape(-1, 8)[:, :7]
    length = counts.sum(axis=1)
    out = np.zeros((before[-1], N_FEATURES))
    out[:, :7] = counts / np.maximum(length, 1)[:, None]
    out[:, 7] = np.log1p(length) / 8
    at = 0
    for text in texts:
        for row in text.split("\n"):
            words = row.split()
            if words:
                out[at, 8] = 1 - len(set(words)) / len(words)
                out[at, 9] = len(row) / len(words) / 10
            at += 1
    out[:, 10:] = out[:, :10] ** 2  # lets a little of a thing count for nothing
    return out, length + 1, before


def _around(features: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Own features with those of the line before and after, and a constant."""
    up, down = np.zeros_like(features), np.zeros_like(features)
    up[1:], down[:-1] = features[:-1], features[1:]
    up[before[:-1]] = 0
    down[before[1:] - 1] = 0
    return np.hstack([features, up, down, np.ones((len(features), 1))])


def _chains(good: np.ndarray, before: np.ndarray, change: np.ndarray):
    """Marginals of the good state, of each pair of neighbouring states, and the log weight of
    all paths of each document. ``good`` scores a good line against a bad one."""
    size = np.diff(before)
    order = np.argsort(-size, kind="stable")
    start, size = before[:-1][order], size[order]
    forward, back = np.zeros((len(good), 2)), np.zeros((len(good), 2))
    forward[start, 1] = good[start]
    for t in range(1, int(size.max(initial=0))):
        at = start[:np.searchsorted(-size, -(t + 1), "right")] + t
        step = forward[at - 1][:, :, None] + change
        forward[at] = np.logaddexp(step[:, 0], step[:, 1])
        forward[at, 1] += good[at]
    for t in range(int(size.max(initial=0)) - 2, -1, -1):
        at = start[:np.searchsorted(-size, -(t + 2), "right")] + t
        step = change + (back[at + 1] + np.stack([np.zeros(len(at)), good[at + 1]], 1))[:, None, :]
        back[at] = np.logaddexp(step[:, :, 0], step[:, :, 1])
    last = before[1:] - 1
    total = np.logaddexp(forward[last, 0], forward[last, 1])
    whole = np.repeat(total, np.diff(before))
    single = np.exp(forward[:, 1] + back[:, 1] - whole)
    inner = np.ones(len(good), bool)
    inner[before[:-1]] = False
    at = np.flatnonzero(inner)
    pair = np.exp(forward[at - 1][:, :, None] + change + (back[at] + np.stack(
        [np.zeros(len(at)), good[at]], 1))[:, None, :] - whole[at][:, None, None])
    return single, pair, at, total


@dataclass
class LineModel:
    """Weights of the line features, scores of neighbouring states, and the final curve."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def share(self, features, length, before) -> np.ndarray:
        """The share of good text in each document."""
        single = _chains(_around(features, before) @ self.weights, before, self.change)[0]
        return (np.add.reduceat(single * length, before[:-1])
                / np.add.reduceat(length.astype(float), before[:-1]))

    def score(self, features, length, before) -> np.ndarray:
        return _curve(self.slope * _logit(self.share(features, length, before)) + self.offset)


def _curve(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p):
    p = np.clip(p, 1e-3, 1 - 1e-3)
    return np.log(p / (1 - p))


def fit_lines(features, length, before, label, steps: int = 400, rate: float = 0.2,
              decay: float = 1e-4) -> LineModel:
    """Gradient ascent on the likelihood that all lines are good, or that not all are."""
    rows = _around(features, before)
    weights, change = np.zeros(rows.shape[1]), np.zeros((2, 2))
    moments = [np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)]
    docs = len(label)
    owner = np.repeat(np.arange(docs), np.diff(before))
    for step in range(1, steps + 1):
        good = rows @ weights
        single, pair, at, total = _chains(good, before, change)
        all_good = np.add.reduceat(good, before[:-1]) + change[1, 1] * (np.diff(before) - 1) - total
        chance = np.exp(np.minimum(all_good, -1e-6))
        pull = np.where(label == 1, 1.0, -chance / (1 - chance))
        own = pull[owner]
        slope = rows.T @ (own * (1 - single))
        turn = -np.einsum("i,ijk->jk", own[at], pair)
        turn[1, 1] += own[at].sum()
        gradient = np.append(slope, turn) / docs - decay * np.append(weights, change)
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = rate * moments[0] / (1 - 0.9 ** step) / (
            np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, change = weights + move[:-4], change + move[-4:].reshape(2, 2)
    model = LineModel(weights, change)
    x = np.stack([_logit(model.share(features, length, before)), np.ones(docs)], 1)
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = _curve(x @ line)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        line = line + np.linalg.solve(hessian, x.T @ (label - p) - 1e-2 * (line - [1.0, 0.0]))
    model.slope, model.offset = max(line[0], 0.05), line[1]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", sample: int = 4000
                  ) -> LineModel:
    """Fit on at most ``sample`` labelled documents, drawn by a hash of their id.

    Labels are 1 for good and 0 for bad; others and null are left out. Without a label of each
    kind, all documents score alike."""
    drawn = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
             .filter("label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit(""))
                         .alias("text")).join(F.broadcast(drawn), "id"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            features, length, before = line_features(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([features[a:b].astype(np.float32).tobytes()
                           for a, b in zip(before, before[1:])]),
                 pa.array([length[a:b].tobytes() for a, b in zip(before, before[1:])])],
                ["id", "label", "features", "length"])

    rows = sorted(texts.mapInArrow(measure, "id long, label int, features binary, length binary")
                  .collect())
    label = np.array([r.label for r in rows])
    if len(set(label)) < 2:
        return LineModel(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    features = np.concatenate([np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES)
                               for r in rows]).astype(float)
    length = [np.frombuffer(r.length, np.int64) for r in rows]
    before = np.append(0, np.cumsum([len(x) for x in length]))
    return fit_lines(features, np.concatenate(length), before, label)


def score_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, good_share (the share of good text) and score (0 to 1,
    higher for better documents).

    A null text counts as empty, and an empty text as one empty line. Repeated rows are scored
    each; an empty table gives an empty result; other columns are not read."""
    texts = in_small_batches(docs).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            lines = line_features(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sent.value.share(*lines)),
                 pa.array(sent.value.score(*lines))], [id_col, "good_share", "score"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(score, f"`{id_col}` {kind}, good_share double, score double")
