"""Find secrets in texts: known patterns, and a conditional random field for the rest.

Three patterns find what always counts as a secret. A linear-chain conditional random field then
tags every token as outside, begin or inside of a secret, from the token's shape, the words and signs
around it, and what kind of text the document holds; Viterbi decoding picks the best tags, and the
secrets that no pattern covers are added.

No corpus comes with labels for this, so the field learns from short pieces of the corpus, in half
of which an invented secret was planted.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import in_small_batches, mix, portions, stretches, utf8

# Matched on texts whose A-Z are small, but for the access keys, which are written in capitals.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")

_TOKEN = np.zeros(256, bool)
_TOKEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b"+/_.-"]] = True
_CLASS = np.full(256, 4)  # 0 small, 1 capital, 2 digit, 3 beyond ASCII, 4 signs
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BEFORE = np.zeros(256, np.int64)  # the sign before a token: other, blank, : or =, a quote
_BEFORE[[9, 10, 13, 32]], _BEFORE[[58, 61]], _BEFORE[[34, 39, 96]] = 1, 2, 3
SHAPE, WORDS, AROUND = 22, 1 << 10, 3
OUTSIDE, BEGIN, INSIDE = range(3)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in code points, by start and kind."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    small = text.encode().lower().decode()
    found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(small) if len(m[2]) >= 6]
    return sorted(found)


def describe(column: pa.Array) -> dict[str, np.ndarray]:
    """The tokens of texts: where they start and end in the bytes, whose text they stand in, their
    shape, and the words around them."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _TOKEN[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    size = end - start

    kind = _CLASS[data]
    shape = np.zeros((len(start), SHAPE), np.float32)
    if len(start):
        for k in range(5):
            shape[:, k] = np.add.reduceat(kind == k, start, dtype=np.int64)
        # Bytes between tokens belong to the one before them; no token holds them.
        rest = np.append(start[1:], len(data)) - end
        between = np.append(0, np.cumsum(~_TOKEN[data]))
        shape[:, 4] -= between[np.minimum(end + rest, len(data))] - between[end]
        turns = np.append(0, np.cumsum(np.append(False, kind[1:] != kind[:-1])))
        shape[:, 5] = turns[end] - turns[start + 1]
        shape[:, :6] /= size[:, None]
    bins = np.digitize(size, [4, 8, 12, 16, 24, 32, 64])
    shape[np.arange(len(start)), 6 + bins] = 1
    # Long tokens of mixed signs are the typical ones.
    shape[:, 14] = shape[:, 5] * np.minimum(size, 40) / 10
    shape[:, 15] = (shape[:, 2] > 0) * ((shape[:, 0] > 0) | (shape[:, 1] > 0)) * (size >= 12)
    shape[:, 16] = (shape[:, 0] > 0) * (shape[:, 1] > 0) * (shape[:, 2] > 0) * (size >= 12)
    before = np.where(start > offsets[text], _BEFORE[data[start - 1]] if len(data) else 0, 1)
    shape[:, 17], shape[:, 18] = before == 2, before == 3
    # The kind of document: its share of digits, of signs, and of blanks.
    sums = [np.append(0, np.cumsum(x)) for x in (kind == 2, ~_TOKEN[data] & (data > 32), data <= 32)]
    length = np.maximum(np.diff(offsets), 1)
    for i, s in enumerate(sums):
        shape[:, 19 + i] = ((s[offsets[1:]] - s[offsets[:-1]]) / length)[text]

    word = (mix(stretches(_LOWER[data], start, end)) % np.uint64(WORDS - 1)).astype(np.int64) + 1
    around = np.zeros((len(start), AROUND), np.int64)
    for i, step in enumerate((-2, -1, 1)):
        at = np.arange(len(start)) + step
        known = (at >= 0) & (at < len(start))
        known[known] = text[at[known]] == text[known]
        around[known, i] = word[at[known]]
    return {"start": start, "end": end, "text": text, "shape": shape, "around": around,
            "offsets": offsets, "data": data}


@dataclass
class SecretModel:
    """Weights of begin and inside against outside, and scores of neighbouring tags."""

    shape: np.ndarray   # SHAPE + 1 x 2, the last for any token
    around: np.ndarray  # AROUND x WORDS x 2
    change: np.ndarray  # 3 x 3, from one tag to the next

    def scores(self, tokens) -> np.ndarray:
        out = np.zeros((len(tokens["start"]), 3))
        out[:, 1:] = tokens["shape"] @ self.shape[:-1] + self.shape[-1]
        for i in range(AROUND):
            out[:, 1:] += self.around[i][tokens["around"][:, i]]
        return out

    def tags(self, tokens) -> np.ndarray:
        """The best tags of all texts.

        Where outside leads by more than any neighbours could make up for, it is the best tag
        whatever they are, so only the stretches between such tokens need decoding."""
        score, change = self.scores(tokens), self.change
        tags = np.zeros(len(score), np.int64)
        enter = np.maximum((change - change[:, :1]).max(axis=0), 0)
        leave = np.maximum((change - change[:1]).max(axis=1), 0)
        unsure = (score + enter + leave)[:, 1:].max(axis=1, initial=-np.inf) >= score[:, 0]
        at = np.flatnonzero(unsure)
        text = tokens["text"]
        if not len(at):
            return tags
        head = np.append(True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]]))
        start = at[head]
        size = np.diff(np.append(np.flatnonzero(head), len(at)))
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        # What stands before or after a stretch is outside; at a text's edge there is nothing.
        after_one = (start > 0) & (text[np.maximum(start - 1, 0)] == text[start])
        last = start + size - 1
        before_one = (last + 1 < len(text)) & (text[np.minimum(last + 1, len(text) - 1)] == text[last])
        best = np.zeros((len(score), 3))
        come = np.zeros((len(score), 3), np.int8)
        best[start] = score[start] + after_one[:, None] * change[0]
        for t in range(1, int(size[0])):
            now = start[:np.searchsorted(-size, -t, "left")] + t
            step = best[now - 1][:, :, None] + change
            come[now], best[now] = step.argmax(axis=1), step.max(axis=1) + score[now]
        tag = (best[last] + before_one[:, None] * change[:, 0]).argmax(axis=1)
        for t in range(int(size[0]) - 1, -1, -1):
            n = np.searchsorted(-size, -t, "left")
            now = start[:n] + t
            tags[now] = tag[:n]
            tag[:n] = np.where(size[:n] > t, come[now, tag[:n]], tag[:n]) if t else tag[:n]
        return tags


def invented_secret(rng: random.Random) -> str:
    """A random string in one of the usual alphabets; no real credential."""
    small, capital, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    letters = rng.choice([small + capital + digits, small + capital + digits + "+/", "0123456789abcdef",
                          capital + digits, small + digits, small + capital + digits + "-_"])
    pieces = ["".join(rng.choices(letters, k=rng.randrange(16, 49)))]
    if rng.random() < 0.2:  # some keys come in several words
        pieces += ["".join(rng.choices(letters, k=len(pieces[0]))) for _ in range(rng.randrange(1, 4))]
    return rng.choice(["", "", "", "sk_", "key-", "gh_"]) + " ".join(pieces)


def invented_plain(rng: random.Random) -> str:
    """A random string that looks technical but hides nothing."""
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 9)))
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    return rng.choice([
        lambda: number(rng.randrange(4, 20)), lambda: f"{number(3)}.{number(2)}.{number(3)}.{number(1)}",
        lambda: f"{word()}.{rng.choice([word(), number(2)])}@{word()}{rng.choice(['', number(1)])}.com", lambda: f"https://{word()}.org/{word()}/{number(4)}",
        lambda: "".join(word().title() for _ in range(rng.randrange(2, 5))),
        lambda: "-".join(word() for _ in range(rng.randrange(2, 6))), lambda: word().upper() + number(3),
        lambda: f"+{number(2)} {number(3)}-{number(4)}", lambda: f"{number(4)}-{number(2)}-{number(2)}"])()


LEADS = ("password: ", "passwd=", "secret = ", "token = \"", "api_key='", "bearer ", "authorization: ",
         "credentials: ", "private key ", "login with ", "pwd=", "access key ", "", "", "", "", "", "")
PLAIN_LEADS = ("see ", "id: ", "version = ", "number ", "name='", "", "", "")


def planted(texts: list[str], seed: int = 7) -> tuple[list[str], list[tuple[int, int]]]:
    """Texts with something planted in each, and the place of the secret, empty where it is none."""
    rng = random.Random(seed)
    out, spans = [], []
    for text in texts:
        blanks = [m.end() for m in re.finditer(r"\s", text)] or [0]
        at = rng.choice(blanks)
        is_secret = rng.random() < 0.5
        lead = rng.choice(LEADS if is_secret else PLAIN_LEADS)
        value = (invented_secret if is_secret else invented_plain)(rng)
        head = text[:at] + lead
        out.append(f"{head}{value} {text[at:]}")
        spans.append((len(head.encode()), len((head + value).encode())) if is_secret else (0, 0))
    return out, spans


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_tags(tokens: dict[str, np.ndarray], tags: np.ndarray, steps: int = 80, rate: float = 0.2,
             decay: float = 2e-4) -> SecretModel:
    """Gradient ascent on the likelihood of the given tags, all texts at once."""
    count = int(tokens["text"][-1]) + 1
    size = np.bincount(tokens["text"], minlength=count)
    first = np.cumsum(size) - size
    column = np.arange(len(tags)) - first[tokens["text"]]
    order = np.argsort(-size, kind="stable")
    place = np.empty(count, np.int64)
    place[order] = np.arange(count)
    row, longest = place[tokens["text"]], int(size.max())
    active = [int((size > t).sum()) for t in range(longest)]
    want = np.eye(3)[tags]
    follows = np.flatnonzero(column > 0)
    steps_wanted = np.zeros((3, 3))
    np.add.at(steps_wanted, (tags[follows - 1], tags[follows]), 1)
    weights = [np.zeros((SHAPE + 1, 2)), np.zeros((AROUND, WORDS, 2)), np.zeros((3, 3))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for turn in range(1, steps + 1):
        model = SecretModel(*weights)
        score = np.zeros((longest, count, 3))
        score[column, row] = model.scores(tokens)
        forward, back = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            n = active[t]
            forward[t, :n] += _log_sum(forward[t - 1, :n, :, None] + model.change, 1)
        for t in range(longest - 2, -1, -1):
            n = active[t + 1]
            back[t, :n] = _log_sum(model.change + (score[t + 1, :n] + back[t + 1, :n])[:, None, :], 2)
        total = _log_sum(forward[0] + back[0], 1)
        chance = np.exp(forward[column, row] + back[column, row] - total[row][:, None])
        pair = np.zeros((3, 3))
        for t in range(1, longest):
            n = active[t]
            pair += np.exp(forward[t - 1, :n, :, None] + model.change
                           + (score[t, :n] + back[t, :n])[:, None, :] - total[:n, None, None]).sum(axis=0)
        off = (want - chance)[:, 1:]
        around = np.stack([np.stack([np.bincount(tokens["around"][:, i], off[:, k], WORDS)
                                     for k in range(2)], 1) for i in range(AROUND)])
        slopes = [np.vstack([tokens["shape"].T @ off, off.sum(axis=0)]), around, steps_wanted - pair]
        for w, slope, (mean, spread) in zip(weights, slopes, moments):
            slope = slope / count - decay * w
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope ** 2 - spread)
            w += rate * mean / (1 - 0.9 ** turn) / (np.sqrt(spread / (1 - 0.99 ** turn)) + 1e-8)
    return SecretModel(*weights)


def train_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 2000,
                  letters: int = 200) -> SecretModel | None:
    """Fit on pieces of ``letters`` letters from ``sample`` documents at most, drawn by a hash of id
    and text. Pieces in which a pattern already finds a secret are left out. Without any text there
    is no model."""
    texts = docs.filter(F.length(F.trim(text_col)) > 0).select(
        F.xxhash64(id_col, text_col).alias("h"), F.col(text_col).alias("text"))
    # Few more than the sample leave their tasks, however many tasks there are.
    share = docs.count() // (4 * sample) + 1
    drawn = (texts.filter(F.pmod(F.shiftright("h", 32), F.lit(share)) == 0)
             .select("h", F.substring("text", (F.pmod("h", F.greatest(
                 F.length("text") - letters, F.lit(1))) + 1).cast("int"), F.lit(letters)).alias("text"))
             .orderBy("h", "text").limit(sample))
    pieces = [r.text for r in drawn.collect() if not base_spans(r.text)]
    if not pieces:
        return None
    texts, spans = planted(pieces)
    tokens = describe(pa.array(texts, pa.string()))
    start, end = np.array(spans)[tokens["text"]].T + tokens["offsets"][tokens["text"]]
    within = (tokens["start"] < end) & (tokens["end"] > start)
    again = np.append(False, within[:-1] & (tokens["text"][1:] == tokens["text"][:-1]))
    return fit_tags(tokens, np.where(within, np.where(again, INSIDE, BEGIN), OUTSIDE))


def _learned(tokens, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """(text, start, end) of each tagged secret, in bytes of its text."""
    on = tags > 0
    head = on & ((tags == BEGIN) | np.append(True, ~on[:-1] | (tokens["text"][1:] != tokens["text"][:-1])))
    at = np.flatnonzero(on)
    if not len(at):
        return []
    first = np.flatnonzero(head[at])
    last = np.append(first[1:], len(at)) - 1
    text = tokens["text"][at[first]]
    base = tokens["offsets"][text]
    return list(zip(text.tolist(), (tokens["start"][at[first]] - base).tolist(),
                    (tokens["end"][at[last]] - base).tolist()))


def find_secrets(docs: DataFrame, model: SecretModel | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and spans, an array of (kind, start, end) in code points, end
    exclusive, by start and then kind.

    The kinds are assign (a named secret and its value of six signs or more), access (AKIA keys), hex
    (24 hexadecimal digits or more) and learned (what the model adds where no other span lies). A
    null text counts as empty, and an empty one holds nothing. Repeated rows are judged each; an empty
    table gives an empty result; other columns are not read."""
    texts = in_small_batches(docs).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1, 1 << 20):
            texts = batch.column(1).to_pylist()
            spans = [base_spans(t) for t in texts]
            if sent.value:
                tokens = describe(batch.column(1))
                for text, start, end in _learned(tokens, sent.value.tags(tokens)):
                    own, data = texts[text], tokens["data"][tokens["offsets"][text]:]
                    if not own.isascii():  # from bytes to code points
                        start, end = (int(((data[:x] & 0xC0) != 0x80).sum()) for x in (start, end))
                    if all(end <= a or b <= start for a, kind, b in spans[text] if kind < 3):
                        spans[text].append((start, 3, end))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(
                    [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(own)] for own in spans],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                [id_col, "spans"])

    kind = texts.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(find, f"`{id_col}` {kind}, spans array<struct<kind:string,start:long,end:long>>")
