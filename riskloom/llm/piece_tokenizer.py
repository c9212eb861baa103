"""Encode and decode text with a merge-type SentencePiece vocabulary.

The encoder starts from single characters and keeps an agenda of adjacent pairs whose
concatenation is a piece, ordered by the piece's score and then position. It merges the best
pair, offers the pairs that the new symbol forms with its neighbours, and goes on until the
agenda is empty. Characters without a piece become their UTF-8 bytes.

No piece of such a vocabulary has a word mark after another character, so merges never cross from
a word into the next one: a text is the sum of its words, and each worker encodes a word once and
remembers it. Every batch of new words is checked against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.hashing import in_small_batches

MARK = "▁"
#: Texts handed to the library and to the JVM at once, and words that a worker remembers.
TEXTS, REMEMBERED = 256, 700_000
#: Words of more characters keep their agenda in a heap; NONE stands for a pair without a piece.
LONG, NONE = 60, float("inf")


def default_model() -> str:
    """The merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Encodes by the agenda of adjacent pairs; ``library`` is the same model in sentencepiece."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                        or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.order = {self.library.id_to_piece(i): -self.library.get_score(i) for i in plain}
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in ids
                      if self.library.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary must fall back to bytes")
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece joins two words, so words can't be encoded one by one")
        # Signs that no piece has after a letter part words as well: "house," is "house" and ",".
        after = {b for piece in self.ids for a, b in pairwise(piece) if a.isalpha()}
        signs = re.escape("".join(c for c in ".,;:!?|*#$%&\"()" if c not in after))
        self.split = re.compile(f"{MARK}*[^\\W\\d_]+(?=[{signs}])|{MARK}*[^{MARK}\n]+|{MARK}+|\n"
                                if signs else f"{MARK}*[^{MARK}\n]+|{MARK}+|\n").findall
        self.known: dict[str, list[int]] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word: its best adjacent pair is merged until no pair is a piece."""
        symbols = self._merge_long(word) if len(word) > LONG else list(word)
        order = self.order.get
        agenda = [order(a + b, NONE) for a, b in pairwise(symbols)]
        while agenda and (best := min(agenda)) < NONE:
            i = agenda.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del agenda[i]
            if i:
                agenda[i - 1] = order(symbols[i - 1] + symbols[i], NONE)
            if i < len(agenda):
                agenda[i] = order(symbols[i] + symbols[i + 1], NONE)
        try:
            return [self.ids[s] for s in symbols]
        except KeyError:
            return [i for s in symbols for i in
                    ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()])]

    def _merge_long(self, word: str) -> list[str]:
        """The merged symbols, with the agenda as a heap: for strings without blanks, which can
        be as long as a text."""
        symbols, order = list(word), self.order.get
        left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda = [(order(a + b, NONE), i, i + 1, len(a + b))
                  for i, (a, b) in enumerate(pairwise(symbols)) if a + b in self.order]
        heapify(agenda)
        while agenda:
            _, i, j, length = heappop(agenda)
            if not symbols[i] or right[i] != j or len(symbols[i]) + len(symbols[j]) != length:
                continue  # one side has been merged since
            symbols[i], symbols[j], right[i] = symbols[i] + symbols[j], "", right[j]
            if right[j] < len(symbols):
                left[right[j]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < len(symbols) and (joined := symbols[a] + symbols[b]) in self.order:
                    heappush(agenda, (self.order[joined], a, b, len(joined)))
        return [s for s in symbols if s]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, as the library gives them without begin and end ids."""
        words = [self.split(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        known = self.known
        if new := [w for w in set(chain.from_iterable(words)) if w not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(chain.from_iterable(words)))
            known.update(zip(new, map(self.merge, new)))
            self.check(new)
        return [list(chain.from_iterable(map(known.__getitem__, w))) for w in words]

    def check(self, words: list[str]) -> None:
        """Compare with the library. It puts a word mark before a text, so a word without one is
        checked behind a line break, which no piece holds."""
        head = self.library.encode("\n")
        texts = [w[1:] if w[0] == MARK else "\n" + w for w in words]
        for word, ids in zip(words, self.library.encode(texts, num_threads=1)):
            own = self.known[word] if word[0] == MARK else head + self.known[word]
            if own != ids and word != MARK:
                raise ValueError(f"the library encodes {word!r} as {ids}, the agenda as {own}")


@lru_cache(maxsize=2)
def encoder(model: str) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model: str | None = None, remember: bool = True) -> DataFrame:
    """One row per row of ``docs``: id, the text's token ids, and the text decoded from them.

    A null or empty text has no ids and decodes to an empty text. Repeated rows stay repeated and
    an empty table gives an empty result. Texts of any length are encoded whole; other columns
    are not read. ``model`` is a path that every executor can open. Workers remember the words they
    have encoded for their next tasks, unless ``remember`` is false; that frees the memory for other
    steps of the same session.
    """
    path = model or default_model()
    rows = in_small_batches(docs).select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids = own.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(own.library.decode(ids, num_threads=1), pa.string())],
                    [id_col, "ids", "decoded"])
        if not remember:
            own.known.clear()

    return rows.mapInArrow(encode, schema)
