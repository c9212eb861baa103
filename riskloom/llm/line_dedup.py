"""Remove lines and sentences that already stand earlier in the corpus.

Lines, and the sentences inside them, are normalised and hashed. For each digest only the earliest
place, by document id and then position, stays; a document keeps what came first and loses the
rest. So a passage copied into a longer paragraph goes sentence by sentence. What is removed is
reported as offsets into the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The end of a sentence with the blanks after it; full-width marks need no blank.
SENTENCE_END = re.compile(r"""[.!?]+["'\u201d\u2019)\]]*\s+|[\u3002\uff01\uff1f]+\s*""")


def countable_units(text: str, min_words: int) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-cased words of each line with at least ``min_words`` words, followed
    by those of its sentences, if it has several, with as many words."""
    start = 0
    for line in text.split("\n"):
        words = line.lower().split()
        if len(words) >= min_words:
            yield start, start + len(line), words
            cuts = sorted({0, len(line), *(end.end() for end in SENTENCE_END.finditer(line))})
            for a, b in pairwise(cuts) if len(cuts) > 2 else ():
                words = line[a:b].lower().split()
                if len(words) >= min_words:
                    yield start + a, start + b, words
        start += len(line) + 1


def _digests(text: str | None, min_words: int) -> list[tuple[int, bytes]]:
    seen = {}
    for at, (_, _, words) in enumerate(countable_units(text or "", min_words)):
        seen.setdefault(blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16)
                        .digest(), at)
    return [(at, digest) for digest, at in seen.items()]


def _rebuild(text: str | None, first: list[int] | None, min_words: int):
    """The text without what came earlier elsewhere, and the (start, length) removed."""
    text, first = text or "", set(first if first is not None else ())
    copies = [(a, b) for at, (a, b, _) in enumerate(countable_units(text, min_words))
              if at not in first]
    kept, removed, start, done = [], [], 0, 0
    lines = text.split("\n")
    for at, line in enumerate(lines):
        end, own, rest, stop = start + len(line), [], [], start
        while done < len(copies) and copies[done][1] <= end:
            own.append(copies[done])
            done += 1
        for a, b in own:
            rest.append(text[stop:a])
            stop = b
            if (a, b) == (start, end):
                break
        rest = "".join(rest) + text[stop:end]
        if own and not rest.strip():
            removed.append((start, len(line) + (at + 1 < len(lines))))
        else:
            kept.append(rest)
            removed += [(a, b - a) for a, b in own]
        start = end + 1
    return "\n".join(kept), len(lines), removed


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 5) -> DataFrame:
    """One row per row of ``docs``: id, the text that stays, its line count before, and the
    removed spans.

    ``removed`` lists start and length in characters of the original text, in order: whole lines
    with their line break, and sentences with the blanks after them. Lines and sentences of fewer
    than ``min_words`` words are too common in honest text to count as copies and always stay. A
    passage copied from the middle of a sentence keeps the broken sentences at its ends. A null
    text gives an empty one, an empty table an empty result. Rows that share an id count as one
    document: each keeps a line at the position where the earliest copy stood. Other columns are
    not read.

    Digests are combined before the shuffle, so a line that stands in a third of all documents
    costs one row a task; what returns to the documents is one short list each.
    """
    digests = F.udf(lambda text: _digests(text, min_words),
                    "array<struct<at:int,digest:binary>>", useArrow=True)
    rebuild = F.udf(lambda text, first: _rebuild(text, first, min_words),
                    "struct<text:string,n_lines:int,removed:array<struct<start:int,length:int>>>",
                    useArrow=True)
    first = (docs.select(F.col(id_col).alias("id"), F.inline(digests(F.col(text_col))))
             .groupBy("digest").agg(F.min(F.struct("id", "at")).alias("first"))
             .groupBy(F.col("first.id").alias("_id"))
             .agg(F.collect_set("first.at").alias("_first")))
    return (docs.select(F.col(id_col), F.col(text_col).alias("_text"))
            .join(first, F.col(id_col).eqNullSafe(F.col("_id")), "left")
            .select(id_col, rebuild("_text", "_first").alias("_new"))
            .select(id_col, "_new.*"))
