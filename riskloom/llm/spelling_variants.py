"""Group spelling variants: words one letter apart, each under its most usual form.

A gram of a word starts at every letter and grows while it is frequent, up to one letter less than
the shortest word has; the dictionary of frequent grams is cut by count, so its size is bounded. A
changed letter only touches the grams that cover it. So a word whose every letter is covered by at
most b grams shares one of its b + 1 rarest grams with each of its variants, and only these are
indexed. Two words in one list then agree in all that stands before the shared gram, or in all that
follows it; what is left of them is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import in_small_batches, portions
from riskloom.session import cut_lineage

RUN = re.compile("[a-zÀ-ÿ]+")
END = "$"
#: Distinct words that a task counts before it sends them on.
COUNTED = 200_000
#: Frequent grams of one length that the dictionary holds at most, over the mean word length.
DICTIONARY = 20_000
#: Words of one list that meet in one task; longer lists are divided by their halves.
LIST_WORDS = 50_000
#: Rows of the index in one task, about.
PACK_ROWS = 100_000


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def rows():
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in portions(batches, 0):
        for text in batch.column(0).to_pylist():
            counts.update(RUN.findall(text.encode().lower().decode()))
        if len(counts) > COUNTED:
            yield rows()
            counts.clear()
    yield rows()


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 5, least: int = 3) -> DataFrame:
    """The distinct words of whole texts and how often each occurs (word, n).

    Words are runs of Latin letters, accented ones included; only A-Z become small letters. Words
    of fewer than ``letters`` letters or ``least`` occurrences are left out. Null and empty texts
    hold none; repeated rows count each; an empty table gives an empty result."""
    texts = in_small_batches(docs).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (texts.mapInArrow(_count_runs, "word string, n long").filter(F.length("word") >= letters)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of two letters up to ``longest``, with the number of words that hold each, for those in
    more than 1 / DICTIONARY of all words."""
    grams = words.select(F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.lit(longest)), lambda size: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("word") - size + 1, F.lit(1))),
            lambda at: F.substring("word", at, size))))).alias("gram"))
    bound = words.count() // DICTIONARY
    kept = grams.groupBy("gram").count().filter((F.col("count") > bound) & (F.length("gram") > 1))
    return {r["gram"]: r["count"] for r in kept.collect()}


def _grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """Start and end of the gram that starts at each letter; the last ones reach the word's end."""
    spans = []
    for start in range(len(word) - 1):
        end = start + 2
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        spans.append((start, end))
    return spans


def index_keys(word: str, frequent: dict[str, int], longest: int) -> set[str]:
    """The lists that a word stands in: all up to the end of a gram, or all from its start on, for
    so many of its rarest grams that one change can't touch them all."""
    word += END
    spans = _grams(word, frequent, longest)
    touched = max(sum(start <= at < end for start, end in spans) for at in range(len(word)))

    def order(span):
        gram = word[span[0]:span[1]]
        # Known from the gram alone, so both words of a pair rank it alike.
        return min(frequent.get(gram[i:i + 3], 0) for i in range(max(1, len(gram) - 2))), gram

    keys = set()
    for start, end in sorted(spans, key=order)[:touched + 1]:
        if end < len(word):
            keys.add("<" + word[:end])
        if start:
            keys.add(">" + word[start:-1])
    return keys


def _index(batches: Iterator[pa.RecordBatch], frequent: dict[str, int], longest: int
           ) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [index_keys(w, frequent, longest) for w in batch.column(0).to_pylist()]
        owner = pa.array([i for i, own in enumerate(keys) for _ in own], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for own in keys for k in own], pa.string()), batch.column(0).take(owner),
             batch.column(1).take(owner)], ["key", "word", "n"])


def _one_apart(parts: dict[str, int]) -> Iterator[tuple[int, int]]:
    """Pairs of the numbered parts that differ by one letter more, less or other."""
    gaps = defaultdict(list)
    for part, number in parts.items():
        for at in range(len(part)):
            rest = part[:at] + part[at + 1:]
            if rest in parts and (not at or part[at - 1] != part[at]):  # of equal letters, the first
                yield number, parts[rest]
            gaps[at, rest].append(number)
    for alike in gaps.values():
        for i, number in enumerate(alike):
            for other in alike[:i]:
                yield number, other


def _near(table: pa.Table) -> pa.Table:
    """Both directions of every pair of variants within the lists."""
    lists = defaultdict(dict)
    words, counts = table["word"].to_pylist(), table["n"].to_pylist()
    for i, (key, word) in enumerate(zip(table["list"].to_pylist(), words)):
        lists[key][word] = i
    left, right = [], []
    for parts in lists.values():
        if len(parts) > 1:
            for a, b in _one_apart(parts):
                left += a, b
                right += b, a
    return pa.table({"word": pa.array([words[i] for i in left], pa.string()),
                     "near": pa.array([words[i] for i in right], pa.string()),
                     "near_n": pa.array([counts[i] for i in right], pa.int64())})


def _divided(index: DataFrame) -> DataFrame:
    """The index with its very long lists divided. Of two words one letter apart, the longer one of
    m letters, the first or the last (m - 1) / 2 letters agree."""
    crowded = index.groupBy("key").count().filter(F.col("count") > LIST_WORDS).select(
        "key", F.lit(True).alias("crowded"))
    size = F.length("word")

    def halves(longer):
        half = F.floor((longer - 1) / 2).cast("int")
        return [F.concat(F.lit(" <"), half.cast("string"), F.left("word", half)),
                F.concat(F.lit(" >"), half.cast("string"), F.right("word", half))]

    parts = F.when(F.col("crowded"), F.array_distinct(F.array(*halves(size), *halves(size + 1))))
    return index.join(crowded, "key", "left").select(
        F.explode(F.coalesce(parts, F.array(F.lit("")))).alias("part"), "key", "word", "n").select(
        F.concat("key", "part").alias("list"), "word", "n")


def near_words(words: DataFrame, letters: int = 5) -> DataFrame:
    """For each word with variants: word and ``near``, an array of (near_n, near) for every word that
    differs by one inserted, deleted or replaced letter. ``words`` holds each word once, with its
    count, and none of fewer than ``letters`` letters (three at least)."""
    longest = letters - 1
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, max(2, longest - 1)))
    index = cut_lineage(words.select("word", "n").mapInArrow(
        lambda batches: _index(batches, frequent.value, longest), "key string, word string, n long"))
    packs = index.count() // PACK_ROWS + 1
    pairs = (_divided(index).groupBy(F.pmod(F.xxhash64("list"), F.lit(packs)))
             .applyInArrow(_near, "word string, near string, near_n long"))
    return pairs.groupBy("word").agg(F.collect_set(F.struct("near_n", "near")).alias("near"))


def group_variants(words: DataFrame, letters: int = 5, times: int = 2) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one letter apart. ``form`` is the most frequent of them (of equal
    ones, the first in code-point order), if it occurs at least ``times`` times as often as the
    word, and ``form_n`` its count; else both are null. ``root`` follows the forms to the last one,
    and is the word itself without a form. Null and empty words, and those of fewer than ``letters``
    letters, are left out; the counts of repeated words add up. An empty table gives an empty
    result; other columns are not read."""
    words = cut_lineage(words.filter(F.length("word") >= letters).groupBy("word").agg(
        F.sum("n").alias("n")))
    near = near_words(words, letters)
    best = F.array_min(F.transform("near", lambda x: F.struct((-x["near_n"]).alias("n"),
                                                              x["near"].alias("form"))))
    usual = (-F.col("best.n")) >= times * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").withColumn("best", best).select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")))

    # Counts grow by ``times`` with each step, so few doublings reach the end of every chain.
    most = found.agg(F.max("n")).first()[0] or 0
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = 1
    while max(times, 2) ** steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")))
        steps *= 2
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
