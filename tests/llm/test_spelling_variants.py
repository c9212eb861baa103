"""Spelling variants against plain edit distance, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from riskloom.llm import spelling_variants
from riskloom.llm.spelling_variants import count_words, group_variants


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


@pytest.mark.parametrize("bounds", [{}, {"LIST_WORDS": 3, "PACK_ROWS": 50, "DICTIONARY": 40}])
def test_variants_equal_plain_edit_distance(spark, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(spelling_variants, name, value)
    rng = random.Random(5)
    words = set()
    for _ in range(60):
        word = "".join(rng.choice(["tion", "en", "a", "é", "b", "aa"]) for _ in range(rng.randrange(2, 6)))
        for _ in range(10):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randrange(2):]
            words.add(word)
    counts = {w: rng.choice([1, 1, 2, 3, 5, 8, 40, 300]) for w in sorted(words) if len(w) >= 5}
    rows = [(w, n, "x", 1) for w, n in counts.items()] + [(None, 9, "x", 1), ("", 9, "x", 1), ("abcd", 9, "x", 1)]
    got = group_variants(spark.createDataFrame(rows, "word string, n long, form string, key int")).collect()
    assert len(got) == len(counts) > 300
    assert {tuple(r) for r in got} == plain(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSE straße, straße!", None, "", "ÉTUDE Étude étude " * 3 + "x" * 9, "don't étudeétude"]
    texts += texts[:1]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w for t in texts for w in re.findall(
        "[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert {r.word: r.n for r in count_words(docs).collect()} == {
        w: n for w, n in want.items() if n >= 3 and len(w) >= 5}


def test_empty_tables(spark):
    assert count_words(spark.createDataFrame([], "text string")).collect() == []
    assert group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
