"""The manifest against plain hash trees, on rows made up for the tests."""

import hashlib
import random

import pytest

from pyspark.sql import functions as F

from riskloom.llm import merkle_manifest
from riskloom.llm.merkle_manifest import build_manifest, fold_proof, leaf_digest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf int, tree string"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes, fanout):
    """The root, and each leaf's siblings joined from the lowest level up."""
    beside, at = ["" for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % fanout
            beside[i] += "".join(nodes[first:place] + nodes[place + 1:first + fanout])
        nodes = [digest("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], beside


@pytest.mark.parametrize("block, swapped, fanout", [(1024, 16, 2), (2, 2, 2), (4, 4, 2), (3, 9, 3)])
def test_manifest_equals_plain_trees(spark, monkeypatch, block, swapped, fanout):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEAVES", block)
    monkeypatch.setattr(merkle_manifest, "SWAPPED", swapped)
    rng = random.Random(block)
    sizes = {"en": 45, None: 9, "": 1, "de": 2, "é": 17, "fr": 33}
    rows = [(rng.choice([rng.randrange(10**6), 2**60 + rng.randrange(99)]),
             rng.choice([None, "", "é", "text" * 20]), lang, rng.choice([None, "web"]),
             rng.choice([None, 5]), 1, "x") for lang, n in sizes.items() for _ in range(n)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, DOCS)
    got = (build_manifest(docs, fanout=fanout)
           .withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).collect())
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append((row.doc_id, plain_leaf(row)))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in sorted(groups[lang])], fanout) for lang in langs}
    root, upper = plain_tree([trees[lang][0] for lang in langs], fanout)
    want = [(i, leaf, trees[lang][0], root, beside + above) for lang, above in zip(langs, upper)
            for (i, leaf), beside in zip(sorted(groups[lang]), trees[lang][1])]
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof))
                  for r in got) == sorted(want)
    assert all(r.folded == root for r in got)


def test_a_changed_row_does_not_fit(spark):
    docs = spark.createDataFrame([(i, "text", "en", "web", 4, 1, "x") for i in range(5)]
                                 + [(None, None, None, None, None, None, None)], DOCS)
    changed = leaf_digest(*(F.lit("Text") if c == "text" else F.col(c) for c in COLUMNS))
    rows = build_manifest(docs.withColumn("changed", changed), carry=["changed"]).select(
        (fold_proof(F.col("changed"), F.col("proof")) == F.col("root")).alias("fits")).collect()
    assert len(rows) == 6 and not any(r.fits for r in rows)


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], DOCS)).collect() == []
