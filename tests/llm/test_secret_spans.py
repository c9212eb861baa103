"""Secret scans on texts and credentials made up for the tests; none of them is real."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.secret_spans import (AROUND, SHAPE, WORDS, SecretModel, base_spans, describe, find_secrets,
                                       invented_secret, planted, train_secrets)

DOCS = "doc_id long, text string, spans int, start int"


def plain_spans(text):
    found = []
    for kind, pattern, least in (
            (0, r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
            (1, "(AKIA[A-Z0-9]+)", 20), (2, "([0-9a-f]+)", 24)):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[1]) >= least]
    return sorted(found)


def test_patterns_equal_plain_search():
    rng = random.Random(3)
    parts = ["token", "Api_Key", "APIKEY", "secret", "pasſword", "PASSWD", "=", ":", " ", "'", '"', "abc", "é",
             "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "f", "X9", "-", "=="]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert base_spans(text) == plain_spans(text)


def test_tags_are_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    texts = ["a bc d", "", "x", "token=A1b2 c3D4 e", "é 77 Zz9"]
    tokens = describe(pa.array(texts))
    for _ in range(60):
        model = SecretModel(rng.normal(size=(SHAPE + 1, 2)), rng.normal(size=(AROUND, WORDS, 2)),
                            rng.normal(size=(3, 3)) * 2)
        score, tags = model.scores(tokens), model.tags(tokens)
        for text in range(len(texts)):
            at = np.flatnonzero(tokens["text"] == text)
            paths = itertools.product(range(3), repeat=len(at))
            best = max(paths, key=lambda p: sum(score[i, x] for i, x in zip(at, p))
                       + sum(model.change[a, b] for a, b in zip(p, p[1:])))
            assert tuple(tags[at]) == best


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10))) for _ in range(500)]
    return words, train_secrets(spark.createDataFrame(
        [(i, " ".join(rng.choices(words, k=60)), 1, 1) for i in range(600)], DOCS))


def test_planted_secrets_are_found(spark, model):
    words, fitted = model
    rng = random.Random(12)
    texts, places = planted(["é " + " ".join(rng.choices(words, k=40)) for _ in range(400)], seed=99)
    rows = find_secrets(spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(texts)], DOCS), fitted).collect()
    hit = [any(s.start < len(texts[r.doc_id].encode()[:b].decode()) and s.end > len(
        texts[r.doc_id].encode()[:a].decode()) for s in r.spans) for r in rows for a, b in [places[r.doc_id]] if b]
    quiet = [not r.spans for r in rows if not places[r.doc_id][1]]
    assert sum(hit) >= 0.95 * len(hit) and sum(quiet) >= 0.95 * len(quiet) and min(len(hit), len(quiet)) > 150


def test_odd_rows(spark, model):
    secret = invented_secret(random.Random(4)).split()[0]
    texts = [None, "", " ", "token = abcdef12", "ü " * 3000 + "the bearer " + secret + " is here", "token = abcdef12"]
    docs = spark.createDataFrame([(None if i == 1 else i, t, 1, 1) for i, t in enumerate(texts)], DOCS)
    for fitted in (model[1], None):
        rows = [r.spans for r in sorted(find_secrets(docs, fitted).collect(), key=lambda r: r.doc_id or 1)]
        assert [len(s) for s in rows] == [0, 0, 0, 1, 1 if fitted else 0, 1]
        assert tuple(rows[3][0]) == ("assign", 0, 16)
    found = find_secrets(docs, model[1]).filter("doc_id = 4").first().spans[0]
    assert secret in texts[4][found.start:found.end]
    assert train_secrets(docs.limit(0)) is None and find_secrets(docs.limit(0), None).collect() == []
