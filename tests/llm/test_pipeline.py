"""The stages that prepare a corpus, on rows made up for the tests."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept int, runs string"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def frame(spark, texts):
    """Documents by id, with two more columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, None, "web", len(t or ""), 1, "x") for i, t in texts], DOCS)


def test_cut_keeps_columns_rows_and_whole_letters(spark):
    shared = prose(1)
    docs = frame(spark, [
        (1, shared + "é"), (2, "� head " + shared + "è tail"), (3, shared), (4, None), (5, "own"),
        (6, "twice"), (6, "twice")])
    out = pipeline.cut_repeated_spans(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = sorted(out.collect())
    # The first byte of both accented letters is the same, so only half of the second one is left.
    assert [(r.doc_id, r.text, r.n_chars) for r in rows] == [
        (1, shared + "é", len(shared) + 1), (2, " head  tail", 11), (5, "own", 3),
        (6, "twice", 5), (6, "twice", 5)]
    assert all((r.source, r.kept, r.runs) == ("web", 1, "x") for r in rows)


def test_near_copies_leave_the_first(spark):
    text = prose(2, 200)
    docs = frame(spark, [(7, text), (3, text + " more"), (9, prose(3)), (10, None), (11, "")])
    out = pipeline.keep_one_of_each_group(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [3, 9, 10, 11]


def test_all_stages_run(spark, small, odd):
    for folder in (small, odd):
        out = pipeline.run(spark, folder)
        assert out.columns == ["doc_id", "ids", "n_tokens"]
        assert out.count() == out.filter("n_tokens > 0").count() > 0
