"""The corpus operators against plain versions on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from riskloom.llm import repeated_spans, shingle_join
from riskloom.llm.components import components
from riskloom.llm.decontaminate import find_benchmark_items
from riskloom.llm.embedding_dedup import link_vectors
from riskloom.llm.line_dedup import drop_repeated_lines
from riskloom.llm.line_quality import score_quality, train_quality
from riskloom.llm.piece_tokenizer import default_model, encode_texts
from riskloom.llm.repeated_spans import drop_repeated_spans
from riskloom.llm.sharding import assign_shards, lookup_table
from riskloom.llm.toxicity import Lexicon, context_score, score_toxicity, train_toxicity
from riskloom.llm.url_rules import judge_urls, rule_table

DOCS = "doc_id long, text string, id string, digest int"


def frame(spark, texts):
    """Documents with ids from -3 on, and columns whose names the operators use inside."""
    return spark.createDataFrame([(i - 3, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def root_of(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}
    for a, b in links:
        a, b = root_of(parent, a), root_of(parent, b)
        parent[max(a, b)] = min(a, b)
    return {i: root_of(parent, i) for i in ids}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(400, 460)] + [(7, None)]
    got = {r.node: r.component for r in
           components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert got == smallest_reachable({x for link in real for x in link}, real)


def test_vectors_link_by_cosine_within_a_label(spark):
    rng = np.random.default_rng(2)
    rows = []
    for centre in rng.standard_normal((30, 16)):
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), (centre + 0.05 * rng.standard_normal(16)).tolist(), len(rows) % 2))
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, float("nan")], 1),
             (903, rows[0][1], None), (904, [], 0), (905, rows[0][1], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = [r for r in rows if r[0] < 900 or r[0] == 905]
    unit = np.array([r[1] for r in good], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [(good[i][0], good[j][0]) for i, j in zip(*np.nonzero(near))
             if i != j and good[i][2] == good[j][2]]
    low = smallest_reachable([r[0] for r in rows], links)
    assert got == {i: (sum(a == i for a, _ in links), low[i]) for i in low}


def test_lone_links_are_found_in_a_large_label(spark):
    rng = np.random.default_rng(9)
    n, dim = 4000, 32
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = unit(0.7 ** 0.5 * dim ** -0.5 + 0.3 ** 0.5 * unit(rng.standard_normal((n, dim))))
    rows[n // 2:] = unit(rows[:n // 2] + 0.19 * unit(rng.standard_normal((n // 2, dim))))
    near = rows[::20] @ rows.T >= 0.98
    want = {20 * i: int(row.sum()) - 1 for i, row in enumerate(near)}
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())],
                                  "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in link_vectors(table, window=4).filter("vec_id % 20 = 0").collect()}
    assert sum(want.values()) > 150
    assert sum(got.values()) >= 0.99 * sum(want.values())


def test_shards_fill_evenly_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = lookup_table(names, 1009), lookup_table(names[:-1], 1009)
    assert {table.count(i) for i in range(10)} <= {100, 101}
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.2 * 1009
    rows = assign_shards(frame(spark, ["a"] * 50), "doc_id", names, 1009).collect()
    assert len(rows) == 50 and all(r.shard == names[table[r.slot]] for r in rows)


def test_repeated_lines_go_and_offsets_fit(spark):
    line = "This line is long enough to count"
    texts = [f"{line}\nshort one\nanother fine line of five words", None, "",
             f"short one\n  this LINE is long  enough to count\n{line}", "short one"]
    rows = {r.doc_id: r for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[-3].text == texts[0] and rows[-2].text == "" and rows[1].text == "short one"
    assert rows[0].text == "short one"
    assert "".join(texts[3][s.start:s.start + s.length] for s in rows[0].removed) == texts[3][10:]


def test_sentences_copied_into_longer_lines_go(spark):
    shared = "Here is one sentence to share. And here comes the next one! "
    texts = [shared + "Only the first text says this.", "Its own words stand before it. " + shared
             + "Yes. Its own words stand after it.", f"{shared}\n{shared}", "Own words.\n" + shared[31:]]
    rows = {r.doc_id: r for r in drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i - 3].text for i in range(4)] == [
        texts[0], "Its own words stand before it. Yes. Its own words stand after it.", "", "Own words."]
    assert [tuple(s) for s in rows[-2].removed] == [(31, 31), (62, 29)]


@pytest.mark.parametrize("bounds", [{}, {"BLOCK_DOCS": 7, "FREQUENT": 5, "SKETCHED": 8}])
def test_shingle_links_equal_all_pairs(spark, monkeypatch, bounds):
    for name, value in bounds.items():
        monkeypatch.setattr(shingle_join, name, value)
    rng = random.Random(4)
    some = [f"w{i}" for i in range(60)]
    bases = [[rng.choice(some) for _ in range(n)] for n in (1, 2, 5, 30, 30, 60, 150)]
    texts = [None, "", " \n\t"]
    for _ in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = rng.choice(some).upper()
        texts.append(" ".join(words))
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i - 3] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    low = smallest_reachable(sets, links)
    got = shingle_join.link_documents(frame(spark, texts), words=4, least=(85, 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(s), low[i]) for i, s in sets.items()}


def test_lexicon_takes_one_edit_of_whole_terms():
    terms = Lexicon(["dreadful", "vile"], ["grub"])
    for word in ("dreadful", "dreadfull", "dredful", "dr3adful", "vile", "grubbing"):
        assert terms.matches(word), word
    for word in ("dredfu", "vle", "viles", "gru", "dead", ""):
        assert not terms.matches(word), word
    assert context_score('they said "you dreadful man" to us', 15, 23) < context_score("dreadful", 0, 8)


def test_toxicity_learns_terms(spark):
    rng = random.Random(5)
    texts, labels = [None, "", "plain words"], []
    for i in range(300):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30)]
        if i % 4 == 0:
            words[5] = "dreadful"
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = frame(spark, texts + ["a dreadfull thing"])
    model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert score[0] > 0.5 and score[300] > 0.5
    assert max(score[i] for i in (-3, -2, -1, 1, 2, 3)) < 0.5


def test_quality_learns_lines(spark):
    rng = random.Random(6)
    words = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12))
    texts, labels = [None, ""], []
    for i in range(200):
        lines = [words() for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:
            lines = lines[:1] + [line.replace(" ", " | ## ") for line in lines + lines]
        texts.append("\n".join(lines))
        labels.append((i - 1, int(i % 3 > 0)))
    docs = frame(spark, texts)
    model = train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    rows = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(rows[i] >= 0.5) == bool(q) for i, q in labels]) > 0.97
    assert all(0 <= s <= 1 for s in rows.values()) and len(rows) == len(texts)


def test_benchmark_items_are_found_inside_texts(spark):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    items = [words(n) for n in (12, 20, 35, 35, 60)]
    texts = [" ".join(words(40) + item + words(9)).upper() for item in items]
    changed = list(items[4])
    changed[1] = "other"
    texts += [" ".join(changed), " ".join(items[2][:20] + words(20)), None, "", "one word"]
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)]
                                  + [(8, None), (9, "one word")], "item_id long, text string")
    got = {r.doc_id: [m.item_id for m in r.matches]
           for r in find_benchmark_items(frame(spark, texts), bench).collect()}
    assert got == {**{i - 3: [i] for i in range(5)}, 2: [4], 3: [], 4: [], 5: [], 6: []}


def test_urls_take_the_longest_rule(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"),
             ("a.example.net", "/en/x", "block")]
    urls = ["http://WWW.example.net/en/1?q", "x://b.net/", "x://b.net", "x://net/en", "y://anet/", None,
            "no host", "x://a.org/fr/#t", "x://a.example.net/en/xy", "x://ba.example.net/en/xy",
            "x://c.example.netx/en/", "x://zzz.net/#a"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")

    def plain(url):
        rest = url.partition("://")[2] if url and "://" in url else ""
        whole = re.split(r"[?#]", rest)[0]
        host, slash, path = whole.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = judge_urls(pages, rule_table(spark, rules), slots=4, copies=2).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        i: plain(u) for i, u in enumerate(urls)}


def test_token_ids_equal_the_library(spark):
    rng = random.Random(8)
    bits = ["a", "the", " ", "  ", "\n", "\u2581", "é", "字", "\t", "ing", "<s>", "\x00", "😀", ".", "22"]
    texts = [None, "", "x" * 5000] + ["".join(rng.choices(bits, k=rng.choice([3, 9, 90])))
                                      for _ in range(300)]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    for r in encode_texts(frame(spark, texts)).collect():
        want = library.encode(texts[r.doc_id + 3] or "")
        assert r.ids == want and r.decoded == library.decode(want)


def test_repeated_bytes_go(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcdé ") for _ in range(400)) for _ in range(5)]
    texts = [None, "", "a" * 49, "a" * 60, "a" * 50 + "b", "ab" * 300, "ab" * 200]
    for _ in range(80):
        text = ""
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, 350)
            text += rng.choice(bases)[at:at + rng.randint(20, 120)] + "".join(
                rng.choices("xyz", k=rng.randint(0, 30)))
        texts.append(text)
    data = {i - 3: (t or "").encode() for i, t in enumerate(texts)}
    first = {}
    for i, b in data.items():
        for at in range(len(b) - 49):
            first.setdefault(b[at:at + 50], i)
    for r in drop_repeated_spans(frame(spark, texts)).collect():
        b = data[r.doc_id]
        gone = set()
        for at in range(len(b) - 49):
            if first[b[at:at + 50]] < r.doc_id:
                gone.update(range(at, at + 50))
        kept = bytes(x for at, x in enumerate(b) if at not in gone)
        assert hashlib.sha256(bytes(r.kept)).digest() == hashlib.sha256(kept).digest()
        assert r.n_bytes == len(b) and sum(s.length for s in r.removed) == len(gone)


@pytest.mark.parametrize("copies", [12, 200])
def test_many_rows_of_one_id_count_as_one_document(spark, copies):
    rng = random.Random(10)
    first, second = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = [(1, first), *[(2, "own " + first + second)] * copies, (2, "own"), (2, "own " + first[:90]),
            (3, second + "end")]
    got = drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode(), sum(s.length for s in r.removed)) for r in got) == sorted(
        [(1, first, 0), *[(2, "own " + second, 300)] * copies, (2, "own", 0), (2, "own ", 90),
         (3, "end", 300)])


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, ["a"]).filter("doc_id > 5")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        drop_repeated_lines(docs), drop_repeated_spans(docs), encode_texts(docs),
        shingle_join.link_documents(docs), assign_shards(docs, "doc_id", ["a", "b"], 101),
        score_toxicity(docs, train_toxicity(docs, labels)),
        score_quality(docs, train_quality(docs, labels)),
        find_benchmark_items(docs, docs.withColumnRenamed("doc_id", "item_id")),
        link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_ids_with_empty_texts_link_as_one_document(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, ""), (1, text), (2, text + " x"), (2, None), (3, " "), (4, "other words here")]
    got = shingle_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.component_id for r in got.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_ranges_of_digits_fill_evenly():
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefghijklmnop ", k=400_000))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["id", "text"])
    sizes = np.zeros(100)
    for out in repeated_spans._pass(iter([batch]), 50, 20, 100):
        for part, docs in zip(out["part"].to_pylist(), out["docs"].to_pylist()):
            sizes[part] += len(docs)
    assert sizes.min() > 0.5 * sizes.mean() and sizes.max() < 2 * sizes.mean()
