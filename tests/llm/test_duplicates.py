"""Near-duplicate texts and embeddings against brute force, on rows made up for the tests."""

import itertools
import random
import re

import numpy as np

import corpus_pipeline
from tidemark.llm.embedding_duplicates import embedding_duplicates
from tidemark.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids, linked):
    label = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = {i: low if x == high else x for i, x in label.items()}
    return label


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_match_brute_force_with_odd_rows(spark):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(500)}" for _ in range(60)]
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rnd.randrange(5)):
            words[rnd.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(f"y{rnd.randrange(9)}" for _ in range(30))) for i in range(20)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "two words"), (204, "TWO\nwords"), (205, "two"), (206, "é É")]
    rows += [(300, "long " * 3000 + "end"), (301, "Long " * 2500 + "end")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, cluster int")
    sets = {i: shingles(t) for i, t in rows}
    linked = [
        (a, b) for a, b in itertools.combinations(sets, 2)
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = components(sets, linked)
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == expected
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == expected[i]) for i, r in got.items())


def test_texts_with_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert sorted((r["component_id"], r["kept"]) for r in got if r["doc_id"]) == [(1, False), (1, True), (1, True)]
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_each_text_of_an_id_is_compared(spark):
    words = [f"w{i}" for i in range(80)]
    near = " ".join(["other", *words[1:]])
    rows = [(1, "a copied text of some words"), (5, "a copied text of some words"), (5, " ".join(words)), (7, near), (8, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {(1, 1), (5, 1), (7, 1), (8, 8)}


def test_one_row_of_each_group_is_kept(spark, scratch):
    words = [f"w{i}" for i in range(80)]
    text, near = " ".join(words), " ".join(["other", *words[1:]])
    rows = [(3, text, "a"), (3, text, "a"), (3, text, "b"), (4, near, "a"), (4, "a text of its own", "a"), (9, None, "a"), (None, text, "a"), (None, text, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert got.columns == docs.columns
    expected = [(3, text), (4, "a text of its own"), (9, None), (None, text), (None, text)]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_embeddings_match_brute_force_with_odd_rows(spark):
    rnd = np.random.default_rng(6)
    centre = rnd.standard_normal(16)
    near = [centre + 0.22 * rnd.standard_normal(16) for _ in range(40)]
    vectors = [*near, *near[:3], *rnd.standard_normal((30, 16))]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    close = unit @ unit.T >= 0.95
    expected = components(range(len(rows)), np.argwhere(np.triu(close, 1)).tolist())
    got = {r["vec_id"]: r for r in embedding_duplicates(table).collect()}
    assert {i: got[i]["n_links"] for i in expected} == {i: int(close[i].sum()) - 1 for i in expected}
    assert {i: got[i]["component_id"] for i in expected} == expected
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert embedding_duplicates(table.limit(0)).count() == 0
