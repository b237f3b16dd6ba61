"""Text models: probabilities against a direct computation, classifiers on held-out texts made up here."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import context_tree, line_quality, shingles, toxicity


def direct_tree(texts, query):
    """Log10-probability of a text by recursion over the context tree of its training texts."""
    counts = {}
    bits = lambda byte: [(byte >> (7 - k)) & 1 for k in range(8)]

    def places(text):
        for i in range(context_tree.DEPTH, len(text)):
            own = bits(text[i])
            for k in range(8):
                yield tuple(own[:k]), text[i - context_tree.DEPTH : i], own[k]

    for text in texts:
        for path, context, bit in places(text):
            for d in range(context_tree.DEPTH + 1):
                counts.setdefault((path, context[context_tree.DEPTH - d :]), [0, 0])[bit] += 1
    longer = {}
    for path, context in counts:
        if context:
            longer.setdefault((path, context[1:]), []).append((path, context))
    own = lambda n: math.lgamma(n[0] + 0.5) + math.lgamma(n[1] + 0.5) - math.lgamma(sum(n) + 1) - math.log(math.pi)
    memo = {}

    def everything(key):
        if key not in memo:
            below = [everything(k) for k in longer.get(key, [])]
            memo[key] = np.logaddexp(own(counts[key]), sum(below)) - math.log(2) if below else own(counts[key])
        return memo[key]

    def one(path, context, d=0):
        key = (path, context[context_tree.DEPTH - d :])
        if key not in counts:
            return 0.5
        theta = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
        deeper = (path, context[context_tree.DEPTH - d - 1 :])
        if d == context_tree.DEPTH or deeper not in counts:
            return theta
        weight = 0.5 * math.exp(own(counts[key]) - everything(key))
        return weight * theta + (1 - weight) * one(path, context, d + 1)

    return sum(math.log10(p if bit else 1 - p) for path, c, bit in places(query) for p in [one(path, c)])


def test_scores_equal_the_direct_tree(spark):
    train = ["the cat sat on the mat", "The  dog sat\non the log", "a cat and a dog", "", None]
    other = ["the cat sat", "zebra é!", None, "the dog on the mat " * 30]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(10 + i, t, False) for i, t in enumerate(other)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block boolean")
    got = {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("block")).collect()}
    clean = lambda t: context_tree.normalised((t or "").encode())
    for i, text, _ in rows:
        assert abs(got[i]["score"] - direct_tree([clean(t) for t in train], clean(text))) < 1e-4 * (1 + len(text or ""))
        assert got[i]["n_tokens"] == len((text or "").split()) + 1
    words = [w for t in train for w in [*(t or "").lower().split(), None]]
    base = sum(math.log10((words.count(w) + 0.1) / (len(words) + 0.1 * (len(set(words)) + 1))) for w in ["zebra", "é!", None])
    assert abs(got[11]["base_score"] - base) < 1e-9 and got[11]["n_known"] == 1 and got[11]["train_tokens"] == len(words)
    assert context_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_small_blocks_give_the_same_scores(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(rnd.choice(["cat", "dog", "é", "sat", "on", "a mat"]) for _ in range(40)), i % 3 > 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    whole, parts = (
        {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("training"), size).collect()} for size in (1 << 25, 4000)
    )
    for i, row in whole.items():
        assert abs(row["score"] - parts[i]["score"]) < 1e-3
        assert row["base_score"] == parts[i]["base_score"] and row["n_known"] == parts[i]["n_known"]


def test_long_texts_in_pieces_equal_whole_ones():
    rnd = np.random.default_rng(3)
    text = b"  ".join(b"W%d" % n for n in rnd.integers(0, 90000, 400_000)) + b" " + b"x" * 1_500_000 + b"\n end "
    pieces = list(context_tree.normalised_pieces(text))
    assert len(pieces) > 3
    assert (context_tree.sequences(pieces)[0] == context_tree.sequences([context_tree.normalised(text)])[0]).all()
    words = shingles.word_hashes(text.lower())[0]
    assert (shingles.long_text_set(text, 5) == np.unique(shingles.rolled_hashes(words, 5))).all()
    few = b"a" * 2_000_000 + b" B c"
    assert shingles.long_text_set(few, 5) == next(shingles.shingle_sets([few])) == shingles.short_hash(shingles.word_hashes(few.lower())[0])


def test_the_sixth_byte_back_decides(spark):
    rows = [(i, ["a12345b", "c12345d"][i % 2], True) for i in range(400)] + [(1000, "a12345b", False), (1001, "a12345d", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    got = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs, F.col("training")).collect()}
    assert got[1000] - got[1001] > 1


def test_chain_marginals_equal_enumeration():
    rnd = np.random.default_rng(1)
    sizes, moves = np.array([1, 4, 2]), rnd.standard_normal((2, 2))
    odds = rnd.standard_normal(7)
    good, seen = line_quality.chain_marginals(odds, sizes, moves)
    expected, steps = [], np.zeros((2, 2))
    for part in np.split(odds, np.cumsum(sizes)[:-1]):
        paths = list(itertools.product((0, 1), repeat=len(part)))
        weight = np.exp([part @ p + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        weight /= weight.sum()
        expected += list(weight @ np.array(paths))
        for w, p in zip(weight, paths, strict=True):
            for a, b in itertools.pairwise(p):
                steps[a, b] += w
    assert np.allclose(good, expected) and np.allclose(seen, steps)


def made_corpus(spark, spoil):
    """Texts of random words; label 1 where `spoil` changed the text."""
    rnd = random.Random(8)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(400):
        lines = [[rnd.choice(words) for _ in range(rnd.randrange(3, 12))] for _ in range(rnd.randrange(1, 7))]
        if i % 4 == 0:
            lines = spoil(rnd, lines)
        docs.append((i, "\n".join(" ".join(x) for x in lines)))
        labels.append((i, int(i % 4 == 0)))
    docs += [(1000, None), (1001, ""), (1002, "word " * 50_000), (None, "x")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels + [(1000, 1), (None, 1), (5, None)], "doc_id long, label int")


def test_quality_of_held_out_texts(spark):
    docs, labels = made_corpus(spark, lambda rnd, lines: [[w.upper() + "!!" for w in x] for x in lines])
    marks = labels.select("doc_id", (1 - F.col("label")).alias("quality"))
    weights = line_quality.fit_quality(docs, marks.filter("doc_id % 3 != 0"))
    got = {r["doc_id"]: r["quality_score"] for r in line_quality.score_quality(docs, weights).collect()}
    assert all((got[i] < 0.5) == (i % 4 == 0) for i in range(0, 400, 3))
    assert len(got) == 404 and all(0 <= s <= 1 for s in got.values())
    assert line_quality.fit_quality(docs, marks.limit(0)) is None
    assert line_quality.score_quality(docs, None).filter("quality_score = 0.5").count() == 404
    assert line_quality.score_quality(docs.limit(0), weights).count() == 0


def test_toxicity_of_held_out_texts_and_exact_neighbours(spark):
    docs, labels = made_corpus(spark, lambda rnd, lines: [[*x, rnd.choice(["zzbad", "zzworse"])] for x in lines])
    marks = labels.withColumnRenamed("label", "toxic")
    index = toxicity.index_examples(docs, marks.filter("doc_id % 3 != 0"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert all((got[i]["toxicity"] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 3))
    assert len(got) == 404 and got[1000]["evidence"] == [] and got[0]["evidence"][0]["toxic"] == 1
    empty = toxicity.index_examples(docs, marks.limit(0))
    assert toxicity.score_toxicity(docs, empty).filter("toxicity between 0 and 1").count() == 404


def test_block_maxima_lose_no_neighbour():
    rnd = random.Random(2)
    bad = [f"bad{i}" for i in range(12)]
    text = lambda toxic: " ".join([f"w{rnd.randrange(300)}" for _ in range(rnd.randrange(5, 60))] + rnd.choices(bad, k=4 * toxic)).encode()
    examples = [(i, text(i % 2), i % 2) for i in range(900)]
    index = toxicity.ExampleIndex(examples)
    assert sorted(index.ids) == list(range(900))

    def vector(words):
        dense = np.zeros(len(index.terms))
        for w in set(words) & set(index.terms):
            dense[index.terms[w]] = (1 + math.log(words.count(w))) * index.idf[index.terms[w]]
        return dense / (np.linalg.norm(dense) or 1)

    dense = np.array([vector(toxicity.plain_words(examples[i][1])) for i in index.ids])
    for n in range(80):
        query = text(n % 2)
        exact = dense @ vector(toxicity.plain_words(query))
        places, cosines = index.nearest(query)
        assert np.allclose(cosines, np.sort(exact)[::-1][: toxicity.NEIGHBOURS]) and np.allclose(exact[places], cosines)


def test_texts_without_telling_words_have_neighbours():
    rnd = random.Random(3)
    # Each toxic example shares its own rare words with one query only, so no single word is telling.
    rare = [[f"r{i}x{j}" for j in range(8)] for i in range(40)]
    common = lambda: [f"w{rnd.randrange(200)}" for _ in range(12)]
    clean = [(1000 + i, " ".join(common()).encode(), 0) for i in range(300)]
    index = toxicity.ExampleIndex([(i, " ".join(own + common()).encode(), 1) for i, own in enumerate(rare)] + clean)
    for i, own in enumerate(rare):
        places, cosines = index.nearest(" ".join(own + common()).encode())
        assert index.ids[places[0]] == i and cosines[0] > 0.5
        assert index.score(places, cosines) > index.prior


def test_rarity_of_terms_is_counted_over_all_documents(spark):
    rows = [(1, "often seldom"), (2, "often other"), *((10 + i, "Often, often!") for i in range(50)), (90, None), (91, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    index = toxicity.index_examples(docs, labels)
    rarity = {w: index.idf[n] / toxicity.PLAIN_WEIGHT for w, n in index.terms.items()}
    expected = {b"often": math.log(1 + 53 / 52), b"seldom": math.log(1 + 53), b"other": math.log(1 + 53)}
    assert rarity.keys() == expected.keys() and all(abs(rarity[w] - expected[w]) < 1e-9 for w in expected)
