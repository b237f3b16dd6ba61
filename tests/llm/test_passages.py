"""Benchmark passages found by the automaton, against a search for every window."""

import random

from tidemark.llm.decontamination import find_passages, hit_words, remove_passages
from tidemark.llm.shingles import plain_words


def brute_force(text, items, window):
    words, hit, found = plain_words((text or "").encode()), set(), set()
    for item, passage in items:
        own = plain_words((passage or "").encode())
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                found.add(str(item))
                hit |= set(range(i, i + size))
    return len(words), len(hit), sorted(found)


def test_random_texts_over_few_words(spark):
    rnd = random.Random(9)
    text = lambda n: " ".join(rnd.choice("ab") for _ in range(n))
    items = [(i, text(rnd.choice([1, 3, 5, 8, 14]) + 3)) for i in range(12)] + [(50, None), (51, "?!"), (3, "a b a b a b")]
    docs = [(i, text(rnd.randrange(40))) for i in range(80)] + [(90, None), (91, ""), (92, "A-b,A.B a;b")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, hits int")
    for window in (4, 6):
        got = find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), window)
        got = {r["doc_id"]: (r["n_words"], r["n"], r["item_ids"]) for r in got.withColumn("n", hit_words()).collect()}
        assert got == {i: brute_force(t, items, window) for i, t in docs}


def test_passages_are_cut_out_and_clean_texts_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Before it, {passage.upper()}! After it and more of the text that stays here as it is, é.", 0),
            (2, passage, 0), (3, "clean  text\n", 13), (4, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_chars long")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in remove_passages(frame, items).collect()}
    kept = "Before it, ! After it and more of the text that stays here as it is, é."
    assert got == {1: (kept, len(kept)), 3: ("clean  text\n", 13), 4: (None, None)}
    assert remove_passages(frame, items.limit(0)).count() == 4 and remove_passages(frame.limit(0), items).count() == 0
