"""Applying the filters one after another, in every order, gives the audited counts."""

import itertools
import random
import re

from tidemark.llm.filter_audit import adjacent_swaps, audit_orders, failure_masks

TEXTS = [
    None, "", "few words", "One # sign", "CAPS ARE LOUD", "w " * 250, " ".join(map(str, range(220))),
    " ".join(map(str, range(230))) + " | end", "Word kept whole", "\t\x0b\n",
]


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for swap in adjacent_swaps(n):
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
            seen.add(tuple(order))
        assert seen == set(itertools.permutations(range(n))) and len(adjacent_swaps(n)) == len(seen) - 1


def fails(letter, doc, docs):
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": doc[0] is not None and any(d[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs),
    }[letter]


def test_audit_equals_filtering(spark):
    rnd = random.Random(5)
    docs = [(n, rnd.choice(TEXTS), rnd.choice(["a", "b", None, ""]), n) for n in range(150)]
    docs += [(3, "few words", "a", 0), (3, "few words", "a", 0), (None, "few words", "b", 0), (None, None, None, None)]
    labels = [(n, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for n in range(0, 150, 2)] + [(4, 1, 1), (None, 1, 1)]
    good = {n for n, q, _ in labels if q == 1 and n is not None}
    toxic = {n for n, _, t in labels if t == 1 and n is not None}
    masks = failure_masks(
        spark.createDataFrame(docs, "doc_id long, text string, source string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    rows = audit_orders(masks, 5).collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in rows}
    failed = {i: {f for f in "ABCDE" if fails(f, doc, docs)} for i, doc in enumerate(docs)}
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    assert len(rows) == len(got) == 3 * 120 * 5
    for part in ("a", "b", ""):
        own = [i for i, doc in enumerate(docs) if (doc[2] or "") == part]
        removed = {}
        for order in orders:
            left = own
            for step, letter in enumerate(order, 1):
                removed[order, letter] = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                removed[order, step] = len(left)
        for order in orders:
            for step, letter in enumerate(order, 1):
                gone = removed[order, letter]
                assert got[part, order, step] == (
                    removed[order, step], len(gone), sum(letter in failed[i] for i in own) - len(gone),
                    sum(failed[i] == {letter} for i in own), sum(docs[i][0] in good for i in gone),
                    sum(docs[i][0] in toxic for i in gone), sum(len(removed[o, letter]) for o in orders),
                )


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_masks(docs, labels), 5).count() == 0
