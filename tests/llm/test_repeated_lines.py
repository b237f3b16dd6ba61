"""Dropping repeated lines equals counting them by hand, also when a line fills several ranges."""

import random
import re
from collections import defaultdict

import pytest

from tidemark.llm.repeated_lines import drop_repeated_lines

BLANK = "\x20\x09\x0b\x0c\r"
LINES = ["Common", "common ", "\tCOMMON\x0b", "", "  ", "ümlaut Ü", "ümlaut ü", "twice", "rare\rinside"]


def key_of(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


@pytest.fixture()
def small_ranges(spark):
    """Many small ranges and tiny batches, so that runs of a line cross both."""
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("min_docs, keep_first", [(10, False), (10, True), (1, True), (3, False)])
def test_lines_are_dropped_as_counted(spark, small_ranges, min_docs, keep_first):
    rnd = random.Random(min_docs)
    docs = []
    for n in range(120):
        lines = [rnd.choice(LINES[: 5 if n % 3 else 9]) for _ in range(rnd.randrange(1, 8))] + [f"own {rnd.randrange(60)}"]
        docs.append((n, "\n".join(lines), "x", 1.5))
    docs += [(500, None, None, None), (501, "", "x", None), (502, "common\n" * 50, "x", None)]
    users, first = defaultdict(set), {}
    for n, text, *_ in docs:
        for pos, line in enumerate((text or "").split("\n")):
            users[key_of(line)].add(n)
            first.setdefault(key_of(line), (n, pos))
    table = spark.createDataFrame(docs, "doc_id long, text string, _doc string, n_lines double")
    got = {r["doc_id"]: r for r in drop_repeated_lines(table, min_docs=min_docs, keep_first=keep_first).collect()}
    assert len(got) == len(docs)
    for n, text, *_ in docs:
        lines = (text or "").split("\n")
        stays = [
            line for pos, line in enumerate(lines)
            if not key_of(line) or len(users[key_of(line)]) < min_docs or (keep_first and first[key_of(line)] == (n, pos))
        ]
        assert (got[n]["text"], got[n]["n_lines"], got[n]["n_dropped"]) == ("\n".join(stays), len(lines), len(lines) - len(stays))


def test_ids_that_are_missing_or_repeated(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nc"), (1, "a\nd"), (1, "d\ne"), (1, "d\ne")], "doc_id long, text string")
    got = sorted(r["text"] for r in drop_repeated_lines(docs, min_docs=2).collect())
    assert got == ["b", "c", "d", "d\ne", "d\ne"]
    assert drop_repeated_lines(docs.limit(0)).count() == 0
