"""Source mixes stay within one block of their targets; shards hold whole groups and equal bytes."""

from collections import Counter

import corpus_pipeline
from tidemark.llm.sharding import least_loaded_first, shard_documents
from tidemark.llm.source_mixing import mix_sources, size_tempered_shares


def test_every_source_is_within_one_block_of_its_share(spark):
    shares = {"a": 5, "b": 3, "c": 2, None: 1}
    rows = [(i, s, "x") for i, s in enumerate(["a"] * 300 + ["b"] * 200 + ["c"] * 90 + [None] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, key string")
    table = spark.createDataFrame([(f"={k}" if k else "NULL", v) for k, v in shares.items()], "key string, share long")
    got = mix_sources(docs, table, block_rows=2).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(rows)))
    assert len({(r["mix_slot"], r["mix_row"]) for r in got}) == len(rows)
    source = {r["mix_slot"]: r["source"] for r in got}
    blocks = {None: 20, "a": 150, "b": 100, "c": 45}
    steady = min(blocks[s] // shares[s] for s in shares) * sum(shares.values())
    seen = Counter()
    for slot in range(steady):
        seen[source[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * share / 11) < 1 for s, share in shares.items())


def test_mix_of_no_rows_and_unknown_shares(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    assert mix_sources(docs, size_tempered_shares(docs.limit(0))).count() == 3
    assert mix_sources(docs.limit(0), size_tempered_shares(docs)).count() == 0


def test_largest_go_first_to_the_least_loaded():
    assert least_loaded_first([3, 8, 5, 4, 4], 2) == [1, 0, 1, 1, 0]


def test_groups_stay_together_and_bytes_are_even(spark):
    rows = [(i, f"text {i % 700} " + "é" * (i % 700 % 37), 3) for i in range(1000)] + [(5000, None, 3), (5000, None, 3), (5001, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = shard_documents(docs, 4).collect()
    shard_of, load, slots = {}, Counter(), {}
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        assert shard_of.setdefault(r["text"], r["shard"]) == r["shard"]
        load[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) and max(load.values()) - min(load.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0)).count() == 0


def test_shards_read_by_slot_follow_the_mix(spark, scratch):
    rows = [(i, "big" if i % 17 else "small", f"text {i}") for i in range(17 * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = corpus_pipeline.order_by_mix(spark, docs, scratch)
    mixed.write.parquet(f"{scratch}/mixed")
    place = {r["doc_id"]: n for n, r in enumerate(mixed.collect())}
    got = corpus_pipeline.deal_into_shards(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    assert got.columns == [*docs.columns, "size", "shard", "slot"]
    shards = {}
    for r in sorted(got.collect(), key=lambda r: r["slot"]):
        shards.setdefault(r["shard"], []).append(r)
    assert sum(map(len, shards.values())) == len(rows)
    for own in shards.values():
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert [place[r["doc_id"]] for r in own] == sorted(place[r["doc_id"]] for r in own)
        # One document in 17 is of the small source; by the square roots of the counts it gets one in five.
        early = [r["source"] for r in own[:200]]
        assert 0.12 < early.count("small") / len(early) < 0.28
