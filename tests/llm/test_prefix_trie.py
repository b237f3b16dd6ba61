"""The trie equals one built turn by turn in memory."""

import hashlib
import random

from tidemark.llm.prefix_trie import prefix_trie, rank_list

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie_in_memory(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [n for n in members if n and n[:-1] == node] for node in members}

    def below(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    return {
        (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    }


def rows_of(conversations):
    return [(conv, 2 * n, role, text, "x") for conv, turns in conversations.items() for n, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def test_trie_of_made_up_turns(spark):
    rnd = random.Random(11)
    said = [("user", "hi"), ("user", "héllo 🙂"), ("assistant", "hi"), ("user", "")]
    conversations = {rnd.randrange(-9000, 9000): [rnd.choice(said[: 1 + n % 4]) for _ in range(rnd.randrange(0, 7))] for n in range(250)}
    conversations |= {20_000: said * 12, 20_001: said * 12, 20_002: said * 9 + said[:1]}
    ids = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows_of(conversations), SCHEMA), ids)
    assert got.columns == COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == trie_in_memory(conversations)


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, "first", ""), (1, 0, "user", None, ""), (2, 0, "", "first", ""), (None, 0, "user", "lost", ""), (2, 0, "", "first", "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == trie_in_memory({1: [("", "first"), ("user", "")], 2: [("", "first"), ("", "first")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_list_ranks(spark):
    rnd = random.Random(2)
    names = [(rnd.randrange(100_000), e) for e in range(-1, 900)]
    rnd.shuffle(names)
    sizes = [rnd.randrange(1, 5) for _ in names]
    onward = [*names[1:], (names[-1][0], -2)]
    rows = [(*name, size, *after) for name, size, after in zip(names, sizes, onward)]
    got = rank_list(spark.createDataFrame(rows, "c long, e int, size long, next_c long, next_e int")).collect()
    assert {(r["c"], r["e"]): r["rank"] for r in got} == {name: sum(sizes[n:]) for n, name in enumerate(names)}
