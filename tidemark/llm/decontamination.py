"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every word sequence that occurs in a benchmark item. A document's words
are streamed through it; after each word the state tells the longest sequence ending there
that some item also holds. Where that length reaches ``window`` words, or a whole shorter
item ends, the words are hit.

A benchmark is cut into parts of about ``PART_BYTES`` of text, each with its own automaton,
so a task never holds more than one part; the documents pass through one part after another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.shingles import plain_words
from tidemark.session import materialize

PART_BYTES = 1 << 20

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class PassageAutomaton:
    """All word sequences of some items, and where windows of them occur in a text."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.whole: dict[int, set[tuple[int, str]]] = defaultdict(set)
        self.holders: dict[int, set[str]] = defaultdict(set)
        texts = [(item, words) for item, text in items if (words := plain_words(text))]
        for item, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
            if len(words) < window:
                self.whole[last].add((len(words), item))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if shorter := self.whole.get(self.link[state]):
                self.whole[state] |= shorter
        for item, words in texts:
            for _, state, length in self._walk(words):
                if length >= window:
                    self.holders[self._window_state(state)].add(item)
        self.whole = dict(self.whole)

    def _state(self, moves: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state for the sequence of ``before`` and ``word`` alone, cut off its longer ones if need be."""
        old = self.next[before][word]
        if self.length[old] == self.length[before] + 1:
            return old
        new = self._state(dict(self.next[old]), self.length[before] + 1, self.link[old])
        self.link[old] = new
        while before >= 0 and self.next[before].get(word) == old:
            self.next[before][word] = new
            before = self.link[before]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the item whose sequence so far ends in state ``last``."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _walk(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """After each word that matches: its index, the state and the matching length."""
        moves, link, lengths = self.next, self.link, self.length
        start, state, length = moves[0], 0, 0
        for at, word in enumerate(words):
            if not state:
                state = start.get(word, 0)
                length = 1
            else:
                while (to := moves[state].get(word)) is None and state:
                    state = link[state]
                    length = lengths[state]
                state, length = to or 0, length + 1
            if state:
                yield at, state, length

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of hit words, in order and apart from each other, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        whole, window = self.whole, self.window
        for at, state, length in self._walk(words):
            matched = 0
            if length >= window:
                matched = window
                found |= self.holders[self._window_state(state)]
            if state in whole:
                for size, item in whole[state]:
                    if size <= length:
                        matched = max(matched, size)
                        found.add(item)
            if matched:
                start = at + 1 - matched
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, found


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


FOUND = "n_words long, hits array<struct<first:long,after:long>>, item_ids array<string>"
FOUND_TYPES = [pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())])), pa.list_(pa.string())]


def _search(batches: Iterator[pa.RecordBatch], automaton: PassageAutomaton) -> Iterator[pa.RecordBatch]:
    """Add what the automaton finds to the last three columns."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        counts, hits, items = [], [], []
        earlier = zip(batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist(), strict=True)
        for text, (old_hits, old_items) in zip(texts, earlier, strict=True):
            words = plain_words(text.as_py() or b"")
            spans, found = automaton.find(words)
            if old_hits:
                spans = _joined([*spans, *((h["first"], h["after"]) for h in old_hits)])
            counts.append(len(words))
            hits.append([{"first": a, "after": b} for a, b in spans])
            items.append(sorted(found.union(old_items)))
        new = [pa.array(x, t) for x, t in zip((counts, hits, items), FOUND_TYPES, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *new], batch.schema.names)


def _slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``most`` bytes of text, so that only these are held as objects."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0, append=-1))
        start = 0
        for edge in edges.tolist():
            if edge > start:
                yield batch.slice(start, edge - start)
                start = edge


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """Search every document for passages of benchmark items.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``. Returns all columns of
    ``docs``, then ``n_words``, ``hits`` (ranges of hit words) and ``item_ids`` (the items
    found, as sorted strings). An item of fewer than ``window`` words counts when all of it
    occurs; an item without words never does. NULL texts have no words. Items with a NULL
    id are searched under the id ``NULL``; repeated items count once. Input columns named
    as the new ones are replaced. With ``cut``, the hit words are cut out of the texts.
    """
    named = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("NULL")).alias("item_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    parts = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_BYTES
    state = docs.drop("n_words", "hits", "item_ids").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.expr("cast(array() as array<struct<first:long,after:long>>)"),
         "item_ids": F.expr("cast(array() as array<string>)")}
    )
    schema = state.schema
    for part in range(parts):
        held = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        automaton = PassageAutomaton([(r["item_id"], bytes(r["text"])) for r in held], window)
        if part:
            state = materialize(state)
        finish = _cut if cut and part == parts - 1 else iter
        state = state.mapInArrow(lambda it, a=automaton, finish=finish: finish(_search(_slices(it), a)), schema)
    return state


def hit_words(hits: str = "hits") -> Column:
    """The number of hit words."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["after"] - h["first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the hit words, and what stands between them, out of the texts."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for n, hits in enumerate(batch.column("hits").to_pylist()):
            if hits:
                text, kept, end = texts[n], [], 0
                words = [m.span() for m in WORD.finditer(text)]
                for h in hits:
                    kept.append(text[end : words[h["first"]][0]])
                    end = words[h["after"] - 1][1]
                texts[n] = b"".join([*kept, text[end:]])
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, pa.binary()).cast(batch.schema.field(at).type))


def remove_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, with the columns of ``docs``.

    Hit passages are cut out of the text. A document is dropped when more than
    ``max_coverage`` of its words are hit; all others stay, clean ones unchanged. A column
    ``n_chars`` is kept true to the text.
    """
    cut = find_passages(docs, items, window, cut=True).filter(hit_words() <= max_coverage * F.col("n_words"))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("hits") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the ``benchmark`` items share with each document of the whole ``documents`` table."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_corpus(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
