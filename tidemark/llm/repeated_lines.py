"""Repeated lines across documents, found by a streamed scan over sorted line hashes.

Every line becomes a hash of its key, its document and its position. The hashes are
range-partitioned and sorted by document and position, and each task streams its range: a run
of equal hashes is one line, its first row the first occurrence. A very common line fills
several ranges. Only the runs at the ends of a range can go on in the next one, so each task
reports those apart, and a small join settles them.

Texts are not shuffled. The result for a document is a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tidemark.llm.corpus import read_corpus
from tidemark.session import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of a scan: lines to drop have no docs; a run at the end of a range has its number of documents
# on its first row, and -1 on further rows that wait for the decision.
SCANNED = "line long, check long, doc long, body long, pos int, docs long"


class RunScan:
    """Streams sorted (line, check, doc, body, pos) rows of one range; finds the lines to drop."""

    def __init__(self, min_docs: int, keep_first: bool):
        self.min_docs, self.keep_first = min_docs, keep_first
        self.held = np.empty((5, 0), np.int64)  # the last run, while it may still have too few documents
        self.open = None  # the last run's [first row, last document, documents], once it has enough
        self.at_start = True

    def _run(self, rows: np.ndarray, docs: int, edge: bool) -> np.ndarray:
        """The report of one run at an end of the range, or with ``edge`` off of a run inside it."""
        enough = docs >= self.min_docs
        out = np.vstack([rows, np.full(rows.shape[1], 0 if enough else -1)])
        if edge:
            out[5, 0] = docs
            return out
        return out[:, int(self.keep_first):] if enough else out[:, :0]

    def feed(self, batch: np.ndarray) -> list[np.ndarray]:
        found = []
        if self.open is not None:
            # Rows that go on with a run that has enough documents are dropped at once.
            first, doc, docs = self.open
            same = (batch[0] == first[0]) & (batch[1] == first[1])
            more = int(same.sum())
            if more:
                added = np.count_nonzero(np.diff(batch[2, :more], prepend=doc))
                self.open = [first, batch[2, more - 1], docs + added]
                found.append(np.vstack([batch[:, :more], np.zeros(more, np.int64)]))
                batch = batch[:, more:]
            if not batch.shape[1]:
                return found
            found += self._close_open()
        rows = np.hstack([self.held, batch])
        if not rows.shape[1]:
            return found
        new_run = np.ones(rows.shape[1], bool)
        new_run[1:] = (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)
        new_doc = new_run.copy()
        new_doc[1:] |= np.diff(rows[2]) != 0
        starts = np.flatnonzero(new_run)
        docs = np.add.reduceat(new_doc.astype(np.int64), starts)
        last = starts[-1]
        if len(starts) > 1:
            inside = 0
            if self.at_start:
                found.append(self._run(rows[:, : starts[1]], docs[0], True))
                self.at_start, inside = False, 1
            # All runs between the first and the last one at once.
            run = np.cumsum(new_run) - 1
            dropped = (docs[run] >= self.min_docs) & (run >= inside) & (run < len(starts) - 1)
            if self.keep_first:
                dropped &= ~new_run
            found.append(np.vstack([rows[:, dropped], np.zeros(int(dropped.sum()), np.int64)]))
        self.held = rows[:, last:]
        if docs[-1] >= self.min_docs:
            self.open = [self.held[:, 0], self.held[2, -1], docs[-1]]
            found.append(np.vstack([self.held[:, 1:], np.zeros(self.held.shape[1] - 1, np.int64)]))
            self.held = self.held[:, :0]
        return found

    def _close_open(self, edge: bool = False) -> list[np.ndarray]:
        """Report the first row of the open run, whose further rows are out already."""
        (first, _, docs), self.open = self.open, None
        edge, self.at_start = edge or self.at_start, False
        return [self._run(first[:, None], docs, edge)]

    def finish(self) -> list[np.ndarray]:
        if self.open is not None:
            return self._close_open(edge=True)
        if not self.held.shape[1]:
            return []
        docs = 1 + np.count_nonzero(np.diff(self.held[2]))
        return [self._run(self.held, docs, True)]


def lines_to_drop(lines: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """The (doc, body, pos) of lines found in at least ``min_docs`` documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = RunScan(min_docs, keep_first)
        names = [column.split()[0] for column in SCANNED.split(", ")]

        def report(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for part in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row, pa.int32() if name == "pos" else pa.int64()) for name, row in zip(names, part, strict=True)], names
                )

        for batch in batches:
            yield from report(state.feed(np.vstack([column.to_numpy().astype(np.int64) for column in batch.columns])))
        yield from report(state.finish())

    ranges = lines.repartitionByRange("line", "check", "doc").sortWithinPartitions("line", "check", "doc", "body", "pos")
    scanned = stored(ranges.mapInArrow(scan, SCANNED), "line_scan")
    # At most two runs for each range, of fewer than min_docs documents or one row each.
    ends = scanned.filter("docs != 0")
    place = F.struct("doc", "body", "pos")
    runs = ends.groupBy("line", "check").agg(
        F.sum(F.when(F.col("docs") > 0, F.col("docs"))).alias("all_docs"), F.min(place).alias("first")
    )
    settled = ends.join(runs, ["line", "check"]).filter(F.col("all_docs") >= min_docs)
    if keep_first:
        settled = settled.filter(place != F.col("first"))
    return scanned.filter("docs = 0").select("doc", "body", "pos").unionByName(settled.select("doc", "body", "pos"))


@F.pandas_udf(BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bits, 1 for each line to keep, up to the byte of the last dropped line."""

    def pack(positions: np.ndarray) -> bytes:
        bits = np.ones((positions.max() // 8 + 1) * 8, np.uint8)
        bits[positions] = 0
        return zlib.compress(np.packbits(bits).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines that a bitmap keeps; lines past its last zero stay."""

    def cut(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
        return "\n".join([line for line, bit in zip(lines, bits.tolist(), strict=False) if bit] + lines[len(bits):])

    return pd.Series([cut(t, k) for t, k in zip(text, keep, strict=True)], dtype=object)


def _doc(text_hash: Column) -> Column:
    """What tells documents apart: the id, or the text's hash where it is missing."""
    return F.coalesce(F.col("doc_id").cast("long"), text_hash)


def repeated_line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep, for every document that loses a line.

    ``docs`` has ``doc_id``, a whole number, and ``text``. Lines end at ``\\n`` and are compared
    without blanks at both ends and with A-Z lower-cased. Lines of at least ``min_chars``
    characters that occur in at least ``min_docs`` documents are dropped everywhere; with
    ``keep_first``, the first occurrence by id and position stays.

    Returns ``doc``, ``body`` (the id and a hash of the text; a NULL id becomes that hash),
    ``n_dropped`` and ``keep``: packed bits, compressed with zlib, up to the byte of the
    last dropped line. Rows that repeat an id count as one document. NULL texts have one empty line.
    """
    body = F.xxhash64(F.coalesce("text", F.lit("")))
    split = docs.select(_doc(body).alias("doc"), body.alias("body"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    lines = split.select("doc", "body", "pos", key.alias("key")).filter(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("line"), F.hash("key").cast("long").alias("check"), "doc", "body", "pos"
    )
    dropped = lines_to_drop(lines, min_docs, keep_first).groupBy("doc", "body").agg(F.collect_set("pos").alias("lines"))
    return dropped.select("doc", "body", F.size("lines").cast("long").alias("n_dropped"), keep_bitmap("lines").alias("keep"))


def drop_repeated_lines(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` without its repeated lines (see :func:`repeated_line_bitmaps`), with ``n_lines`` and ``n_dropped``.

    NULL texts become empty; ``text`` and the two new columns come last. Input columns with their names are replaced.
    """
    bitmaps = stored(repeated_line_bitmaps(docs, **settings), "line_bitmaps")
    text, body = F.coalesce("text", F.lit("")), F.xxhash64(F.coalesce("text", F.lit("")))
    named = docs.select(F.struct("*").alias("d"), text.alias("text"), _doc(body).alias("doc"), body.alias("body"))
    # Texts that keep all lines do not go through Python.
    cut = kept_lines(F.when(F.col("keep").isNotNull(), F.col("text")), "keep")
    added = {
        "text": F.coalesce(cut, "text"), "n_lines": F.size(F.split("text", "\n")).cast("long"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0)),
    }
    columns = [F.col(f"d.{c}") for c in docs.columns if c not in added]
    return named.join(bitmaps, ["doc", "body"], "left").select(*columns, *[value.alias(name) for name, value in added.items()])


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines found in ten or more documents dropped from the whole ``documents`` table; a digest of the rest."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
