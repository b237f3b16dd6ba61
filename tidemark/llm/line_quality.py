"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is good or bad. The evidence for a line comes from its own shape
(capitals, symbols, digits, repeated words, lengths) and from its neighbouring lines; the
chain's transition weights tie the labels of consecutive lines together. Forward-backward
gives each line's probability of being good, and their mean, weighted by line length, is the
document's quality.

Labels exist for whole documents only, so in training all lines of a document carry its
label. The model is fitted on a bounded sample of labelled documents (``SAMPLE_DOCS``); every
document is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold_of, read_corpus
from tidemark.llm.shingles import text_slices, word_hashes

SAMPLE_DOCS = 4000
STEPS = 300
RIDGE = 1e-3

# Byte classes counted per line.
UPPER, LOWER, DIGIT, SPACE, MARK, SYMBOL, HIGH = range(7)
CLASS = np.full(256, SYMBOL, dtype=np.uint8)
for _class, _bytes in (
    (UPPER, range(65, 91)), (LOWER, range(97, 123)), (DIGIT, range(48, 58)), (SPACE, (9, 10, 11, 12, 13, 32)),
    (MARK, b".,;:'\"-()?"), (HIGH, range(128, 256)),
):
    CLASS[list(_bytes)] = _class

# Bin borders of each measure of a line; a measure in a bin is one binary feature.
BINS = [
    np.array([0.01, 0.05, 0.12, 0.3, 0.6]),  # capitals among letters
    np.array([0.001, 0.01, 0.04, 0.1, 0.2]),  # symbols among characters
    np.array([0.001, 0.02, 0.1, 0.3]),  # digits among characters
    np.array([0.02, 0.05, 0.1]),  # punctuation marks among characters
    np.array([0.01, 0.1, 0.3, 0.6]),  # words equal to the word before
    np.array([0.02, 0.1, 0.3, 0.6]),  # words whose pair with the next word occurred earlier in the document
    np.array([3.5, 4.5, 6.0, 8.0, 15.0]),  # bytes per word
    np.array([0.5, 1.5, 4.5, 12.5, 40.5]),  # words
]
WIDTHS = [len(b) + 1 for b in BINS]
OWN = sum(WIDTHS)
FEATURES = 3 * OWN + 1


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Binned measures of every line of some texts, line lengths, and lines per text.

    The first array holds one feature number per measure. A text without characters has one
    empty line.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.r_[0, ends[:-1] + 1]
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    per_text = np.diff(np.searchsorted(ends, text_ends), prepend=-1)
    kinds = CLASS[raw]
    count = np.zeros((7, len(ends)))
    for kind in range(7):
        total = np.cumsum(kinds == kind, dtype=np.int32)
        count[kind] = total[ends] - np.r_[0, total[ends[:-1]]]
    count[SPACE] -= 1  # the line's own end
    length = np.maximum(ends - starts, 1)
    words, at = word_hashes(raw.tobytes())
    line = np.searchsorted(ends, at)
    text = np.searchsorted(text_ends, at)
    same = np.r_[False, (words[1:] == words[:-1]) & (text[1:] == text[:-1])]
    pair = words * np.uint64(3) + np.r_[words[1:], np.uint64(0)] + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    seen = np.ones(len(words), dtype=bool)
    seen[np.unique(pair, return_index=True)[1]] = False
    per_line = lambda flags: np.bincount(line, flags, len(ends))
    n = per_line(np.ones(len(words)))
    some = np.maximum(n, 1)
    measures = [
        count[UPPER] / np.maximum(count[UPPER] + count[LOWER] + count[HIGH], 1), count[SYMBOL] / length,
        count[DIGIT] / length, count[MARK] / length, per_line(same) / some, per_line(seen) / some,
        (length - count[SPACE]) / some, n,
    ]
    first = np.cumsum([0, *WIDTHS[:-1]])
    own = np.stack([f + np.searchsorted(b, m) for f, b, m in zip(first, BINS, measures, strict=True)], axis=1)
    return own, length, per_text


def evidence(weights: np.ndarray, own: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    """Each line's log-odds of being good, before the chain: own, previous and next line's features."""
    one, before, after = (weights[k * OWN : (k + 1) * OWN][own].sum(axis=1) for k in range(3))
    last = np.cumsum(per_text) - 1
    first = last - per_text + 1
    before, after = np.r_[0.0, before[:-1]], np.r_[after[1:], 0.0]
    before[first] = 0
    after[last] = 0
    return one + before + after + weights[3 * OWN]


def chain_marginals(odds: np.ndarray, per_text: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    Returns each line's probability of being good, and the expected counts of the four label
    moves (from, to) summed over all chains. Chains are walked side by side, longest first,
    so each step handles the chains that still have a line there.
    """
    order = np.argsort(-per_text, kind="stable")
    sizes = per_text[order]
    first = (np.cumsum(per_text) - per_text)[order]
    alive = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0] if len(sizes) else 0)]
    local = np.stack([np.zeros(len(odds)), odds], axis=1)
    ahead, back = local.copy(), np.zeros_like(local)
    for t in range(1, len(alive)):
        now = first[: alive[t]] + t
        ahead[now] += np.logaddexp.reduce(ahead[now - 1][:, :, None] + moves, axis=1)
    for t in range(len(alive) - 1, 0, -1):
        now = first[: alive[t]] + t
        back[now - 1] = np.logaddexp.reduce(moves + (local[now] + back[now])[:, None, :], axis=2)
    both = ahead + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(odds), dtype=bool)
    inner[first] = False
    to = np.flatnonzero(inner)
    steps = ahead[to - 1][:, :, None] + moves + (local[to] + back[to])[:, None, :]
    steps -= np.logaddexp.reduce(both[to], axis=1)[:, None, None]
    return good, np.exp(steps).sum(axis=0)


def fit(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Weights by penalised maximum likelihood (Adam); the last four are the label moves."""
    parts = []
    for run in text_slices(texts):
        parts.append(line_features(run))
    own, per_text = np.concatenate([p[0] for p in parts]), np.concatenate([p[2] for p in parts])
    truth = np.repeat(labels.astype(float), per_text)
    last = np.cumsum(per_text) - 1
    has_before, has_after = np.ones(len(own), bool), np.ones(len(own), bool)
    has_before[last - per_text + 1] = False
    has_after[last] = False
    steps_good, steps_bad = ((per_text - 1) * labels).sum(), ((per_text - 1) * (1 - labels)).sum()
    weights, mean, spread = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for step in range(1, STEPS + 1):
        moves = weights[FEATURES:].reshape(2, 2)
        good, seen = chain_marginals(evidence(weights, own, per_text), per_text, moves)
        off = truth - good
        slope = np.zeros(FEATURES + 4)
        for k, error in enumerate((off, np.r_[off[1:], 0.0] * has_after, np.r_[0.0, off[:-1]] * has_before)):
            slope[k * OWN : (k + 1) * OWN] = np.bincount(own.ravel(), np.repeat(error, own.shape[1]), OWN)
        slope[3 * OWN] = off.sum()
        slope[FEATURES:] = (np.array([[steps_bad, 0], [0, steps_good]]) - seen).ravel()
        slope = slope / len(labels) - RIDGE * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def quality_scores(weights: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The length-weighted mean probability that a text's lines are good."""
    own, length, per_text = line_features(texts)
    good, _ = chain_marginals(evidence(weights, own, per_text), per_text, weights[FEATURES:].reshape(2, 2))
    first = np.cumsum(per_text) - per_text
    return np.clip(np.add.reduceat(good * length, first) / np.add.reduceat(length, first), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray | None:
    """Fit the line model on up to ``sample_docs`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); NULL labels and texts are passed over.
    Returns None unless both labels occur.
    """
    chosen = (
        labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    rows = (
        docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")
        .select("text", "quality").collect()
    )
    if len({r["quality"] for r in rows}) < 2:
        return None
    return fit([r["text"].encode() for r in rows], np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """All columns of ``docs``, then ``quality_score`` from 0 (bad) to 1 (good).

    NULL and empty texts are scored as one empty line. Without a model every score is 0.5.
    An input column ``quality_score`` is replaced.
    """
    plain = docs.drop("quality_score")
    if weights is None:
        return plain.withColumn("quality_score", F.lit(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            scores = [quality_scores(weights, run) for run in text_slices(texts)]
            added = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, added], [*batch.schema.names, "quality_score"])

    schema = plain.withColumn("quality_score", F.lit(0.5)).schema
    return plain.mapInArrow(score, schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from three of four folds of ``labels``."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 4) == 2
    weights = fit_quality(docs, read_corpus(spark, source_dir, "labels").filter(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
