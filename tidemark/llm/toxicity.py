"""Toxicity from the nearest labelled examples by exact TF-IDF cosine.

Examples are a bounded sample of labelled documents; every word in them is a term. How rare a
term is, is counted over all documents, labelled or not. Words that
occur mostly, and significantly more than by chance, in toxic examples keep their full TF-IDF
weight, and all others have ``PLAIN_WEIGHT`` of theirs: a few telling words so outweigh what a
text is about, and a text without them is still compared by all its words. For this choice a
word counts once per example and once per distinct word before it, so neither one long example
nor a passage copied into many is evidence of its own.

The examples form a block-max inverted index: for each term and each block of examples that
holds it, the greatest weight in the block. The sum of a query's weights times these maxima
bounds every cosine in the block. The blocks with the highest bounds are searched first, and
then only those whose bound reaches the ``NEIGHBOURS``-th best cosine found. The result is
exactly the same as comparing with every example. Similar examples share blocks, which keeps
the bounds of the others low.

A score is the vote of the nearest examples, each weighted by its cosine, together with a
small vote of ``PRIOR_WEIGHT`` for the toxic share of all examples.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold_of, read_corpus
from tidemark.llm.shingles import plain_words

SAMPLE_DOCS = 4000
BLOCK_EXAMPLES = 64
FIRST_BLOCKS = 6
NEIGHBOURS = 25
PRIOR_WEIGHT = 0.5
PLAIN_WEIGHT = 0.15
# Log-likelihood ratio above which a term's association is no chance among some 100,000 words.
SIGNIFICANCE = 25.0

EVIDENCE = "array<struct<doc_id:long,cosine:double,toxic:int>>"


def likelihood_ratio(hits: np.ndarray, uses: np.ndarray, share: float) -> np.ndarray:
    """How far the toxic uses of each word are from a fixed share of its uses."""
    part = lambda seen, expected: np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / expected), 0)
    return 2 * (part(hits, uses * share) + part(uses - hits, uses * (1 - share)))


def telling_words(texts: list[list[bytes]], toxic: np.ndarray) -> set[bytes]:
    """Words that occur mostly, and significantly more than by chance, in toxic texts."""
    uses, hits = Counter(), Counter()
    for label in (0, 1):
        own = [words for words, t in zip(texts, toxic, strict=True) if t == label]
        contexts = Counter(w for _, w in {pair for words in own for pair in zip([b"", *words], words, strict=False)})
        seen = Counter(w for words in own for w in set(words)) & contexts
        uses.update(seen)
        if label:
            hits = seen
    words = sorted(uses)
    counts = np.array([[hits[w], uses[w]] for w in words], dtype=float).reshape(-1, 2)
    share = counts[:, 0].sum() / max(counts[:, 1].sum(), 1)
    telling = 2 * counts[:, 0] > counts[:, 1]
    if 0 < share < 1:
        telling &= likelihood_ratio(counts[:, 0], counts[:, 1], share) >= SIGNIFICANCE
    return {w for w, keep in zip(words, telling, strict=True) if keep}


def holders(texts: Iterable[list[bytes]], terms: dict[bytes, int]) -> np.ndarray:
    """How many texts hold each term."""
    counts = Counter(n for words in texts for n in map(terms.get, set(words)) if n is not None)
    holding = np.zeros(len(terms), dtype=np.int64)
    holding[np.fromiter(counts.keys(), np.int64, len(counts))] = np.fromiter(counts.values(), np.int64, len(counts))
    return holding


def count_holders(docs: DataFrame, terms: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """How many documents have a text, and how many of them hold each term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            total += batch.num_rows
            holding += holders((plain_words(t.as_py()) for t in batch.column(0).cast(pa.binary())), shared.value)
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.r_[-1, held], "documents": np.r_[total, holding[held]]})

    parts = docs.select("text").filter("text is not null").mapInArrow(count, "term long, documents long")
    found = parts.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros(len(terms) + 1, dtype=np.int64)
    counts[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return int(counts[-1]), counts[:-1]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start to before its end, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def similar_together(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """An order of the rows of a sparse matrix in which similar ones share blocks.

    Rows are halved, again and again, along the direction in which they differ most.
    """
    order, parts = np.arange(n_rows), [(0, n_rows)]
    starts = np.searchsorted(rows, np.arange(n_rows + 1))
    while parts:
        low, high = parts.pop()
        if high - low <= BLOCK_EXAMPLES:
            continue
        own = order[low:high]
        at = ranges(starts[own], starts[own + 1])
        row = np.repeat(np.arange(len(own)), starts[own + 1] - starts[own])
        _, term = np.unique(terms[at], return_inverse=True)
        side = np.cos(np.arange(len(own)))
        for _ in range(8):
            side = side - side.mean()
            side /= np.linalg.norm(side) or 1
            side = np.bincount(row, np.bincount(term, side[row] * weights[at])[term] * weights[at], len(own))
        order[low:high] = own[np.argsort(side, kind="stable")]
        middle = low + -(-(high - low) // (2 * BLOCK_EXAMPLES)) * BLOCK_EXAMPLES
        parts += [(low, middle), (middle, high)]
    return order


class ExampleIndex:
    """A block-max inverted index of labelled examples.

    ``count`` gets the terms with their numbers, and returns how many documents there are and
    how many hold each term. Without it the examples are counted.
    """

    def __init__(
        self, examples: list[tuple[int, bytes, int]],
        count: Callable[[dict[bytes, int]], tuple[int, np.ndarray]] | None = None,
    ) -> None:
        texts = [plain_words(text) for _, text, _ in examples]
        toxic = np.array([label for _, _, label in examples], dtype=np.int64)
        self.terms = {w: n for n, w in enumerate(sorted({w for words in texts for w in words}))}
        total, holding = count(self.terms) if count else (len(texts), holders(texts, self.terms))
        telling = telling_words(texts, toxic)
        self.idf = np.log1p(total / holding) * [1 if w in telling else PLAIN_WEIGHT for w in self.terms]
        self.prior = (toxic.sum() + 0.01) / (len(toxic) + 1)
        held = [self.weighted(words) for words in texts]
        rows = np.repeat(np.arange(len(held)), [len(t) for t, _ in held])
        terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in held)])
        weights = np.concatenate([np.zeros(0), *(w for _, w in held)])
        order = similar_together(rows, terms, weights, len(held))
        self.ids = np.array([i for i, _, _ in examples], dtype=np.int64)[order]
        self.toxic = toxic[order]
        # Postings by term and place; those of one term in one block are a group.
        places = np.argsort(order)[rows]
        by_term = np.lexsort((places, terms))
        self.places, self.weights = places[by_term].astype(np.int32), weights[by_term]
        block, term = self.places // BLOCK_EXAMPLES, terms[by_term]
        first = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)][: len(term)])
        self.group_block, self.group_start = block[first], np.r_[first, len(term)].astype(np.int32)
        self.group_most = np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.term_start = np.searchsorted(term[first], np.arange(len(self.terms) + 1)).astype(np.int32)

    def weighted(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The terms of a text and their TF-IDF weights, of length 1 together."""
        bag = Counter(map(self.terms.get, words))
        bag.pop(None, None)
        terms = np.fromiter(bag.keys(), np.int64, len(bag))
        weights = (1 + np.log(np.fromiter(bag.values(), float, len(bag)))) * self.idf[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, best first; none for a text without terms."""
        terms, weights = self.weighted(plain_words(text))
        starts, ends = self.term_start[terms], self.term_start[terms + 1]
        groups, weight = ranges(starts, ends), np.repeat(weights, ends - starts)
        block = self.group_block[groups]
        bounds = np.bincount(block, weight * self.group_most[groups], -(-len(self.ids) // BLOCK_EXAMPLES))
        first = np.zeros(len(bounds), dtype=bool)
        first[np.argsort(-bounds, kind="stable")[:FIRST_BLOCKS]] = True
        found, least = np.zeros(len(self.ids)), 0.0
        for chosen in (first, ~first):
            own = np.flatnonzero((chosen & (bounds >= least - 1e-12))[block])
            starts, ends = self.group_start[groups[own]], self.group_start[groups[own] + 1]
            at = ranges(starts, ends)
            found += np.bincount(self.places[at], np.repeat(weight[own], ends - starts) * self.weights[at], len(found))
            if len(found) > NEIGHBOURS:
                least = np.partition(found, -NEIGHBOURS)[-NEIGHBOURS]
        best = np.flatnonzero((found > 0) & (found >= least - 1e-12))
        best = best[np.lexsort((self.ids[best], -found[best].round(12)))][:NEIGHBOURS]
        return best, found[best]

    def score(self, places: np.ndarray, cosines: np.ndarray) -> float:
        votes = PRIOR_WEIGHT * self.prior + float(cosines @ self.toxic[places])
        return min(1.0, votes / (PRIOR_WEIGHT + float(cosines.sum())))


def index_examples(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ExampleIndex:
    """Index up to ``sample_docs`` labelled documents, chosen by a hash of their id.

    Only the examples are sampled; terms are counted over all of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); NULL labels and texts are passed over.
    """
    chosen = (
        labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    examples = sorted((r["doc_id"], r["text"].encode(), r["toxic"]) for r in rows)
    return ExampleIndex(examples, lambda terms: count_holders(docs, terms))


def score_toxicity(docs: DataFrame, index: ExampleIndex, evidence: int = 3) -> DataFrame:
    """All columns of ``docs``, then ``toxicity`` (0 to 1) and ``evidence``: the nearest examples.

    A text without any word of the examples, a NULL or an empty one has no neighbours and gets
    the toxic share of all examples. Input columns with the new names are replaced.
    """
    plain = docs.drop("toxicity", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)
    near_type = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores, near = [], []
            for text in batch.column("text").cast(pa.binary()):
                places, cosines = index.nearest(text.as_py() or b"")
                scores.append(index.score(places, cosines))
                near.append([
                    {"doc_id": int(index.ids[p]), "cosine": float(c), "toxic": int(index.toxic[p])}
                    for p, c in zip(places[:evidence], cosines[:evidence], strict=True)
                ])
            new = [pa.array(scores, pa.float64()), pa.array(near, near_type)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "toxicity", "evidence"])

    schema = plain.withColumns({"toxicity": F.lit(0.0), "evidence": F.lit(None).cast(EVIDENCE)}).schema
    return plain.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from four of five folds of ``labels``."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold_of("doc_id", 5) == 0
    index = index_examples(docs, read_corpus(spark, source_dir, "labels").filter(~held_out))
    return score_toxicity(docs, index).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence",
    )
