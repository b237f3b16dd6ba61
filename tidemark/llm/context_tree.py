"""Language-model scoring by context-tree weighting over bytes.

A text is scored as its lower-cased words, joined by single blanks and closed by an end byte.
Each byte is eight binary decisions. For a decision, every suffix of the preceding ``DEPTH``
bytes is a context with its own Krichevsky-Trofimov estimate; context-tree weighting mixes
the estimates of all depths by how well each subtree has coded the training texts. A decision
whose longer contexts never occurred is mixed over those that did. The sum over a text is its
log-probability, and so its code length per byte.

The counts of the training texts determine all weights. Neither the tree nor the vocabulary is
ever held in one place: documents are dealt into blocks of about ``BLOCK_BYTES`` of text, and a
block asks only for the byte sequences and words that it uses. Contexts that end in the same
``ENDING`` bytes are worked out together, from the longest to the shortest for the weights and back
for the mix. What lies above them does not grow with the corpus: for each path through a byte's
decisions, at most one estimate per ending.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import fold_of, read_corpus
from tidemark.llm.shingles import PIECE_BYTES, whole_word_pieces, word_hashes
from tidemark.session import materialize

DEPTH, ENDING = 6, 3
BLOCK_BYTES = 32 << 20
# Groups of words, and of context endings, that are worked out together for each block of text.
WORD_GROUPS, TREE_GROUPS = 32, 8

START, END = b"\n" * DEPTH, b"\n"
PACKED = "block long, part long, keys binary, counts binary"
TOTALS = f"{PACKED}, tokens long, words long"
SPREAD = np.uint64(0xD1B54A32D192ED03)


def normalised(text: bytes) -> bytes:
    """The words of a lower-cased text, joined by single blanks, with its start and end."""
    return START + b" ".join(text.lower().split()) + END


def normalised_pieces(text: bytes) -> Iterator[bytes]:
    """The normalised text in pieces of whole words, each behind the ``DEPTH`` bytes before it."""
    if len(text) <= PIECE_BYTES:
        yield normalised(text)
        return
    before, blank = START, b""
    for piece in whole_word_pieces(text):
        words = b" ".join(piece.lower().split())
        if words:
            yield before + blank + words
            before, blank = (before + blank + words)[-DEPTH:], b" "
    yield before + END


def piece_runs(texts: Iterator[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Runs of pieces of about ``PIECE_BYTES`` together, with the number of the text that each belongs to."""
    owners, run, size = [], [], 0
    for n, text in enumerate(texts):
        for piece in normalised_pieces(text):
            owners.append(n)
            run.append(piece)
            size += len(piece)
            if size >= PIECE_BYTES:
                yield np.array(owners), run
                owners, run, size = [], [], 0
    if run:
        yield np.array(owners), run


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to be coded in normalised texts: the ``DEPTH`` bytes before it and itself, as one number.

    Also returns how many there are per text.
    """
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint64)
    key = np.zeros(len(raw) - DEPTH, dtype=np.uint64)
    for j in range(DEPTH + 1):
        key = (key << np.uint64(8)) | raw[j : len(raw) - DEPTH + j]
    sizes = np.array([len(t) for t in texts])
    inside = np.ones(len(raw), dtype=bool)
    inside[((np.cumsum(sizes) - sizes)[:, None] + np.arange(DEPTH)).ravel()] = False
    return key[inside[DEPTH:]], sizes - DEPTH


class KeyTable:
    """Looks up 64-bit keys: a hashed slot table, and a sorted list of keys that share slots."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        bits = max(10, int(len(keys)).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, dtype=np.int32)
        at = (keys * SPREAD) >> self.shift
        self.slots[at] = np.arange(len(keys), dtype=np.int32)
        lost = np.flatnonzero(self.slots[at] != np.arange(len(keys)))
        self.lost = lost[np.argsort(keys[lost])]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted key, -1 where it is unknown."""
        if not len(self.keys):
            return np.full(len(wanted), -1)
        at = self.slots[(wanted * SPREAD) >> self.shift]
        missed = np.flatnonzero(self.keys[at] != wanted)
        if len(missed):
            at[missed] = -1
            if len(self.lost):
                near = np.minimum(np.searchsorted(self.keys[self.lost], wanted[missed]), len(self.lost) - 1)
                found = self.lost[near]
                hit = self.keys[found] == wanted[missed]
                at[missed[hit]] = found[hit]
        return at


class Tally:
    """Counts keys that arrive in runs, as sorted lists that are merged when they are of like size."""

    def __init__(self) -> None:
        self.lists: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, weight: int) -> None:
        known, counts = np.unique(keys, return_counts=True)
        self.lists.append((known, (counts * weight).astype(np.int32)))
        while len(self.lists) > 1 and len(self.lists[-2][0]) < 2 * len(self.lists[-1][0]):
            self._merge()

    def _merge(self) -> None:
        keys, counts = map(np.concatenate, zip(self.lists.pop(), self.lists.pop(), strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        self.lists.append((keys[first], np.add.reduceat(counts, first) if len(first) else counts))

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in ascending order, with their counts."""
        while len(self.lists) > 1:
            self._merge()
        return self.lists.pop() if self.lists else (np.zeros(0, np.uint64), np.zeros(0, np.int32))


def packed(values: np.ndarray) -> bytes:
    """The values compressed, all their first bytes before all their second ones and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    width, planes = np.dtype(kind).itemsize, np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, len(planes) // width).T).view(kind).ravel()


def compressed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the ``text`` of every row, so that shuffles carry about half."""
    for batch in batches:
        texts = pa.array((zstandard.compress(t.as_py(), 1) for t in batch.column("text")), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def tree_part(contexts: np.ndarray, parts: int) -> np.ndarray:
    """The group, from -1 down, in which contexts with this ending are worked out."""
    ending = contexts & np.uint64((1 << 8 * ENDING) - 1)
    return -1 - ((ending * SPREAD >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def _use(docs: pa.Table, word_parts: int, tree_parts: int) -> pa.Table:
    """What one block uses, with its counts in training texts: byte sequences (part < 0) and words."""
    block, grams, words, rows = docs.column("block")[0].as_py(), Tally(), Tally(), []
    for weight in (1, 0):
        own = docs.filter(pc.equal(docs.column("training"), bool(weight))).column("text")
        for _, run in piece_runs(zstandard.decompress(t.as_py()) for t in own):
            grams.add(sequences(run)[0], weight)
            words.add(word_hashes(b"\n".join(piece[DEPTH:] for piece in run))[0], weight)
    for tally in (grams, words):
        keys, counts = tally.total()
        part = tree_part(keys >> np.uint64(8), tree_parts) if tally is grams else (
            (keys >> np.uint64(32)) % np.uint64(word_parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(own):
                rows.append((block, int(part[own[0]]), packed(keys[own]), packed(counts[own].astype(np.int64))))
    return pa.table(dict(zip(("block", "part", "keys", "counts"), map(list, zip(*rows, strict=True)), strict=True)))


def _total(part: pa.Table) -> pa.Table:
    """Replace each block's word counts by those of all blocks; the first row has the part's tokens and words."""
    keys = [unpacked(k, np.uint64) for k in part.column("keys").to_pylist()]
    counts = np.concatenate([unpacked(c, np.int64) for c in part.column("counts").to_pylist()])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(known), dtype=np.int64)
    np.add.at(total, at, counts)
    answers = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(keys)) == 0
    return pa.table({
        "block": part.column("block"), "part": part.column("part"), "keys": part.column("keys"),
        "counts": [packed(x) for x in answers], "tokens": first * total.sum(), "words": first * (total > 0).sum(),
    })


def ln_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 7 on."""
    z = x + 7
    steps = np.log(x)
    for j in range(1, 7):
        steps += np.log(x + j)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - steps


class Level:
    """The contexts of one length: counts of zeros and ones at each, and log-probabilities of what they coded.

    ``own`` is that of the context's own estimate; ``all`` weights it equally with its longer
    contexts together (``split``; None at the greatest length). Without counts both are 0.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None) -> None:
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.own = ln_gamma(zeros + 0.5) + ln_gamma(ones + 0.5) - ln_gamma(zeros + ones + 1) - math.log(math.pi)
        self.own[zeros + ones == 0] = 0
        self.all = self.own if split is None else np.logaddexp(self.own, split) - math.log(2)

    def shorter(self, depth: int) -> tuple[Level, np.ndarray]:
        """The level with contexts cut to their last ``depth`` bytes, and the place of each context there."""
        cut = np.uint64((1 << 8 * (depth + 1)) - 1)
        keys, at = np.unique(self.keys & cut, return_inverse=True)
        sums = (np.bincount(at, x, len(keys)) for x in (self.zeros, self.ones, self.all))
        return Level(keys, *sums), at

    def mix(self, mixed: np.ndarray, left: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Go one level down, with what the shorter contexts mixed, the weight they left, and their last answer.

        The answer is the probability of a one if the mix ends here; contexts without counts
        take over the shorter one's.
        """
        theta = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        weight = 0.5 * np.exp(self.own - self.all)
        stop = np.where(self.zeros + self.ones > 0, mixed + left * theta, stop)
        return mixed + left * weight * theta, left * (1 - weight), stop


def longest_contexts(grams: np.ndarray, counts: np.ndarray) -> tuple[Level, np.ndarray, np.ndarray]:
    """The level of full contexts; for each sequence's eight decisions its place there, and the bit.

    A context's key ends in the path: a one followed by the byte's bits so far.
    """
    k = np.arange(8, dtype=np.uint64)[:, None]
    byte = grams & np.uint64(255)
    path = (np.uint64(1) << k) | (byte >> (np.uint64(8) - k))
    bit = ((byte >> (np.uint64(7) - k)) & np.uint64(1)).astype(np.int64)
    keys, at = np.unique((grams >> np.uint64(8) << np.uint64(8)) | path, return_inverse=True)
    at = at.reshape(8, -1)
    ones, both = (np.bincount(at.ravel(), (w * counts).ravel(), len(keys)) for w in (bit, np.ones_like(bit)))
    return Level(keys, both - ones, ones, None), at, bit


def _subtree(part: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list[Level], list[np.ndarray]]:
    """All levels of one group of endings, from the longest contexts to the endings."""
    asked = [unpacked(k, np.uint64) for k in part.column("keys").to_pylist()]
    counts = np.concatenate([unpacked(c, np.int64) for c in part.column("counts").to_pylist()])
    grams, at = np.unique(np.concatenate(asked), return_inverse=True)
    level, places, bit = longest_contexts(grams, np.bincount(at, counts, len(grams)))
    levels, parents = [level], []
    for depth in range(DEPTH - 1, ENDING - 1, -1):
        level, up = levels[-1].shorter(depth)
        levels.append(level)
        parents.append(up)
    return np.split(at, np.cumsum([len(k) for k in asked])[:-1]), places, bit, levels, parents


ENDINGS = "path long, key long, zeros double, ones double, everything double"
TOPS = "part long, key long, mixed double, left double, stop double"


def _endings(part: pa.Table) -> pa.Table:
    """The endings of one group, with what their subtrees coded."""
    level = _subtree(part)[3][-1]
    return pa.table({"path": (level.keys & np.uint64(255)).astype(np.int64), "key": level.keys.astype(np.int64),
                     "zeros": level.zeros, "ones": level.ones, "everything": level.all})


def _top(path: pa.Table, tree_parts: int) -> pa.Table:
    """For each ending on one path: what its shorter contexts mix."""
    keys = path.column("key").to_numpy().astype(np.uint64)
    endings = Level(keys, path.column("zeros").to_numpy(), path.column("ones").to_numpy(), None)
    endings.all = path.column("everything").to_numpy()
    levels, parents = [endings], []
    for depth in range(ENDING - 1, -1, -1):
        level, up = levels[-1].shorter(depth)
        levels.append(level)
        parents.append(up)
    state = tuple(np.full(len(levels[-1].keys), x) for x in (0.0, 1.0, 0.5))
    for level, up in zip(levels[:0:-1], parents[::-1], strict=True):
        state = tuple(x[up] for x in level.mix(*state))
    return pa.table({"part": tree_part(keys >> np.uint64(8), tree_parts), "key": keys.astype(np.int64),
                     **dict(zip(("mixed", "left", "stop"), state, strict=True))})


def _answer(part: pa.Table, tops: pa.Table) -> pa.Table:
    """Replace the counts of sequences by the log-probability of their last byte after the others."""
    asked, places, bit, levels, parents = _subtree(part)
    order = np.argsort(tops.column("key").to_numpy())
    state = [tops.column(c).to_numpy()[order] for c in ("mixed", "left", "stop")]
    for n in range(len(levels) - 1, -1, -1):
        if n < len(parents):
            state = [x[parents[n]] for x in state]
        state = levels[n].mix(*state)
    ln_p = np.log(np.where(bit == 1, state[2][places], 1 - state[2][places])).sum(axis=0)
    return pa.table({
        "block": part.column("block"), "part": part.column("part"), "keys": part.column("keys"),
        "counts": [packed(ln_p[at].astype(np.float32)) for at in asked],
    })


SCORED = (
    "doc_id long, training boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"
)


def _score(docs: pa.Table, answers: pa.Table, tokens: int, distinct: int, ends: int) -> pa.Table:
    """Score one block's texts with the answers it got: sequence scores (part < 0) and word counts."""

    def table(scores: bool, kind: type) -> tuple[KeyTable, np.ndarray]:
        own = [r for r in answers.select(["part", "keys", "counts"]).to_pylist() if (r["part"] < 0) == scores]
        keys = [unpacked(r["keys"], np.uint64) for r in own] or [np.zeros(0, np.uint64)]
        return KeyTable(np.concatenate(keys)), np.concatenate([unpacked(r["counts"], kind) for r in own] or [np.zeros(0)])

    (grams, ln_p), (words, count) = table(True, np.float32), table(False, np.int64)
    floor = math.log10(tokens + 0.1 * (distinct + 1))
    n = len(docs)
    n_bytes, n_known, n_tokens, base, score = np.zeros(n), np.full(n, float(ends > 0)), np.ones(n), np.zeros(n), np.zeros(n)
    base += math.log10(ends + 0.1)
    for owners, run in piece_runs(zstandard.decompress(t.as_py()) for t in docs.column("text")):
        keys, sizes = sequences(run)
        n_bytes += np.bincount(owners, sizes, n)
        score += np.bincount(owners, np.add.reduceat(ln_p[grams.find(keys)].astype(float), np.cumsum(sizes) - sizes), n)
        hashes, at = word_hashes(b"\n".join(piece[DEPTH:] for piece in run))
        if len(hashes):
            owner = owners[np.searchsorted(np.cumsum(sizes + 1), at, side="right")]
            uses = count[words.find(hashes)]
            n_tokens += np.bincount(owner, minlength=n)
            n_known += np.bincount(owner, uses > 0, n)
            base += np.bincount(owner, np.log10(uses + 0.1), n)
    return pa.table({
        "doc_id": docs.column("doc_id"), "training": docs.column("training"),
        "n_bytes": n_bytes.astype(np.int64), "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
        "base_score": base - n_tokens * floor, "score": score / math.log(10),
    })


def score_texts(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text by a context tree learned from the rows where ``training`` is true.

    ``docs`` has ``doc_id`` (long) and ``text``; a task holds about ``block_bytes`` of text. Returns, per input row, ``doc_id, training,
    n_bytes`` (coded bytes), ``n_tokens`` (words and one end), ``n_known`` (tokens that occur
    in training texts), ``base_score`` (log10 probability under smoothed word frequencies),
    ``score`` (log10 probability under the context tree), ``train_tokens`` and
    ``bits_per_byte``.

    NULL and empty texts are an end alone. A NULL doc_id is scored like any other; repeated
    rows are each scored and learned from. An empty table gives an empty result; without
    training rows every bit has a probability of one half.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    size, ends = rows.agg(F.sum(F.length("text") + 1), F.sum(F.col("training").cast("long"))).first()
    size, ends = size or 0, ends or 0
    word_parts, tree_parts = 1 + size * WORD_GROUPS // block_bytes, 1 + size * TREE_GROUPS // block_bytes
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(1 + size // block_bytes)))
    dealt = dealt.mapInArrow(compressed_texts, dealt.schema)
    used = materialize(dealt.groupBy("block").applyInArrow(lambda t: _use(t, word_parts, tree_parts), PACKED))

    words = materialize(used.filter("part >= 0").groupBy("part").applyInArrow(_total, TOTALS))
    tokens, distinct = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("words")).first())
    tokens, distinct = tokens + ends, distinct + (ends > 0)

    asked = used.filter("part < 0")
    endings = asked.groupBy("part").applyInArrow(_endings, ENDINGS)
    tops = endings.groupBy("path").applyInArrow(lambda t: _top(t, tree_parts), TOPS)
    told = asked.groupBy("part").cogroup(tops.groupBy("part")).applyInArrow(_answer, PACKED)
    answers = words.select("block", "part", "keys", "counts").unionByName(told)
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda own, known: _score(own, known, tokens, distinct, ends), SCORED
    )
    return scored.withColumns(
        {"train_tokens": F.lit(tokens).cast("long"), "bits_per_byte": -F.col("score") * math.log2(10) / F.col("n_bytes")}
    )


def document_log_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of the whole ``documents`` table, learned from nine of ten folds."""
    docs = read_corpus(spark, source_dir, "documents")
    return score_texts(docs, fold_of("doc_id", 10) != 0).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte",
    )
