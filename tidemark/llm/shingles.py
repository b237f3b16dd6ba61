"""Word shingles of text batches as 64-bit hashes, computed with numpy inside tasks.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
document's set holds its distinct shingles of ``width`` consecutive words; a document
with fewer words has one shingle, the whole sequence; one without words has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SPACES = re.compile(rb"[ \t-\r]")
# Hashing needs some 35 bytes for each byte of text, so long texts are hashed in pieces of about this size.
PIECE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_VALUES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64 bits)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


# Every byte that is no ASCII letter or digit and not part of a character beyond ASCII becomes a blank.
PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and characters beyond ASCII, with A-Z lower-cased."""
    return text.lower().translate(PLAIN).split()


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE, dtype=np.uint64)], dtype=np.uint64)
            self.down = np.cumprod(
                np.r_[np.uint64(1), np.full(size - 1, BASE_INVERSE, dtype=np.uint64)], dtype=np.uint64
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


def whole_word_pieces(text: bytes, most: int = PIECE_BYTES) -> Iterator[bytes]:
    """Cut a text at white space into pieces of about ``most`` bytes; a longer word stays whole."""
    start = 0
    while len(text) - start > most:
        space = SPACES.search(text, start + most)
        if not space:
            break
        yield text[start : space.end()]
        start = space.end()
    yield text[start:] if start else text


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word of lower-cased bytes."""
    raw = np.frombuffer(text, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.r_[True, SPACE[raw], True]))
    starts, ends = edge[::2], edge[1::2]
    up, down = _powers.upto(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts]), starts


def text_slices(texts: list[bytes | None], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """Runs of whole texts of about ``most`` bytes together, a longer text alone; NULL counts as empty."""
    run: list[bytes] = []
    size = 0
    for text in texts:
        if run and len(text or b"") >= most:
            yield run
            run, size = [], 0
        run.append(text or b"")
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def rolled_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive words."""
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width):
        rolled += words[j : j + len(rolled)] * PLACE_VALUES[j]
    return mixed(rolled)


def short_hash(words: np.ndarray) -> np.ndarray:
    """The one hash of a sequence of fewer words than a shingle has; none without words."""
    if not len(words):
        return words
    return mixed(np.array([(words * PLACE_VALUES[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))


def long_text_set(text: bytes, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one long text, hashed piece by piece."""
    found, last = [], np.zeros(0, dtype=np.uint64)
    for piece in whole_word_pieces(text):
        words = np.r_[last, word_hashes(piece.lower())[0]]
        found.append(np.unique(rolled_hashes(words, width)))
        last = words[max(0, len(words) - width + 1) :]
    shingles = np.concatenate(found)
    del found
    if not len(shingles):
        return short_hash(last)
    shingles.sort()
    return shingles[np.r_[True, shingles[1:] != shingles[:-1]]]


def shingle_sets(texts: list[bytes | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for run in text_slices(texts):
        if len(run) == 1 and len(run[0]) > PIECE_BYTES:
            yield long_text_set(run[0], width)
            continue
        words, at = word_hashes(b"\n".join(run).lower())
        first = np.searchsorted(at, np.cumsum([0] + [len(t) + 1 for t in run]))
        rolled = rolled_hashes(words, width)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(rolled[a : b - width + 1]) if b - a >= width else short_hash(words[a:b])
