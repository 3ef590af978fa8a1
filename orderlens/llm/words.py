"""Word boundaries and word hashes for many texts at once, in numpy.

A block of texts becomes one array of code points. Character classes come from a table, so word boundaries are array
comparisons, and a word's hash is a difference of prefix sums of a polynomial modulo 2**64. That costs a few
nanoseconds a character, where a regular expression and a Python object for each word cost a hundred.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import regex

SPACE, LETTER, DIGIT, MARK, OTHER, CONTROL = range(6)
#: Stand-ins for control tokens. Lone surrogates cannot occur in UTF-8 text, so no text can hold them by itself.
CONTROL_CHARS = "\ud800\ud801\ud802\ud803"
BLOCK_CHARS = 1 << 19
#: Longer words are hashed one by one: sums modulo 2**64 are equal for some different words of 1,024 characters.
_SUMMED = 256

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values."""
    x = x + np.uint64((0x632BE59BD9B4E019 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point, by Unicode property."""
    every = "".join(map(chr, range(0x110000)))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in (
        (LETTER, r"\p{L}+"),
        (DIGIT, r"\p{N}+"),
        (MARK, r"\p{M}+"),
        (SPACE, r"\p{White_Space}+"),
    ):
        for found in regex.finditer(pattern, every):
            table[found.start() : found.end()] = kind
    table[[ord(c) for c in CONTROL_CHARS]] = CONTROL
    return table


@functools.cache
def _char_values() -> np.ndarray:
    return mix(np.arange(0x110000, dtype=np.uint64), 7)


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) <= n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n + 1, BLOCK_CHARS + 4096), factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def blocks(texts: list[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``limit`` characters each; a longer text stands alone."""
    first = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, k
            first, size = k, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


class Block:
    """Some texts as one array of code points, a space after each, with a class for each from a table of all characters."""

    def __init__(self, texts: list[str], classes: np.ndarray | None = None):
        self.text = " ".join([*texts, ""])
        self.codes = np.frombuffer(self.text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=self.starts[1:])
        self.kinds = (char_classes() if classes is None else classes)[self.codes]
        self._sums: np.ndarray | None = None

    def hashes(self, begin: np.ndarray, end: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each span of characters, the same wherever the span stands.

        ``codes`` may give other characters, such as lower-case ones.
        """
        up, down = _powers(len(self.codes))
        sums = self._sums
        if codes is not None or sums is None:
            sums = np.zeros(len(self.codes) + 1, np.uint64)
            np.cumsum(_char_values()[self.codes if codes is None else codes] * up[: len(self.codes)], out=sums[1:])
            self._sums = sums if codes is None else self._sums
        found = mix((sums[end] - sums[begin]) * down[begin])
        for k in np.flatnonzero(end - begin > _SUMMED).tolist():
            span = (self.codes if codes is None else codes)[begin[k] : end[k]]
            found[k] = int.from_bytes(blake2b(span.tobytes(), digest_size=8).digest(), "little")
        return found

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of each run of letters, marks and digits."""
        inside = (self.kinds >= LETTER) & (self.kinds <= MARK)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        return edges[::2], edges[1::2]  # the last character is a space, so every run ends

    def by_text(self, begin: np.ndarray) -> np.ndarray:
        """For spans in order: the index of the first span of each text, and their number at the end."""
        return np.searchsorted(begin, self.starts)


def run_hashes(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of word hashes, from ``begin`` up to ``end``, at the same cost for any length."""
    up, down = _powers(len(words))
    sums = np.append(np.uint64(0), np.cumsum(words * up[: len(words)]))
    return mix((sums[end] - sums[begin]) * down[begin], 5)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row within a text, and how many each text has.

    ``first`` bounds the texts in ``words``. A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    total = int(made.sum())
    at = np.repeat(first[:-1] - (np.cumsum(made) - made), made) + np.arange(total)
    last = np.repeat(first[1:], made)
    out = np.zeros(total, np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(k + 1))
    return mix(out, 3), made
