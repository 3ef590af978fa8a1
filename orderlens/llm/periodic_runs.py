"""Stretches of text that repeat with a period, such as a passage pasted many times over, and their removal.

A run is a stretch of words with a period ``q`` (words ``q`` apart are equal) that repeats it several times and can't be
extended. Every word of a run that repeats its period three times stands in it at least three times. So a text is split at
all words that are rarer than that, the words are counted again within each piece, and so on until nothing changes. Most
texts vanish at the first split. What is left is scanned for lags: blocks of 1, 2, 4, ... words are compared with their next
occurrence, and neighbouring blocks that come again after the same lag make up a run of that period. A block at least as
long as a run's period comes again after exactly the smallest one, so every run turns up once, at one block length. The work
grows with the length of the text times its logarithm, also for texts that repeat throughout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20  # of text that is split into words at a time
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SPACE = regex.compile(rb"[ \t-\r]")


def pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about ``BLOCK_BYTES`` at a time; only ASCII white space parts words."""
    start = 0
    while start < len(text):
        gap = _SPACE.search(text, start + BLOCK_BYTES) if len(text) > start + BLOCK_BYTES else None
        end = gap.start() if gap else len(text)
        yield text[start:end].split()
        start = end


def _longer_than(first: np.ndarray, size: int, least: float) -> np.ndarray:
    """For each of ``size`` rows whether its group, which begins at one of ``first``, has at least ``least`` rows."""
    lengths = np.diff(np.append(first, size))
    return np.repeat(lengths >= least, lengths)


def survivors(words: np.ndarray, text: np.ndarray, times: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in a run, and the number of the unbroken piece that each belongs to."""
    place, piece = np.arange(len(words)), text
    done = [(place[:0], piece[:0])]
    while len(place):
        key = piece.astype(np.int64) * (int(words.max()) + 1) + words[place]
        _, which, often = np.unique(key, return_inverse=True, return_counts=True)
        kept = often[which] >= times
        # pieces without a rare word are stable; only the others are counted again
        rare = np.zeros(int(piece.max()) + 1, bool)
        rare[piece[~kept]] = True
        stable = ~rare[piece]
        done.append((place[stable], piece[stable]))
        kept &= ~stable
        place, piece = place[kept], piece[kept]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(piece) != 0))[: len(place)])
        long = _longer_than(first, len(place), least)
        piece = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(place))))[long]
        place = place[long]
    place = np.concatenate([p for p, _ in done])
    owner = text[place]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    broken = np.append(True, (np.diff(place) != 1) | (np.diff(owner) != 0))[: len(place)]
    return place, np.cumsum(broken) - 1


def find_runs(words: np.ndarray, text: np.ndarray, times: int = 3, least: int = 24) -> np.ndarray:
    """Start, length and period of every run of at least ``times`` periods and ``least`` words, by start and period.

    ``words`` holds the word numbers of several texts behind each other and ``text`` the number of the text of each.
    """
    if times < 3:
        raise ValueError("runs are found from three repeats on")
    place, piece = survivors(words, text, times, least)
    size = len(place)
    if not size:
        return np.zeros((0, 3), np.int64)
    first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
    lengths = np.diff(np.append(first, size))
    end = np.repeat(first + lengths, lengths)  # of the piece of each place
    length = np.repeat(lengths, lengths)
    live = np.arange(size)
    name = piece.astype(np.int64) * (int(words.max()) + 1) + words[place]  # equal for equal blocks of one piece
    found, block = [], 1
    while len(live):
        order = np.argsort(name[live], kind="stable")
        ranked = name[live[order]]
        equal = ranked[1:] == ranked[:-1]
        lag = np.zeros(size, np.int64)
        lag[live[order[:-1][equal]]] = (live[order[1:]] - live[order[:-1]])[equal]
        if block > 1:
            lag[lag <= block // 2] = 0  # found with shorter blocks
        lag[lag > block] = 0
        starts = np.flatnonzero((lag > 0) & (np.append(0, lag[:-1]) != lag))
        stops = np.flatnonzero((lag > 0) & (np.append(lag[1:], 0) != lag))
        period = lag[starts]
        run = stops - starts + period + block
        good = run >= np.maximum(least, times * period)
        found.append(np.stack([place[starts], run, period], 1)[good])
        # blocks twice as long: pairs of neighbouring blocks, each of which comes again
        again = np.zeros(size, bool)
        again[live[order[:-1][equal]]] = again[live[order[1:]][equal]] = True
        live = live[(end[live] - live >= 2 * block) & (length[live] >= times * (block + 1))]
        live = live[again[live] & again[live + block]]
        number = np.zeros(size, np.int64)
        repeated = np.flatnonzero(again)
        number[repeated] = np.unique(name[repeated], return_inverse=True)[1]
        name = np.zeros(size, np.int64)
        name[live] = number[live] * size + number[live + block]
        block *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _group(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``BLOCK_BYTES`` together; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > BLOCK_BYTES:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def _collapsed(texts: list[bytes], times: int, least: int) -> tuple[list[int], list[np.ndarray], list[bytes]]:
    numbers = defaultdict(count().__next__)
    parts, sizes = [], []
    for text in texts:
        own = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in pieces(text)]
        sizes.append(sum(map(len, own)))
        parts += own
    words = np.concatenate([np.zeros(0, np.int32), *parts])
    offsets = np.cumsum([0, *sizes])
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), times, least)
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    of_text = np.searchsorted(runs[:, 0], offsets)
    found, left = [], []
    for i, text in enumerate(texts):
        own = runs[of_text[i] : of_text[i + 1]]
        found.append(own - [offsets[i], 0, 0])
        at, out = offsets[i], []
        for some in pieces(text):
            rest = some if not len(own) else list(compress(some, kept[at : at + len(some)].tolist()))
            at += len(some)
            if rest:
                out.append(b" ".join(rest))
        left.append(b" ".join(out))
    return sizes, found, left


def collapse_runs(
    docs: DataFrame, times: int = 3, least: int = 24, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: its id, ``n_words``, its ``runs`` (start, length, period) and ``collapsed``, the text with each run said once.

    A run has at least ``least`` words and ``times`` times its period, three times or more. Runs are numbered in words and sorted by start, then
    period; they may overlap. A word is dropped if it lies in any run behind that run's first period. The words left are
    joined by one space. Null and empty texts have no words, no runs and an empty text. Each row is judged by itself, so
    repeated rows and null ids get rows of their own. Other columns are not read. A very long text is held in memory once, with
    about a hundred bytes a word beside it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for a, b in _group(texts):
                sizes, runs, left = _collapsed(texts[a:b], times, least)
                flat = np.concatenate(runs)
                items = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), items)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(sizes, pa.int64()), lists, pa.array(left).cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"id long, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_column)
