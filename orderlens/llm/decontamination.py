"""Benchmark items in training documents, also with other numbers, names or units.

Text becomes a template: numbers, names, and units behind numbers turn into typed placeholders. An item is found in a
document if most of its windows of five template words occur there. Where windows hold placeholders, the document must
use its own values consistently: a window counts if it keeps each value of the item or replaces it as most places of that
copy do. That catches a question that was re-parameterised, and not a text that only has the same form. A capitalised word at the start of a sentence may
be a name or not, so its windows are looked up both ways. Items too short for two such windows are also looked up word for
word, at their own length and with their own values.

Documents are scanned once. A bitmap of the items' windows, of fixed size, drops nearly all of a document's windows in
the scan; only the rest are joined with the items' windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import DIGIT, SPACE, Block, blocks, run_hashes, shingles

WORDS = 5
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters "
    "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars cent cents euro euros"
).split()
#: Between two words these change what is asked, as other punctuation doesn't.
SIGNS = "+-*/=<>^%×÷−·±≤≥≠"
_FILTER_BITS = 22
_NUMBER, _UNIT, _NAME = 1, 2, 3
#: Places in a window that have a value: all, then the first and the last again.
_PLACES = (*range(WORDS), 0, WORDS - 1)
_WINDOWS = "key long, at int, window long, slots array<long>, length int"


@functools.cache
def _lower() -> np.ndarray:
    """Lower case of every code point that has one of a single character."""
    return np.array([ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x110000)], np.uint32)


@functools.cache
def _unit_hashes() -> np.ndarray:
    block = Block(UNITS)
    return np.sort(block.hashes(*block.words()))


def template_windows(texts: list[str], quoted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window with two literal words at least: its text, position, hash, and the values of its placeholders.

    Windows with a capitalised sentence start come twice, with that word as it is and as a name. Neighbouring placeholders
    of one type are one. Values stand in a row with a column for each of ``_PLACES``, 0 for literal words; the last two hold
    only the last word of the first placeholder and the first word of the last. Where a text is quoted, its outermost
    placeholders may join with words around it, so with ``quoted`` these two columns replace the whole values there.
    """
    block = Block(texts)
    lower = _lower()[block.codes]
    begin, end = block.words()
    text = np.searchsorted(block.starts, begin, "right") - 1
    hashes = block.hashes(begin, end, lower)
    digits = np.append(0, np.cumsum(block.kinds == DIGIT))
    number = digits[end] > digits[begin]
    # a name has an upper-case first letter that no sentence start explains
    solid = np.maximum.accumulate(np.where(block.kinds == SPACE, -1, np.arange(len(block.kinds))))
    before = np.where(begin > 0, solid[begin - 1], -1)
    inner = (before >= block.starts[text]) & ~np.isin(block.codes[before], [ord(c) for c in ".!?:\n\"“”«»"])
    unit = np.isin(hashes, _unit_hashes()) & np.append(False, number[:-1]) & inner
    upper = lower != block.codes
    capital = upper[begin] & (end - begin > 1) & ~upper[np.minimum(begin + 1, len(upper) - 1)] & ~number
    kind = np.select([number, unit, inner & capital], [_NUMBER, _UNIT, _NAME], 0)

    new = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == 0) | (text[1:] != text[:-1]))[: len(kind)]
    head, tail = hashes[new], hashes[np.append(new[1:], True)[: len(new)]]
    kind, text, begin, end = kind[new], text[new], begin[new], end[np.append(new[1:], True)[: len(new)]]
    named = np.where((kind == 0) & capital[new], _NAME, kind)
    value = block.hashes(begin, end, lower)
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    found = []
    for kinds in (kind, named):
        windows, made = shingles(np.where(kinds > 0, kinds.astype(np.uint64), value), first, WORDS)
        owner = np.repeat(np.arange(len(texts)), made)
        at = np.arange(len(windows)) - np.repeat(np.cumsum(made) - made, made)
        word = (first[owner] + at)[:, None] + np.arange(WORDS)
        inside = word < first[owner + 1][:, None]
        word = np.minimum(word, max(len(kinds) - 1, 0))
        slot = inside & (kinds[word] > 0)
        keep = (inside & ~slot).sum(1) >= 2
        if kinds is named:
            keep &= (slot & (kind[word] == 0)).any(1)
        values = np.column_stack([value[word], tail[word[:, 0]], head[word[:, -1]]]) * slot[:, _PLACES]
        if quoted:
            opens, closes = at == 0, at + WORDS == np.diff(first)[owner]
            values[opens, 0] = values[~opens, WORDS] = values[closes, WORDS - 1] = values[~closes, WORDS + 1] = 0
        found.append((owner[keep], at[keep], windows[keep], values[keep]))
    return tuple(map(np.concatenate, zip(*found)))


@functools.cache
def _signs() -> np.ndarray:
    return np.isin(np.arange(0x110000), [ord(c) for c in SIGNS])


def exact_runs(texts: list[str], lengths: list[int] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of so many words and signs in a row: its text, position, hash and length.

    Without ``lengths``, each text is one run; a text of a single word has none.
    """
    block = Block(texts)
    begin, end = block.words()
    # a sign has spaces on both sides or on none, unlike bullets, markup and dashes at a word's edge
    sign = np.flatnonzero(_signs()[block.codes])
    before, after = np.maximum(sign - 1, 0), sign + 1  # a space ends the block
    space = block.kinds == SPACE
    sign = sign[(space[before] == space[after]) & ~_signs()[block.codes[before]] & ~_signs()[block.codes[after]]]
    order = np.argsort(np.append(begin, sign), kind="stable")
    begin, end = np.append(begin, sign)[order], np.append(end, sign + 1)[order]
    words = block.hashes(begin, end, _lower()[block.codes])
    first = block.by_text(begin)
    if lengths is None:
        owner = np.flatnonzero(np.diff(first) > 1)
        starts, stops = first[owner], first[owner + 1]
    else:
        last = np.repeat(first[1:], np.diff(first))
        every = np.arange(len(words))
        runs = [every[every + n <= last] for n in lengths]
        starts, stops = np.concatenate(runs), np.concatenate([r + n for r, n in zip(runs, lengths)])
        owner = np.searchsorted(first, starts, "right") - 1
    return owner, starts - first[owner], run_hashes(words, starts, stops), stops - starts


def _windows(rows: DataFrame, known: np.ndarray | None, lengths: list[int] | None = None) -> DataFrame:
    """The template windows and exact runs of ``rows`` (key, text): those of items, or those whose bucket is ``known``.

    An item with fewer than two template windows has one exact run, as another form of its first window.
    """
    shared = rows.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text").to_pylist(), batch.column("key")
            for a, b in blocks(texts):
                owner, at, window, values = template_windows(texts[a:b], quoted=shared.value is None)
                length = np.zeros(len(owner), np.int64)
                if shared.value is None or lengths:
                    exact = exact_runs(texts[a:b], lengths)
                    if shared.value is None:
                        short = ~np.isin(exact[0], owner[at > 0])
                        exact = [x[short] for x in exact]
                        exact[1] = np.zeros_like(exact[1])
                    owner, at, window, length = map(np.append, (owner, at, window, length), exact)
                    values = np.append(values, np.zeros((len(exact[0]), len(_PLACES)), np.uint64), 0)
                if shared.value is not None:
                    keep = shared.value[window >> np.uint64(64 - _FILTER_BITS)]
                    owner, at, window, values, length = owner[keep], at[keep], window[keep], values[keep], length[keep]
                slots = values.any(1)
                offsets = pa.array(np.append(0, np.cumsum(slots) * len(_PLACES)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(values[slots].reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner + a)), pa.array(at.astype(np.int32)), pa.array(window.view(np.int64)), lists,
                     pa.array(length.astype(np.int32))],
                    ["key", "at", "window", "slots", "length"],
                )

    return rows.mapInArrow(run, _WINDOWS)


def _consistent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each copy whose values are the item's own, or replace them as most places of the copy do."""
    for batch in batches:
        windows = batch.column("windows")
        copy = np.repeat(np.arange(len(batch)), pc.list_value_length(windows).to_numpy(zero_copy_only=False))
        windows = windows.flatten()
        pairs = windows.field("pairs")
        window = np.repeat(np.arange(len(windows)), pc.list_value_length(pairs).to_numpy(zero_copy_only=False))
        word, old, new = (pairs.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
        keep = np.ones(len(windows), bool)
        if len(window):
            swaps, swap = np.unique(np.stack([copy[window], old, new]), axis=1, return_inverse=True)
            swap = swap.reshape(-1)
            places = np.bincount(np.unique(np.stack([swap, word]), axis=1)[0])  # a word stands in several windows
            good = swaps[1] == swaps[2]
            order = np.lexsort((~good, -places, swaps[1], swaps[0]))
            good[order[np.unique(swaps[:2, order], axis=1, return_index=True)[1]]] = True
            keep[window[~good[swap]]] = False
        rows = pa.array(copy[keep])
        found = [batch.column("key").take(rows), batch.column("item").take(rows), windows.field("item_at").filter(pa.array(keep))]
        yield pa.RecordBatch.from_arrays(found, ["key", "item", "item_at"])


def find_items(
    docs: DataFrame,
    items: DataFrame,
    share: float = 0.8,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and an item found in it: both ids and ``found``, the share of the item's windows.

    An item with fewer than five template words is found in any text that holds its very words, and with other values only
    in a text that is as short. Null and empty texts, rows without an id, and items of a single word match nothing. Repeated ids count as one text. Other
    columns are not read.
    """
    keyed = lambda table, key: table.select(F.col(key).cast("long").alias("key"), F.col(text_column).alias("text")).filter(
        "key is not null and text is not null"
    )
    asked = _windows(keyed(items, item_column), None).select(
        F.col("key").alias("item"), F.col("at").alias("item_at"), "window", F.col("slots").alias("item_slots"), "length"
    )
    bucket = F.shiftrightunsigned("window", 64 - _FILTER_BITS)
    known = np.zeros(1 << _FILTER_BITS, bool)
    buckets = asked.select(bucket, "length").distinct().collect()  # about as many rows as the bitmap has bits at most
    known[[r[0] for r in buckets]] = True
    lengths = sorted({r["length"] for r in buckets} - {0})

    hits = _windows(keyed(docs, id_column), known, lengths).join(asked, ["window", "length"])
    words = F.array(*[F.col("item_at") + k for k in _PLACES]).alias("word")
    pairs = F.filter(F.arrays_zip(words, "item_slots", "slots"), lambda x: x["item_slots"] != 0).alias("pairs")
    # windows of one copy have the same distance between the two positions
    copies = hits.select("key", "item", (F.col("at") - F.col("item_at")).alias("distance"), "item_at", pairs)
    copies = copies.groupBy("key", "item", "distance").agg(F.collect_set(F.struct("item_at", "pairs")).alias("windows"))
    kept = copies.select("key", "item", "windows").mapInArrow(_consistent, "key long, item long, item_at int")
    found = kept.groupBy("key", "item")
    sizes = asked.groupBy("item").agg(F.countDistinct("item_at").alias("size"))
    return (
        found.agg(F.countDistinct("item_at").alias("n"))
        .join(sizes, "item")
        .select(F.col("key").alias(id_column), F.col("item").alias(item_column), (F.col("n") / F.col("size")).alias("found"))
        .filter(F.col("found") >= share)
    )
