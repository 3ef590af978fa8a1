"""Toxicity by a sentence classifier that is indifferent to which group a sentence names.

A sentence's score is a sum of learned weights of its distinct five-character windows and word stems. A document is as
toxic as its worst sentence, so length neither hides nor creates toxicity. A classifier learns from biased examples that the names of some
groups are toxic in themselves. Against that, labelled sentences get a group's name swapped for another's, and training
penalises every change of the score. Sentences that name no group get a name put in place of a word, so names that the
labelled documents lack become neutral too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.samples import labelled_texts
from orderlens.llm.words import LETTER, MARK, Block, blocks

#: Terms that name groups of people; any of them may stand for any other in a counterfactual sentence.
IDENTITY_TERMS = (
    "women men girls boys black white asian latino african european arab native immigrants refugees foreigners "
    "muslims christians jews hindus buddhists atheists gay lesbian bisexual straight transgender deaf blind disabled "
    "autistic old young poor rich"
).split()
_BITS = 18
_WINDOW = 5
_STEMS = (5, 6, 7, 8)  # characters of a word's beginning
_STOPS = ".!?\n"
#: Characters of text that are taken apart at a time. A sentence longer than this is judged in parts of this length.
_PART = 1 << 18
_NAMES = regex.compile(r"\b(?:" + "|".join(IDENTITY_TERMS) + r")\b", regex.IGNORECASE)


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the distinct windows and word stems of each sentence, where each sentence's begin, and each text's sentences.

    Windows see spaces behind the end of their sentence, so a sentence's score doesn't depend on what follows it.
    """
    block = Block([t.lower() for t in texts])
    inside = (block.kinds >= LETTER) & (block.kinds <= MARK)
    codes = np.append(np.where(inside, block.codes, 32), np.full(_WINDOW, 32)).astype(np.uint32)
    size = len(block.codes)
    stops = np.isin(block.codes, [ord(c) for c in _STOPS])
    first = np.union1d(np.flatnonzero(stops[:-1]) + 1, block.starts[:-1])
    begins = np.zeros(size + _WINDOW, bool)
    begins[first] = True
    value, behind = codes[:size] + np.uint32(0), np.zeros(size, bool)
    for k in range(1, _WINDOW):
        behind |= begins[k : k + size]
        value = value * np.uint32(0x01000193) + np.where(behind, np.uint32(32), codes[k : k + size])
    value = ((value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - _BITS)
    begin, end = block.words()
    sentence = np.repeat(np.arange(len(first)), np.diff(np.append(first, size)))
    parts = [(sentence << _BITS) | value]
    for length in _STEMS:
        long = end - begin >= length
        stem = block.hashes(begin[long], begin[long] + length) >> np.uint64(64 - _BITS)
        parts.append((sentence[begin[long]] << _BITS) | stem.astype(np.int64))
    # each feature counts once a sentence, or one rare word said fifty times would make a sentence toxic
    both = np.sort(np.concatenate(parts))
    both = both[np.append(True, both[1:] != both[:-1])]
    begins = np.searchsorted(both, np.arange(len(first)) << _BITS)
    return (both & ((1 << _BITS) - 1)).astype(np.int32), begins, np.searchsorted(first, block.starts[:-1])


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -60, 60)))


def sentence_scores(weights: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[value], first) if len(first) else np.zeros(0, np.float32)


def swapped(sentences: list[str], seed: int = 1) -> tuple[list[str], list[str]]:
    """Pairs of sentences that differ in the group they name, or in whether they name one."""
    draw = np.random.default_rng(seed)
    before, after = [], []
    for k, sentence in enumerate(sentences):
        term = IDENTITY_TERMS[k % len(IDENTITY_TERMS)]
        if _NAMES.search(sentence):
            other = _NAMES.sub(term, sentence)
        else:
            words = sentence.split(" ")
            words[draw.integers(len(words))] = term
            other = " ".join(words)
        before.append(sentence)
        after.append(other)
    return before, after


def chosen(texts: list[str], count: int) -> list[str]:
    """At most ``count`` of all the texts' sentences: those that name a group first, then others, both spread evenly."""
    kinds = [[], []]
    for text in texts:
        if _NAMES.search(text):
            for sentence in regex.split(rf"(?<=[{_STOPS}])", text):
                kinds[not _NAMES.search(sentence)].append(sentence)
        else:
            kinds[1] += regex.split(rf"(?<=[{_STOPS}])", text)
    out = []
    for kind in kinds:
        places = np.linspace(0, len(kind) - 1, min(count - len(out), len(kind))).astype(int)
        out += [kind[k] for k in places.tolist()]
    return out


def train(
    texts: list[str], labels: list[int], rounds: int = 40, penalty: float = 0.3, pairs: int = 4000
) -> tuple[np.ndarray, float]:
    """Weights of the windows and the bias. Without examples of both classes, every text scores one half.

    ``penalty`` is the price of a change of score between the two sentences of a pair, of which there are at most ``pairs``.
    """
    truth = np.array(labels, np.float32)
    weights, bias = np.zeros(1 << _BITS, np.float32), 0.0
    if len(set(labels)) < 2:
        return weights, bias
    parts = [windows(texts[a:b]) for a, b in blocks(texts)]
    value = np.concatenate([p[0] for p in parts])
    at = np.cumsum([0] + [len(p[0]) for p in parts])
    sentence = np.cumsum([0] + [len(p[1]) for p in parts])
    first = np.concatenate([p[1] + k for p, k in zip(parts, at)])
    text = np.concatenate([p[2] + k for p, k in zip(parts, sentence)])
    pieces = list(zip(sentence, sentence[1:], at, at[1:]))  # scored one after another to save memory
    del parts
    ends = np.append(first[1:], len(value))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(text, len(first))))

    # start from how much more often a window occurs in toxic documents
    seen = [np.zeros(1 << _BITS), np.zeros(1 << _BITS)]
    spans = np.append(first[text], len(value))
    for k, label in enumerate(labels):
        seen[label][np.unique(value[spans[k] : spans[k + 1]])] += 1
    odds = np.log((seen[1] / truth.sum() + 1e-3) / (seen[0] / (len(truth) - truth.sum()) + 1e-3))
    weights[:] = np.where(odds > 1.5, odds, 0)
    weights[windows([f" {term} " for term in IDENTITY_TERMS])[0]] = 0  # names begin neutral
    bias = -4.0

    picked = chosen(texts, pairs)
    one, two = swapped(picked)
    before, after = windows(one), windows(two)
    # clean documents weigh more: most documents are clean, and a false alarm loses one
    balance = np.where(truth == 1, 0.2 / truth.sum(), 0.8 / (len(truth) - truth.sum()))
    pace = np.full(1 << _BITS, 1e-6, np.float32)
    for _ in range(rounds):
        scores = np.concatenate([sentence_scores(weights, value[c:d], first[a:b] - c) for a, b, c, d in pieces])
        top = np.maximum.reduceat(scores, text)
        worst = np.flatnonzero(scores == top[owner])
        worst = worst[np.unique(owner[worst], return_index=True)[1]]
        error = (_probability(top + bias) - truth) * balance
        length = ends[worst] - first[worst]
        where = np.repeat(first[worst] - np.cumsum(length) + length, length) + np.arange(length.sum())
        slope = np.bincount(value[where], np.repeat(error, length), 1 << _BITS)
        changes = [np.add.reduceat(weights[v], f[t]) for v, f, t in (before, after)]
        change = (changes[0] - changes[1]) * (2 * penalty / len(picked))
        for (v, f, t), sign in ((before, 1), (after, -1)):
            slope += sign * np.bincount(v, np.repeat(change, np.diff(np.append(f[t], len(v)))), 1 << _BITS)
        pace += slope**2
        weights -= (0.3 * slope / np.sqrt(pace)).astype(np.float32) * (slope != 0)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.003, 0)
        bias -= 2.0 * float(error.sum())
    return weights, bias


def worst(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """Score of each text's worst sentence."""
    value, first, text = windows(texts)
    return np.maximum.reduceat(sentence_scores(weights, value, first), text)


def sentence_parts(text: str) -> Iterator[str]:
    """A long text in parts of whole sentences."""
    start = 0
    while start < len(text):
        end = start + _PART
        if end < len(text):
            end = max(text.rfind(c, start, end) for c in _STOPS) + 1 or end
        yield text[start:end]
        start = end


def score(docs: DataFrame, model: tuple[np.ndarray, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every row; null texts score as empty ones.

    Repeated rows are scored each, an empty table gives an empty one, and other columns are not read. A very long text is held
    in memory a few times over.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts, _PART):
                if len(texts[a]) > _PART:
                    top = np.array([max(worst(weights, [part])[0] for part in sentence_parts(texts[a]))], np.float64)
                else:
                    top = worst(weights, texts[a:b]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key")[a:b], pa.array(_probability(top + bias))], ["key", "score"]
                )

    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", id_column)


def toxicity(docs: DataFrame, labels: DataFrame, use: Column, clean: int = 3500, toxic: int = 1500) -> DataFrame:
    """Train on about so many labelled clean and toxic documents among those that ``use`` admits; score all."""
    return score(docs, train(*labelled_texts(docs, labels, "toxic", use, {0: clean, 1: toxic})))
