"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over the whole document. Their strongest responses in overlapping chunks of 512 bytes give each
chunk a score, and the mean of the chunks' scores gives the document's probability, so a long document is judged by all
of its text. Bytes need no tokenizer, and the network sees layout, symbols and repetition in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.samples import labelled_texts

HALF = 256  # a chunk is two halves; the next one begins with the second
_WIDTH, _STEP, _DEPTH, _FILTERS = 8, 4, 8, 32
_BLOCK = 1 << 20  # bytes of text that are laid out at a time; a longer text stands alone
_SLICE = 256  # halves whose responses are held at a time


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in a row, each text filled up with zeros to whole halves, and the number of halves of each.

    Every text has two halves at least, and ends with zeros that keep filters from reading into the next.
    """
    halves = np.array([max(2, -(-(len(t) + _WIDTH) // HALF)) for t in texts])
    raw = b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(raw + bytes(_WIDTH), np.uint8), halves


def _responses(model: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """Response of each filter at every fourth byte."""
    flat = model["bytes"][data].reshape(-1)
    count = (len(data) - _WIDTH) // _STEP
    seen = np.lib.stride_tricks.as_strided(
        flat, (count, _WIDTH * _DEPTH), (_STEP * _DEPTH * flat.itemsize, flat.itemsize)
    )
    return seen @ model["filters"]


def strongest(model: dict[str, np.ndarray], data: np.ndarray) -> np.ndarray:
    """Strongest response of each filter in every half, found slice by slice, so that long texts take little memory."""
    slices = [data[k : k + _SLICE * HALF + _WIDTH] for k in range(0, len(data) - _WIDTH, _SLICE * HALF)]
    return np.concatenate([_responses(model, s).reshape(-1, HALF // _STEP, _FILTERS).max(1) for s in slices])


def logits(model: dict[str, np.ndarray], texts: list[bytes]) -> np.ndarray:
    """Mean score of each text's chunks."""
    data, halves = padded(texts)
    top = strongest(model, data)
    first = np.cumsum(halves) - halves
    pooled = np.maximum(np.maximum(top[:-1], top[1:]) + model["offset"], 0) @ model["out"] + model["bias"]
    whole = np.append(pooled, 0)
    whole[np.cumsum(halves) - 1] = 0  # a text's last half begins no chunk
    return np.add.reduceat(whole, first) / (halves - 1)


def train(texts: list[str], labels: list[int], epochs: int = 14, chunks: int = 3, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to random chunks of the texts by Adam. Without both classes, every text scores one half."""
    draw = np.random.default_rng(seed)
    model = {
        "bytes": draw.normal(0, 0.5, (256, _DEPTH)),
        "filters": draw.normal(0, 1 / np.sqrt(_WIDTH * _DEPTH), (_WIDTH * _DEPTH, _FILTERS)),
        "offset": np.zeros(_FILTERS),
        "out": draw.normal(0, 0.1, _FILTERS),
        "bias": np.zeros(1),
    }
    model = {k: v.astype(np.float32) for k, v in model.items()}
    if len(set(labels)) < 2:
        return model | {"out": np.zeros(_FILTERS, np.float32)}
    data, halves = padded([t.encode() for t in texts])
    first = np.cumsum(halves) - halves
    truth = np.array(labels, np.float32)
    # good texts weigh more: most documents are good, and a false alarm loses one
    weight = np.where(truth == 1, 0.7 / truth.mean(), 0.3 / (1 - truth.mean())).astype(np.float32)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.items()}
    step, size, spots = 0, 2 * HALF, (2 * HALF - _WIDTH) // _STEP + 1
    for epoch in range(epochs):
        text = draw.permutation(np.repeat(np.arange(len(texts)), chunks))
        begin = HALF * (first[text] + (draw.random(len(text)) * (halves[text] - 1)).astype(int))
        for k in range(0, len(text), 256):
            rows, at = text[k : k + 256], begin[k : k + 256]
            # half of the chunks are cut short, since few responses must not count against a short text
            short = 20 + (size - 20) * draw.random(len(rows)) ** 2
            cut = np.where(draw.random(len(rows)) < 0.5, short, size)
            raw = np.where(np.arange(size) < cut[:, None], data[at[:, None] + np.arange(size)], 0)
            seen = np.lib.stride_tricks.sliding_window_view(raw, _WIDTH, 1)[:, ::_STEP]  # row, spot, byte
            response = (model["bytes"][seen].reshape(len(rows) * spots, -1) @ model["filters"]).reshape(len(rows), spots, -1)
            best = response.argmax(1)
            pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + model["offset"]
            active = np.maximum(pooled, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ model["out"] + model["bias"], -60, 60)))
            error = (chance - truth[rows]) * weight[rows] / len(rows)
            back = (error[:, None] * model["out"]) * (pooled > 0)  # only the strongest spot of a filter learns
            spot = seen[np.arange(len(rows))[:, None], best]  # row, filter, byte
            inputs = model["bytes"][spot].reshape(len(rows), _FILTERS, -1)
            to_bytes = (back[:, :, None] * model["filters"].T).reshape(-1, _DEPTH)
            slopes = {
                "bytes": np.stack([np.bincount(spot.reshape(-1), to_bytes[:, d], 256) for d in range(_DEPTH)], 1),
                "filters": np.einsum("nf,nfi->if", back, inputs),
                "offset": back.sum(0),
                "out": error @ active,
                "bias": error.sum(keepdims=True),
            }
            step += 1
            pace = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                model[name] -= (pace * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return model


def score(docs: DataFrame, model: dict[str, np.ndarray], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every row; null texts score as empty ones.

    Repeated rows are scored each, an empty table gives an empty one, and other columns are not read. A very long text is held
    in memory a few times over.
    """
    rows = docs.select(
        F.col(id_column).alias("key"), F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("text")
    )
    kind = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, a = batch.column("text").to_pylist(), 0
            while a < len(texts):
                b, size = a, 0
                while b < len(texts) and (b == a or size + len(texts[b]) < _BLOCK):
                    size += len(texts[b]) + 2 * HALF
                    b += 1
                chance = 1 / (1 + np.exp(-np.clip(logits(shared.value, texts[a:b]).astype(np.float64), -60, 60)))
                yield pa.RecordBatch.from_arrays([batch.column("key")[a:b], pa.array(chance)], ["key", "score"])
                a = b

    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", id_column)


def quality(docs: DataFrame, labels: DataFrame, use: Column, good: int = 3000, poor: int = 3000) -> DataFrame:
    """Train on about so many labelled good and poor documents among those that ``use`` admits; score all."""
    return score(docs, train(*labelled_texts(docs, labels, "quality", use, {0: poor, 1: good})))
