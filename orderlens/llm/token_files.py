"""Token ids in files: frequency-ranked, byte-aligned and decoded by table lookup.

Ids are replaced by their rank in the corpus, so the most frequent 256 take one byte and the next 65,280 take two. A
block holds up to about a million ids: first two bits for each id that say how many bytes it has, four ids to a control
byte, then the bytes themselves. A reader looks the lengths up by control byte and gathers all ids at once.

A folder holds ``ranks`` (Parquet: rank, id), ``index`` (Parquet: one row per file) and the files that the index names.
Documents stand in ascending order of their id over all files. Files left behind by failed attempts are in no index.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import WordTable, byte_characters, encode_texts, with_control
from orderlens.llm.files import each_in_a_task, located
from orderlens.llm.words import blocks

_HEAD = struct.Struct("<4sIQQ")  # magic, documents, ids, bytes of data
_MAGIC = b"RVB1"
#: Bytes of each of the four ids that a control byte stands for.
LENGTHS = (((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1).astype(np.uint8)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    if (ends[-1] if count else 0) != len(data):
        raise ValueError("control bytes and data of a block disagree")
    raw = np.frombuffer(data + bytes(3), np.uint8)
    begin = ends - lengths
    out = raw[begin].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        out |= raw[begin + k].astype(np.uint32) << np.uint32(8 * k)
    return out & _MASKS[lengths]


@functools.cache
def _encoder(path: str) -> tuple[WordTable, dict[str, int]]:
    """Library encoder of distinct words, one for each Python worker."""
    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    control = {t.content: k for k, t in tokenizer.get_added_tokens_decoder().items()}
    letters = {b: c for c, b in byte_characters().items()}

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[t.id for t in model.tokenize(w.encode().decode("latin-1").translate(letters))] for w in words]
        return np.array([k for ids in found for k in ids], np.int64), np.array([len(ids) for ids in found])

    return WordTable(with_control(encode_words, control)), control


def _encoded(batches: Iterator[pa.RecordBatch], path: str, end: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids in a row with the end id after each document, and numbers of ids."""
    table, control = _encoder(path)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for a, b in blocks(texts):
            ids, counts = encode_texts(texts[a:b], table, control)
            yield batch.column("key")[a:b], np.insert(ids.astype(np.uint32), np.cumsum(counts), end), counts + 1


def frequency_ranks(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``rank`` and ``id`` of every id that occurs in ``docs`` (key, text), most frequent first, ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, ids, _ in _encoded(batches, tokenizer, end):
            more = np.bincount(ids, minlength=len(total))
            more[: len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = docs.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # one row per id of the vocabulary at most, so a single task can order them
    return counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "id")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, append ``end`` to each and write the files to a new ``folder``.

    Null and empty texts hold the end id alone. Documents without an id come first; repeated ids stand next to each
    other. Whole texts are range-partitioned by id, and equal ids further by text, so no id can fill one task.
    An empty table gives an empty index.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_column).cast("long").alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    frequency_ranks(rows, tokenizer, end).write.parquet(f"{folder}/ranks")
    ranks = spark.sparkContext.broadcast(_rank_table(spark, folder))  # bounded by the vocabulary

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_rank = ranks.value
        rank_of = np.zeros(int(ids_by_rank.max(initial=0)) + 1, np.uint32)
        rank_of[ids_by_rank] = np.arange(len(ids_by_rank), dtype=np.uint32)
        number, documents, tokens = TaskContext.get().partitionId(), 0, 0
        name = f"{number:06d}-{uuid.uuid4().hex}.ids"
        store, top = located(folder)
        store.create_dir(top, recursive=True)
        with store.open_output_stream(os.path.join(top, name)) as out:
            for keys, ids, counts in _encoded(batches, tokenizer, end):
                out.write(_block(keys, counts, rank_of[ids]))
                documents, tokens = documents + len(counts), tokens + len(ids)
        yield pa.RecordBatch.from_pylist([{"number": number, "name": name, "documents": documents, "tokens": tokens}])

    spread = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", F.xxhash64("text"))
    spread.mapInArrow(write, "number long, name string, documents long, tokens long").write.parquet(f"{folder}/index")


def _block(keys: pa.Array, counts: np.ndarray, values: np.ndarray) -> bytes:
    control, data = pack(values)
    head = _HEAD.pack(_MAGIC, len(counts), len(values), len(data))
    known = np.array(keys.is_valid(), np.uint8).tobytes()
    return head + known + keys.fill_null(0).to_numpy().astype("<i8").tobytes() + counts.astype("<u4").tobytes() + control + data


def _rank_table(spark: SparkSession, folder: str) -> np.ndarray:
    rows = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()
    return rows["id"].to_numpy(np.uint32)


def _blocks_of(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a file: which keys are known, keys, numbers of ids, ranks."""
    store, path = located(uri)
    with store.open_input_stream(path) as file:
        while head := file.read(_HEAD.size):
            magic, documents, ids, data = _HEAD.unpack(head)
            if magic != _MAGIC:
                raise ValueError(f"{uri} is not a token file")
            known = np.frombuffer(file.read(documents), np.uint8).astype(bool)
            keys = np.frombuffer(file.read(8 * documents), "<i8")
            counts = np.frombuffer(file.read(4 * documents), "<u4")
            yield known, keys, counts.astype(np.int64), unpack(file.read(-(-ids // 4)), file.read(data), ids)


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` takes them.
    """
    ranks = spark.sparkContext.broadcast(_rank_table(spark, folder))
    index = spark.read.parquet(f"{folder}/index").filter("documents > 0")
    # one row per file, so a single task can add them up
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.select("number", "name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for known, keys, counts, values in _blocks_of(f"{folder}/{row['name']}"):
                    ids = ranks.value[values].astype("<u4")
                    ends = np.cumsum(counts)
                    offsets = pa.array(np.append(0, 4 * ends), pa.int32())
                    payload = pa.Array.from_buffers(
                        pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids)]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=~known), pa.array(start + ends - counts), pa.array(counts), payload],
                        ["key", "start", "n_tokens", "ids"],
                    )
                    start += int(ends[-1])

    out = each_in_a_task(placed, "number").mapInArrow(read, "key long, start long, n_tokens long, ids binary")
    return out.withColumnRenamed("key", id_column)
