"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section by itself gives other tokens at its edges than the model sees. So the whole document is encoded
once; as tokens of a byte-level vocabulary spell out its bytes, their running lengths are their offsets. A token goes to
the section that holds its first byte, also when it crosses into the next. Sections are lines: each ends behind its line
break, so a document's sections cover it and their counts add up to the document's.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the text is split before merging, as the vocabulary was made: contractions, letters, numbers, other, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION = "struct<first_byte:long,bytes:long,n_tokens:long>"
_ROWS = 256


@functools.cache
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of each token, one for each Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(token_bytes: np.ndarray, section_bytes: np.ndarray) -> np.ndarray:
    """Number of tokens that begin in each section; both arguments are lengths in order over the same text."""
    begins = np.cumsum(token_bytes) - token_bytes
    section = np.searchsorted(np.cumsum(section_bytes), begins, "right")
    return np.bincount(section, minlength=len(section_bytes))


def count_tokens(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_tokens``, and ``sections`` with first byte, bytes and tokens of each.

    Null and empty texts have no tokens and no sections. An empty line still has its line break. A section may have no
    token of its own if a token from before covers it. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks_file)
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                totals, sizes, parts = [], [], []
                for text in part.column("text").to_pylist():
                    tokens = encoding.encode_to_numpy(text, disallowed_special=())
                    lines = np.array([len(x) for x in text.encode().splitlines(keepends=True)] if text else [], np.int64)
                    totals.append(len(tokens))
                    sizes.append(len(lines))
                    parts.append((np.cumsum(lines) - lines, lines, attribute(lengths[tokens], lines)))
                fields = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)]
                sections = pa.StructArray.from_arrays(fields, ["first_byte", "bytes", "n_tokens"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), sections)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(totals, pa.int64()), lists], ["key", "n_tokens", "sections"]
                )

    out = rows.mapInArrow(run, f"key {kind}, n_tokens long, sections array<{SECTION}>")
    return out.withColumnRenamed("key", id_column)
