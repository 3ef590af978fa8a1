"""Byte-pair encoding by speculation and verification, and decoding.

A word's pair merges must be applied in the order of their ranks, one at a time. Instead, a greedy longest match
proposes a word's tokens in one scan. A sequence of tokens is the right encoding exactly if every two neighbours are
compatible, that is, if merging their joined characters gives the same two tokens again. Compatibility is checked for
all neighbours of many words at once in numpy. Only words that fail it are merged step by step.

Text is split as the tokenizer file says: canonical composition, lower case, contractions, runs of letters, single
digits, runs of other characters; white space is dropped. Control tokens in a text become their own ids.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from orderlens.llm.words import BLOCK_CHARS, CONTROL, CONTROL_CHARS, DIGIT, LETTER, OTHER, SPACE, Block, blocks

WORD_END = "</w>"
_END = "Ā"  # stands for the end of a word where each byte is one character
_NEVER = np.int64(1) << 40
_SHORT = 24  # bytes of a word that is merged together with others

#: The text rules that this encoder follows, as tokenizer files state them.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def check_rules(spec: dict) -> None:
    """An error if a tokenizer file wants its texts prepared, split or merged in another way."""
    normal, split, model = spec["normalizer"] or {}, spec["pre_tokenizer"] or {}, spec["model"]
    steps = [{k: v for k, v in p.items() if k in ("type", "pattern", "behavior", "invert", "use_regex", "add_prefix_space")}
             for p in split.get("pretokenizers", [])]
    wanted = [{"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Removed", "invert": True},
              {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
    control = spec["added_tokens"]
    if (normal.get("normalizers") != NORMALIZERS or steps != wanted or model.get("end_of_word_suffix") != WORD_END or not plain
            or len(control) > len(CONTROL_CHARS)
            or any(t[k] for t in control for k in ("single_word", "lstrip", "rstrip", "normalized"))):
        raise ValueError("the tokenizer file has text rules that this encoder doesn't follow")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(shifted)}


class BpeRules:
    """A vocabulary's merges as arrays, ready to propose and verify encodings."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        check_rules(spec)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.control = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.control.values()]) + 1
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.merges = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        keys = (left << 32) | right
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], order.astype(np.int64)
        self._made = made
        self._rank = np.full(size + 1, -1, np.int64)
        self._rank[made] = np.arange(len(pairs))
        self._rank[size] = _NEVER
        self._rising = self._spines(size, made, right), self._spines(size, made, left)
        self._automaton(vocab, self._reachable(size, left, right, made))

    @staticmethod
    def _spines(size: int, made: np.ndarray, part: np.ndarray) -> np.ndarray:
        """For each token, the tokens that stood at one of its edges while it grew, then only ``size``."""
        grown: list[tuple[int, ...]] = [(k,) for k in range(size)]
        for token, edge in zip(made.tolist(), part.tolist()):
            grown[token] = (*grown[edge], token)
        out = np.full((size, max(map(len, grown)) + 1), size, np.int64)
        for k, row in enumerate(grown):
            out[k, : len(row)] = row
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray, whole: bool = True) -> np.ndarray:
        """Whether each a stays next to each b: no merge joins their edges while the two grow.

        With ``whole`` false, a merge of the two finished tokens is allowed.
        """
        ends, begins = self._rising
        right = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        i, j = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        while len(open_):
            x, y = a[open_], b[open_]
            joins = self.ranks(ends[x, i], begins[y, j])
            grow_a, grow_b = self._rank[ends[x, i + 1]], self._rank[begins[y, j + 1]]
            done = (grow_a == _NEVER) & (grow_b == _NEVER)
            # of equal merges, the leftmost comes first
            crossed = (joins < _NEVER) & (joins < grow_a) & (joins <= grow_b) & (whole | ~done)
            right[open_[crossed]] = False
            a_first = grow_a <= grow_b
            stay = ~(done | crossed)
            i, j, open_ = (i + a_first)[stay], (j + ~a_first)[stay], open_[stay]
        return right

    def _reachable(self, size: int, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> np.ndarray:
        """Tokens that merging their own characters gives; others never occur."""
        out = np.ones(size, bool)
        for token, a, b, fine in zip(made, left, right, self.compatible(left, right, whole=False)):
            out[token] = fine and out[a] and out[b]
        return out

    def _automaton(self, vocab: dict[str, int], reachable: np.ndarray) -> None:
        self._bytes = byte_characters()
        self.search = ahocorasick.Automaton()
        self._length = np.zeros(len(self._rank), np.int64)
        self._symbols: dict[str, int] = {}
        for name, k in vocab.items():
            final = name.endswith(WORD_END) and len(name) > len(WORD_END)
            raw = "".join(chr(self._bytes[c]) for c in name.removesuffix(WORD_END * final)) + _END * final
            self._length[k] = len(raw)
            if len(raw) - final == 1:
                self._symbols[raw] = k
            if reachable[k]:
                self.search.add_word(raw, k)
        self.search.make_automaton()
        self._inner = np.array([self._symbols[chr(b)] for b in range(256)])
        self._final = np.array([self._symbols[chr(b) + _END] for b in range(256)])

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each a with each b, or a number above all ranks."""
        key = (a << 32) | b
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._key_ranks[at], _NEVER)

    def merge(self, raw: str) -> list[int]:
        """Exact encoding of one word (a character for each byte): the lowest-ranked merge first, leftmost on ties."""
        tokens = [self._symbols[c] for c in raw[:-1]] + [self._symbols[raw[-1] + _END]]
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue = [(*found, k) for k in range(len(tokens) - 1) if (found := self.merges.get((tokens[k], tokens[k + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, made, k = heapq.heappop(queue)
            n = after[k]
            if tokens[k] < 0 or n < 0 or self.merges.get((tokens[k], tokens[n]), (-1,))[0] != rank:
                continue  # one of the two has merged with another meanwhile
            tokens[k], tokens[n] = made, -1
            after[k] = after[n]
            if after[n] >= 0:
                before[after[n]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y >= 0 and (found := self.merges.get((tokens[x], tokens[y]))):
                    heapq.heappush(queue, (*found, x))
        return [t for t in tokens if t >= 0]

    def merge_all(self, raw: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge`` for many short words, one merge of every word at a time: ids in a row and their numbers."""
        size = np.array([len(r) for r in raw])
        width, column = int(size.max()), np.arange(int(size.max()))
        inside = column < size[:, None]
        tokens = np.full((len(raw), width + 1), -1, np.int64)
        chars = np.frombuffer("".join(raw).encode("latin-1"), np.uint8)
        tokens[:, :-1][inside] = self._inner[chars]
        tokens[np.arange(len(raw)), size - 1] = self._final[chars[np.cumsum(size) - 1]]
        out, counts = tokens.copy(), size.copy()
        joins = np.where(column + 1 < size[:, None], self.ranks(tokens[:, :-1], tokens[:, 1:]), _NEVER)
        word = np.arange(len(raw))
        while True:
            at = joins.argmin(1)
            rank = joins[np.arange(len(word)), at]
            done = rank == _NEVER
            out[word[done]] = tokens[done]
            word, at, rank, tokens, joins = (x[~done] for x in (word, at, rank, tokens, joins))
            if not len(word):
                return out[:, :-1][column < counts[:, None]], counts
            counts[word] -= 1
            row = np.arange(len(word))
            behind = column > at[:, None]
            tokens[:, :-1][behind] = tokens[:, 1:][behind]
            joins[:, :-1][behind[:, :-1]] = joins[:, 1:][behind[:, :-1]]
            tokens[row, at] = self._made[rank]
            joins[row, at] = np.where(at + 1 < counts[word], self.ranks(tokens[row, at], tokens[row, at + 1]), _NEVER)
            left = np.flatnonzero(at > 0)
            joins[left, at[left] - 1] = self.ranks(tokens[left, at[left] - 1], tokens[left, at[left]])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and each word's number of ids."""
        raw = [w.encode().decode("latin-1") for w in words]
        bounds = np.cumsum([0] + [len(r) + 1 for r in raw])
        found = np.array(list(self.search.iter_long(_END.join([*raw, ""]))), np.int64).reshape(-1, 2)
        last, tokens = found[:, 0], found[:, 1]
        word = np.searchsorted(bounds, last, "right") - 1
        covered = np.bincount(word, self._length[tokens], len(words))
        right = covered == np.diff(bounds)
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique((tokens[same] << 32) | tokens[same + 1], return_inverse=True)
        right[word[same[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]]]] = False
        counts = np.bincount(word, minlength=len(words))
        if right.all():
            return tokens, counts
        size = np.diff(bounds) - 1
        short, long = np.flatnonzero(~right & (size <= _SHORT)), np.flatnonzero(~right & (size > _SHORT))
        pieces, counts[short] = self.merge_all([raw[k] for k in short]) if len(short) else ([], 0)
        whole = [self.merge(raw[k]) for k in long]
        counts[long] = [len(x) for x in whole]
        out = np.empty(counts.sum(), np.int64)
        out[np.repeat(right, counts)] = tokens[right[word]]
        out[np.repeat(~right & (size <= _SHORT), counts)] = pieces
        out[np.repeat(~right & (size > _SHORT), counts)] = [t for x in whole for t in x]
        return out, counts


class WordTable:
    """Ids of the words met so far, by word hash. It starts anew beyond ``limit`` words, so its memory is bounded."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode_words, self.limit = encode_words, limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint16)

    def find(self, hashes: np.ndarray, word: Callable[[int], str]) -> np.ndarray:
        """Row of each distinct word; ``word`` gives the text of the k-th."""
        if len(self.keys) > self.limit:
            self.clear()
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        out = np.empty(len(hashes), np.int64)
        out[known] = self.rows[at[known]]
        if len(new := np.flatnonzero(~known)):
            ids, counts = self.encode_words([word(k) for k in new.tolist()])
            out[new] = rows = len(self.first) + np.arange(len(new))
            self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
            self.counts = np.append(self.counts, counts)
            self.ids = np.append(self.ids, ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32))
            order = np.argsort(hashes[new])
            self.keys = np.insert(self.keys, at[new][order], hashes[new][order])
            self.rows = np.insert(self.rows, at[new][order], rows[order])
        return out


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point as the tokenizer's own library sees it, whatever Unicode version it follows."""
    table = np.full(0x110000, OTHER, np.uint8)
    kinds = ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+"))
    splits = [(kind, pre_tokenizers.Split(Regex(pattern), "removed", invert=True)) for kind, pattern in kinds]
    for start in range(0, 0x110000, 1 << 11):  # the library takes much memory for each character
        if not 0xD800 <= start < 0xE000:
            some = "".join(map(chr, range(start, start + (1 << 11))))
            for kind, split in splits:
                for _, (a, b) in split.pre_tokenize_str(some):
                    table[start + a : start + b] = kind
    table[[ord(c) for c in CONTROL_CHARS]] = CONTROL
    return table


@functools.cache
def _unsure() -> np.ndarray:
    """Characters that Python's Unicode tables lack, and combining marks that an older library may not know."""
    old = unicodedata.ucd_3_2_0
    return np.array([unicodedata.category(c) == "Cn" or (unicodedata.combining(c) > 0 and old.category(c) == "Cn")
                     for c in map(chr, range(0x110000))])


def _is_unsure(text: str) -> bool:
    return bool(_unsure()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].any())


_LIBRARY = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def normalized(text: str) -> str:
    """Composed and in lower case, as the tokenizer's library does it; stand-ins of control tokens stay."""
    if text.isascii():
        return text.lower()
    if _is_unsure(text):
        parts = regex.split(f"([{CONTROL_CHARS}])", text)
        return "".join(p if p in CONTROL_CHARS else _LIBRARY.normalize_str(p) for p in parts)
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # lower() alone would end words with another sigma


def split(texts: list[str], control: dict[str, int]) -> tuple[Block, np.ndarray, np.ndarray]:
    """The texts as a block, with begin and end of each word that is encoded by itself."""
    ready = []
    for text in texts:
        for name, char in zip(control, CONTROL_CHARS):
            text = text.replace(name, char)
        ready.append(normalized(text))
    block = Block(ready, _classes())
    codes, kinds = block.codes, block.kinds
    new = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == DIGIT) | (kinds == CONTROL)
    # contractions: 's 't 'm 'd 're 've 'll, where the apostrophe begins a run
    mark = np.flatnonzero((codes == ord("'")) & new)
    if len(mark):
        one, two = (codes[np.minimum(mark + k, len(codes) - 1)] for k in (1, 2))
        length = np.where(np.isin(one, list(map(ord, "stmd"))), 1, 0)
        follows_e = np.isin(one, list(map(ord, "rv"))) & (two == ord("e"))
        length[follows_e | ((one == ord("l")) & (two == ord("l")))] = 2
        mark, length = mark[length > 0], length[length > 0]
        new[mark + 1] = False
        new[mark + 1 + length] = True
    edges = np.flatnonzero(new)
    word = kinds[edges] != SPACE
    return block, edges[word], np.append(edges[1:], len(codes))[word]


_GAP = regex.compile(r"[ \n]")


def encode_block(texts: list[str], table: WordTable, control: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row, and each text's number of ids."""
    block, begin, end = split(texts, control)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    codes, distinct = pd.factorize(block.hashes(begin, end))
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    rows = table.find(distinct, lambda k: block.text[begin[first[k]] : end[first[k]]])[codes]
    counts = table.counts[rows]
    ends = np.cumsum(counts)
    ids = table.ids[np.repeat(table.first[rows] - ends + counts, counts) + np.arange(ends[-1])]
    return ids, np.diff(np.append(0, ends)[block.by_text(begin)])


def encode_texts(texts: list[str], table: WordTable, control: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``encode_block``, but a single long text is encoded in parts that end before white space, to save memory."""
    if len(texts) != 1 or len(texts[0]) <= BLOCK_CHARS:
        return encode_block(texts, table, control)
    text, start, parts = texts[0], 0, []
    while start < len(text):
        gap = _GAP.search(text, start + BLOCK_CHARS)
        end = gap.start() if gap else len(text)
        parts.append(encode_block([text[start:end]], table, control)[0].astype(np.int32))
        start = end
    ids = np.concatenate(parts)
    return ids, np.array([len(ids)])


def with_control(encode_words: Callable, control: dict[str, int]) -> Callable:
    """Extend a word encoder to the stand-ins of control tokens."""
    ids = {char: k for char, k in zip(CONTROL_CHARS, control.values())}

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = [w for w in words if w not in ids]
        if len(plain) == len(words):
            return encode_words(words)
        tokens, counts = encode_words(plain) if plain else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        parts = iter(np.split(tokens, np.cumsum(counts)[:-1]) if plain else [])
        out = [np.array([ids[w]]) if w in ids else next(parts) for w in words]
        return np.concatenate(out), np.array([len(x) for x in out])

    return encode


def encoder(path: str) -> tuple[BpeRules, WordTable]:
    """Every task makes its own, so that Python workers don't hold these tables when they go on to other work."""
    rules = BpeRules(path)
    return rules, WordTable(with_control(rules.encode_words, rules.control))


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: the id column and ``ids`` (array<int>).

    Null and empty texts have no ids. Repeated rows stay as they are. Other columns of ``docs`` are not read, so their
    names cannot clash. ``tokenizer`` is a tokenizer file that every executor can open.
    """
    rows = docs.select(F.col(id_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, table = encoder(tokenizer)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in blocks(texts):
                ids, counts = encode_texts(texts[a:b], table, rules.control)
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("key")[a:b], lists], ["key", "ids"])

    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", id_column)


@functools.cache
def _names(path: str) -> pa.Array:
    """Name of every token by id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = [""] * (max(names.values()) + 1)
    for name, k in names.items():
        out[k] = name
    return pa.array(out)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the names of the tokens joined by single spaces, to the id column and ``ids``.

    Control tokens are kept. Null or empty ``ids`` give an empty text. An id outside the vocabulary is an error.
    """
    rows = encoded.select(
        F.col(id_column).alias("key"), F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids")
    )
    kind = encoded.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(tokenizer)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = part.column("ids")
                counts = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
                offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                words = pa.ListArray.from_arrays(offsets, names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), ids, pc.binary_join(words, " ")], ["key", "ids", "decoded"]
                )

    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", id_column)
