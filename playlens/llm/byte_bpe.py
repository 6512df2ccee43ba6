"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is split by a pattern and each match is encoded by itself.  Encoding walks along the
longest tokens found by an Aho-Corasick automaton (bytes are mapped to Latin-1, since it works
on strings) and steps back to shorter tokens where two neighbours could not have come out of
the merges side by side.  Whether a pair of tokens can is worked out once, by following the
merges on both sides of their border, and remembered.  The result equals that of applying the merges in rank order, in
time linear in the length of the match.

Texts are first cut before single spaces between words, where a match of the pattern always
begins.  Arrow finds the distinct words of many texts at once, and only these are encoded.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from playlens.llm.hashing import chunks

#: Contractions, words, numbers and symbols with at most one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words and token pairs remembered by a Python worker.
MEMORY = 800_000
#: Text bytes encoded together, and documents decoded together; they bound a worker's memory.
TEXT_BYTES, BATCH = 1 << 22, 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Neighbours(dict):
    """Whether the merges can leave two tokens side by side, for each pair asked for."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        super().__init__()
        self.ranks, self.tokens = ranks, tokens
        self.edges: tuple[dict[int, list[bytes]], dict[int, list[bytes]]] = ({}, {})

    def halves(self, data: bytes) -> list[bytes]:
        """The two parts whose merge makes this token."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            _, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: int, last: int) -> list[bytes]:
        """What stands at the token's first or last place while it is merged, from one byte on."""
        known = self.edges[last].get(token)
        if known is None:
            data = self.tokens[token]
            inner = [] if len(data) == 1 else self.edge(self.ranks[self.halves(data)[-last]], last)
            known = self.edges[last][token] = [*inner, data]
        return known

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MEMORY:
            self.clear()
        never = len(self.ranks)
        left, right = self.edge(pair[0], 1), self.edge(pair[1], 0)
        i = j = 0
        while True:
            across = self.ranks.get(left[i] + right[j], never)
            left_next = self.ranks[left[i + 1]] if i + 1 < len(left) else never
            right_next = self.ranks[right[j + 1]] if j + 1 < len(right) else never
            # Of merges with the same rank the leftmost comes first.
            if across < left_next and across <= right_next and across < never:
                known = False
                break
            if left_next == right_next == never:
                known = True
                break
            if left_next <= right_next:
                i += 1
            else:
                j += 1
        self[pair] = known
        return known


class _Prefixes(dict):
    """The tokens that begin a string, longest first, for each string that begins a token."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, data: bytes) -> list[int]:
        found = self[data] = [self.ranks[data[:n]] for n in range(len(data), 0, -1) if data[:n] in self.ranks]
        return found


class BytePairEncoder:
    """Encodes single matches of the split pattern."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.sizes.values())
        self.neighbours, self.prefixes = _Neighbours(ranks, self.tokens), _Prefixes(ranks)
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        text, sizes, neighbours, tries = data.decode("latin-1"), self.sizes, self.neighbours, self.prefixes
        # Mostly the longest tokens, taken from left to right, all fit together.
        out = [token for _, token in self.finder.iter_long(text)]
        fit = list(map(neighbours.__getitem__, zip(out, out[1:])))
        if all(fit) and sum(map(sizes.__getitem__, out)) == len(data):
            return out
        out = out[:fit.index(False) + 1] if False in fit else []
        at, dead = sum(map(sizes.__getitem__, out)), set()
        while at < len(data):
            reach = self.finder.longest_prefix(text[at:at + self.longest])
            for token in tries[data[at:at + reach]]:
                if at + sizes[token] not in dead and (not out or neighbours[out[-1], token]):
                    break
            else:
                # Nothing that begins here fits what is before: take back the last token.
                dead.add(at)
                at -= sizes[out.pop()]
                continue
            out.append(token)
            at += sizes[token]
        return out


class _Memo(dict):
    """Ids of each distinct word as little-endian 32-bit bytes."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder, self.matches = encoder, regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        matches = self.matches(word)
        if matches == [word]:
            ids = array("i", self.encoder.encode(word.encode())).tobytes()
        else:
            ids = b"".join(map(self.__getitem__, matches))
        # Frequent words come early, so those found once the memory is full are not kept.
        if len(word) <= 64 and len(self) < MEMORY:
            self[word] = ids
        return ids


#: The memory of this Python worker, which lasts from task to task, under its ranks' digest.
_known: dict[str, _Memo] = {}


def _memo(digest: str, ranks: Broadcast) -> _Memo:
    if digest not in _known:
        _known.clear()
        _known[digest] = _Memo(BytePairEncoder(ranks.value))
    return _known[digest]


#: ASCII bytes that are not white space, and first bytes of two-byte characters, none of which
#: is white space but for some that begin with C2.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[:128] = [not chr(c).isspace() for c in range(128)]
_TWO_BYTES = np.zeros(256, dtype=bool)
_TWO_BYTES[0xC3:0xE0] = True


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words with the space before each, and where each text's words begin.

    A cut is made before a space only if the characters on both sides are surely visible; what
    is left whole is parted by the pattern later.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    offsets = offsets - low
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    leads = _TWO_BYTES[data]
    ends = _VISIBLE[data]
    ends[1:] |= leads[:-1]
    begins[1:-2] |= (data[1:-1] == 32) & ends[:-2] & (_VISIBLE[data] | leads)[2:]
    at = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
    return words, np.searchsorted(at, offsets)


def _encoded(texts: pa.Array, memo: _Memo) -> pa.Array:
    """One list of ids per text."""
    words, starts = _words(texts)
    distinct = words.dictionary_encode()
    ids = [memo[word] for word in distinct.dictionary.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))
    lengths = np.diff(ends)[distinct.indices.to_numpy()]
    offsets = np.concatenate([[0], np.cumsum(lengths)])[starts]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lists.take(distinct.indices).flatten())


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its token ids (``ids``, array of int), without special tokens.

    A null or empty text gives an empty array.  Rows are encoded one by one, so repeated rows
    and ties need no rule, and an empty table gives an empty result.  Only the two named columns
    are looked at.  The rank table (under a megabyte) is sent to the executors.
    """
    table = read_ranks(ranks_path)
    digest = sha256(repr(table).encode()).hexdigest()
    ranks = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _memo(digest, ranks)
        for batch in batches:
            for rows in chunks(batch, size=TEXT_BYTES):
                yield pa.RecordBatch.from_arrays([rows.column(0), _encoded(rows.column(1), memo)], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and the bytes that the ids stand for (``decoded``); null ids give none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {rank: token for token, rank in ranks.value.items()}
        tokens = pa.array([known.get(rank) for rank in range(max(known) + 1)], pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                rows = batch.slice(start, BATCH)
                parts = tokens.take(rows.column(1).flatten())
                ends = np.concatenate([[0], np.cumsum(pa.compute.binary_length(parts).to_numpy())]).astype(np.int64)
                lengths = rows.column(1).value_lengths().fill_null(0).to_numpy()
                offsets = ends[np.concatenate([[0], np.cumsum(lengths)])]
                data = parts.buffers()[2] if len(parts) else pa.py_buffer(b"")
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), data])
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), texts.cast(pa.binary())], ["id", "ids", "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(id_col, ids_col).mapInArrow(run, f"id {kind}, ids array<int>, decoded binary")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))
