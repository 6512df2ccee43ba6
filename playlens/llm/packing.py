"""Documents packed into training sequences of equal length and nearly equal cost.

The cost of a document is estimated as linear plus quadratic in its tokens, the second part for
attention within the document.  Documents are taken in descending order, and each goes to the
sequence with the lowest cost so far among those that have room for it.  When none has, the
document is cut.  Packing runs within a window of documents of one partition, so nothing is
shuffled and a lost task repeats its own sequences only; at most one sequence in a window is
not full.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Tokens of a document at which attention costs as much as everything else (6 x model width).
QUADRATIC_FROM = 6 * 2048
#: Tokens packed together; bounds a worker's memory.
WINDOW = 1 << 22
#: Distinct words whose ids a Python worker remembers.
MEMORY = 1 << 18
_BATCH = 1024

#: Rules by which a tokenizer parts lower-cased text, and the same parts of an
#: ASCII word.
_KNOWN_RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


def has_known_rules(source: str) -> bool:
    """Whether the tokenizer parts text by ``_KNOWN_RULES``."""
    rules = json.loads(source)
    return all(rules.get(step) == known for step, known in _KNOWN_RULES.items())


class _WordIds(dict):
    """Ids of each distinct word as little-endian 32-bit bytes.

    The tokenizer drops white space and never joins what it parts, so a text's ids are those of
    its words in a row.  Where its rules for parting are known, ASCII words are parted here and
    only the parts are given to its model, which is much faster than the whole tokenizer.
    """

    def __init__(self, source: str, parted: bool):
        super().__init__()
        self.parted = parted
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if self.parted and word.isascii() and word.isprintable():
            found = [token.id for part in _PARTS.findall(word.lower()) for token in self.model.tokenize(part)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = np.array(found, dtype="<u4").tobytes()
        # Frequent words come early, so those found once the memory is full are not kept.
        if len(word) <= 64 and len(self) < MEMORY:
            self[word] = ids
        return ids


#: The memory of this Python worker, which lasts from task to task, under its model's digest.
_known: dict[str, _WordIds] = {}


def _word_ids(digest: str, model: Broadcast) -> _WordIds:
    if digest not in _known:
        _known.clear()
        _known[digest] = _WordIds(*model.value)
    return _known[digest]


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Estimated cost of a document of so many tokens within its sequence."""
    return tokens * (1 + tokens / QUADRATIC_FROM)


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for documents of the given lengths, in as few sequences as their sum allows.

    Returns pieces as (document, start, length, sequence); each document is covered exactly.
    """
    pieces, rest = [], []
    full = 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        pieces += [(doc, i * capacity, capacity, full + i) for i in range(whole)]
        full += whole
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    rest.sort(key=lambda r: (-r[0], r[1]))
    room = np.full(-(-sum(r[0] for r in rest) // capacity), capacity, dtype=np.int64)
    spent = np.zeros(len(room))
    for length, doc, start in rest:
        while length:
            fits = np.flatnonzero(room >= length)
            best = int(fits[np.argmin(spent[fits])]) if len(fits) else int(np.argmax(room))
            part = min(length, int(room[best]))
            pieces.append((doc, start, part, full + best))
            room[best] -= part
            spent[best] += cost(part)
            start, length = start + part, length - part
    return pieces


def _pack(docs: list[tuple[object, bytes]], id_type: pa.DataType, capacity: int, first_sequence: int) -> tuple[Iterator[pa.RecordBatch], int]:
    pieces = sorted(assign([len(ids) // 4 for _, ids in docs], capacity), key=lambda p: (p[3], p[0], p[1]))
    rows, used, last = [], 0, -1
    for doc, start, length, sequence in pieces:
        used = 0 if sequence != last else used
        key, ids = docs[doc]
        rows.append((key, start, length, len(ids) // 4, first_sequence + sequence, used, ids[4 * start:4 * (start + length)]))
        used, last = used + length, sequence
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [id_type, *[pa.int64()] * 5, pa.binary()]
    batches = (pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows[i:i + _BATCH]), types)], names)
               for i in range(0, len(rows), _BATCH))
    return batches, first_sequence + last + 1


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as pieces of sequences of at most ``capacity`` tokens.

    Returns per piece: id, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there, without gaps) and ``ids``
    (little-endian 32-bit).  Each document ends with ``end_id``, so a null or empty text is that
    one token.  Repeated rows are packed one by one, null ids are passed on, and an empty table
    gives an empty result.  Only the two named columns are looked at.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    digest = sha256(source.encode()).hexdigest()
    model = docs.sparkSession.sparkContext.broadcast((source, has_known_rules(source)))
    end = np.array([end_id], dtype="<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(digest, model)
        sequence = TaskContext.get().partitionId() << 32
        window, tokens = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, _BATCH):
                part = batch.slice(i, _BATCH)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = b"".join(map(words.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                    window.append((key, ids))
                    tokens += len(ids) // 4
                    if tokens >= WINDOW:
                        packed, sequence = _pack(window, part.column(0).type, capacity, sequence)
                        yield from packed
                        window, tokens = [], 0
        if window:
            yield from _pack(window, part.column(0).type, capacity, sequence)[0]

    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
