"""Documents whose word-shingle sets have a Jaccard similarity of at least a threshold.

Two sets that are that similar must share a token among the first few of each, whatever order
all tokens are put in, and must share a minimum number of them.  The join puts the tokens in
several orders.  A first look merges most groups of copies: documents that agree on the very
first token under many orders are compared with one of their number.  The groups so found then
stand as one candidate each, with the prefixes of all their documents.  Under every order in
turn, groups that share enough prefix tokens stay candidates, and only the pairs left after the
last order are compared in full, except documents whose bitmaps differ in more places than sets
so similar can.  No link is lost: neither filter ever drops a pair that reaches the threshold.
Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.components import connected_components, join_counted
from playlens.llm.hashing import chunks, mix, word_hashes
from playlens.session import stored

WORDS = 5
#: Similarity as a fraction of integers, so that sizes are compared exactly.
SIMILAR = (75, 100)
#: Orders whose first tokens make the first groups, and agreements needed to compare.
FIRST_TOKENS, AGREEING = 16, 3
#: Token orders that a candidate must pass.
ORDERS = 2
#: 64-bit words of a document's bitmap.
BITMAP_WORDS = 8
#: Tokens that so many documents hold come last in every order; at most so many tokens do.
FREQUENT, FREQUENT_TOKENS = 48, 1 << 18
#: Pairs of groups with more pairs of documents than this are first compared on one in ``FEW``.
LARGE_PRODUCT, FEW = 64, 16
#: Members of a group that are compared at once.
BLOCK = 256
#: Prefix tokens gathered before they are sent on, and about as many per range of tokens.
GATHERED, PER_RANGE = 1 << 18, 1 << 19
#: Tokens of whole sets gathered before their holders are sent on, and bytes of text for each.
COUNTED, BYTES_PER_TOKEN = 1 << 20, 6
#: Documents sharing one token that are paired in one task; a token of more goes to several.
PAIRED = 1024

_FACTORS = mix(np.arange(1, 64, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin.

    Words are split at ASCII white space, with A-Z as a-z.  A text with fewer than ``WORDS``
    words has one shingle of all of them; one without words has none.
    """
    words, at = word_hashes(texts, fold_case=True)
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(texts)), counts)
    n = max(0, len(words) - WORDS + 1)
    windows = np.zeros(n, dtype=np.uint64)
    for k in range(WORDS if n else 0):
        windows += words[k:k + n] * _FACTORS[k]
    whole = owner[:n] == owner[WORDS - 1:] if n else np.zeros(0, dtype=bool)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    single = np.zeros(len(short), dtype=np.uint64)
    for k in range(WORDS - 1):
        has = counts[short] > k
        single[has] += words[at[short[has]] + k] * _FACTORS[WORDS + k]
    values = np.concatenate([mix(windows[whole]), mix(single)])
    owner = np.concatenate([owner[:n][whole], short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        values, owner = values[order], owner[order]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(ends, ends[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.concatenate([[0], np.cumsum(fresh)])[ends]


def _lists(columns: np.ndarray) -> pa.Array:
    """One list per column of a matrix."""
    flat = pa.array(np.ascontiguousarray(columns.T).reshape(-1).view(np.int64))
    return pa.FixedSizeListArray.from_arrays(flat, len(columns)).cast(pa.list_(pa.int64()))


class _Frequent:
    """Tokens that come last in every order, with how many documents hold each."""

    def __init__(self, tokens: np.ndarray, holders: np.ndarray) -> None:
        by = np.argsort(tokens)
        self.tokens, self.holders = tokens[by], holders[by]

    def among(self, values: np.ndarray) -> np.ndarray:
        """Which of ``values`` are frequent."""
        if not len(self.tokens):
            return np.zeros(len(values), dtype=bool)
        return self.tokens[np.minimum(np.searchsorted(self.tokens, values), len(self.tokens) - 1)] == values


def _profiles(docs: DataFrame, frequent: _Frequent) -> DataFrame:
    """Per document: set size, two hashes of the set, its first token under each order, a bitmap in
    which every token flips one bit, and the number of frequent tokens in its prefixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                tokens, at = shingle_sets(rows.column(1))
                size = np.diff(at)
                full, starts = size > 0, at[:-1][size > 0]
                sums = np.zeros((2 + FIRST_TOKENS, rows.num_rows), dtype=np.uint64)
                bits = np.zeros((BITMAP_WORDS, rows.num_rows), dtype=np.uint64)
                if len(starts):
                    sums[0, full] = np.add.reduceat(tokens, starts)
                    sums[1, full] = np.add.reduceat(mix(tokens), starts)
                    for k in range(FIRST_TOKENS):
                        sums[2 + k, full] = np.minimum.reduceat(tokens * _FACTORS[k], starts)
                    bit, word = np.uint64(1) << (tokens & np.uint64(63)), (tokens >> np.uint64(6)) % np.uint64(BITMAP_WORDS)
                    for k in range(BITMAP_WORDS):
                        bits[k, full] = np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), starts)
                rare = size - np.diff(np.concatenate([[0], np.cumsum(frequent.among(tokens))])[at])
                late = np.maximum(0, np.where(size > 0, _prefix_size(size), 0) - rare)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(size), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), _lists(sums[2:]), _lists(bits), pa.array(late)],
                    ["id", "size", "sum", "mixed", "first", "bits", "late"])

    return docs.mapInArrow(run, "id bigint, size bigint, sum bigint, mixed bigint, first array<bigint>, bits array<bigint>, late bigint")


def _likely_pairs(classes: DataFrame) -> DataFrame:
    """Each document with those that lead its first tokens under ``AGREEING`` orders or more.

    A first token is led by the smallest id that has it, so a document gets at most
    ``FIRST_TOKENS / AGREEING`` pairs, however many copies it has.
    """
    firsts = classes.select("id", F.posexplode("first").alias("order", "token"))
    leaders = firsts.groupBy("order", "token").agg(F.min("id").alias("leader"), F.count("id").alias("n")).where("n > 1").drop("n")
    agreed = firsts.join(leaders, ["order", "token"]).where("id != leader").groupBy("id", "leader").count()
    return agreed.where(F.col("count") >= AGREEING).select(F.col("id").alias("a"), F.col("leader").alias("b"))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents that reach the similarity, from their texts."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    texts = join_counted(docs, ids, "id")
    both = (join_counted(texts, pairs.select(F.col("a").alias("id"), "b"), "id")
            .select(F.col("id").alias("a"), F.col("text").alias("text_a"), "b")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "text_a", "b", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch):
                # Neighbouring rows often share the second text.
                second = rows.column(2).to_numpy()
                new = np.flatnonzero(np.concatenate([[True], second[1:] != second[:-1]]))
                which = np.cumsum(np.concatenate([[True], second[1:] != second[:-1]])) - 1
                left, at = shingle_sets(rows.column(1))
                right, to = shingle_sets(rows.column(3).take(pa.array(new)))
                kept = []
                for i, j in enumerate(which):
                    a, b = left[at[i]:at[i + 1]], right[to[j]:to[j + 1]]
                    place = np.searchsorted(b, a)
                    common = int((b[np.minimum(place, len(b) - 1)] == a).sum()) if len(b) else 0
                    kept.append(common > 0 and SIMILAR[1] * common >= SIMILAR[0] * (len(a) + len(b) - common))
                yield rows.filter(pa.array(kept)).select(["a", "b"])

    return both.mapInArrow(run, "a bigint, b bigint")


def _planes(values: np.ndarray) -> bytes:
    """Eight-byte values with their first bytes together, then their second, and so on; this
    is what makes small or sorted values compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _frequent_tokens(docs: DataFrame) -> _Frequent:
    """The tokens that the most documents hold, and how many hold each, counted over all documents.

    They only shape the orders and the spread over tasks, so any number of them is right.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(64, size // (BYTES_PER_TOKEN * PER_RANGE))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        gathered = 0

        def send() -> pa.RecordBatch:
            tokens, holders = np.unique(np.concatenate(found), return_counts=True)
            cuts = np.searchsorted((tokens >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1, dtype=np.uint64))
            filled = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays(
                [pa.array([r for r, _, _ in filled], pa.int32()),
                 pa.array([_planes(np.diff(tokens[a:b], prepend=np.uint64(0))) for _, a, b in filled], pa.binary()),
                 pa.array([_planes(holders[a:b]) for _, a, b in filled], pa.binary())],
                ["range", "steps", "holders"])

        for batch in batches:
            for rows in chunks(batch):
                found.append(shingle_sets(rows.column(1))[0])
                gathered += len(found[-1])
                if gathered >= COUNTED:
                    yield send()
                    found, gathered = [], 0
        if gathered:
            yield send()

    def count(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.cumsum(_from_planes(x.as_py(), np.uint64)) for x in table["steps"]])
        holders = np.concatenate([_from_planes(x.as_py(), np.int64) for x in table["holders"]])
        by = np.argsort(tokens)
        tokens, holders = tokens[by], holders[by]
        first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        held = np.add.reduceat(holders, first)
        many = held >= FREQUENT
        return pa.table({"token": tokens[first][many].view(np.int64), "holders": held[many]})

    counts = docs.mapInArrow(hold, "range int, steps binary, holders binary").groupBy("range").applyInArrow(count, "token bigint, holders bigint")
    rows = counts.orderBy(F.desc("holders"), "token").limit(FREQUENT_TOKENS).collect()
    tokens, holders = (np.array([r[c] for r in rows], dtype=np.int64) for c in ("token", "holders"))
    return _Frequent(tokens.view(np.uint64), holders)


def _prefix_size(size):
    """Tokens of which a similar set must hold one."""
    return size - -(-SIMILAR[0] * size // SIMILAR[1]) + 1


def _short_prefix_size(size):
    """Tokens of which the prefix of a similar set that is no smaller must hold one."""
    return size - -(-2 * SIMILAR[0] * size // (SIMILAR[0] + SIMILAR[1])) + 1


def _needed(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
    """Prefix tokens that groups of sets of these sizes must share to hold a similar pair.

    Sets of sizes s and l with s <= l and similarity t share t (s + l) / (1 + t) tokens, of which
    at most t l lie beyond the prefix.
    """
    t = SIMILAR[0] / SIMILAR[1]
    return t / (1 + t) * np.minimum(low_a, low_b) - (t - t / (1 + t)) * np.maximum(high_a, high_b) - 1e-6


#: What a sent token tells: it is frequent, is in the short prefix, and is where its group belongs.
LATE, SHORT, HOME = 1, 2, 4


def _over_blocks(sent: np.ndarray, hot: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """``sent`` (columns token, part, sizes and what it tells), with ``hot`` tokens dealt to blocks.

    A group goes to one block, its home, and those that hold the token in the short prefix to all;
    a block counts as a token of its own.
    """
    if not len(hot):
        return sent
    token, part, _, tells = sent
    at = np.minimum(np.searchsorted(hot, token), len(hot) - 1)
    n = np.where(hot[at] == token, blocks[at], 1)
    copies = np.where((tells & np.uint64(SHORT)) > 0, n, 1)
    row = np.repeat(np.arange(len(n)), copies)
    home = mix(part) % n.astype(np.uint64)
    block = np.where(copies[row] > 1, (np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)).astype(np.uint64), home[row])
    sent = sent[:, row]
    sent[3] = np.where(block == home[row], sent[3], sent[3] & ~np.uint64(HOME))
    sent[0] = np.where(n[row] > 1, mix(sent[0] + mix(block + np.uint64(1))), sent[0])
    return sent


def _fresh(sent: np.ndarray) -> np.ndarray:
    """``sent`` in order of token and group, each once, in the short prefix if any row is."""
    sent = sent[:, np.lexsort((~sent[3], sent[1], sent[0]))]
    return sent[:, np.concatenate([[True], (sent[0, 1:] != sent[0, :-1]) | (sent[1, 1:] != sent[1, :-1])])]


def _sharing_groups(docs: DataFrame, frequent: _Frequent, order: int, tokens: int) -> DataFrame:
    """Pairs of groups (``a`` < ``b``) that share a prefix token under one order, with the number of
    those that are not frequent (``shared``) and of all that they must share (``needed``).

    ``docs`` has ``id``, ``text``, ``part`` (the group) and ``sizes`` (the group's smallest and
    largest set).  A token is sent once per group and gathered batch, so a group's size does not
    matter.  A frequent token pairs two groups only if it is in the short prefix of one: the first
    token that two similar sets share always is.
    """
    factor = _FACTORS[FIRST_TOKENS + order]
    ranges = max(64, tokens // PER_RANGE)
    # A prefix holds small values; mixed anew they spread evenly over the ranges.
    many = frequent.holders > PAIRED
    hot = _Frequent(mix(frequent.tokens[many] * factor), -(-frequent.holders[many] // PAIRED))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        owners: list[tuple[int, int, int, int, int]] = []
        gathered = 0

        def send() -> pa.RecordBatch:
            part, sizes, *lengths = np.array(owners, dtype=np.int64).T
            row = np.repeat(np.arange(len(part)), sum(lengths))
            tells = np.repeat(np.tile(np.array([SHORT | HOME, LATE | SHORT | HOME, LATE | HOME], dtype=np.uint64), len(part)), np.stack(lengths, axis=1).reshape(-1))
            sent = np.stack([mix(np.concatenate(found)), part[row].view(np.uint64), sizes[row].view(np.uint64), tells])
            sent = _over_blocks(_fresh(sent), hot.tokens, hot.holders)
            place = (sent[0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            by = np.argsort(place, kind="stable")
            sent, cuts = sent[:, by], np.searchsorted(place[by], np.arange(ranges + 1, dtype=np.uint64))
            filled = [(r, a, b) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            return pa.RecordBatch.from_arrays(
                [pa.array([r for r, _, _ in filled], pa.int32()), *(pa.array([_planes(column[a:b]) for _, a, b in filled], pa.binary()) for column in sent)],
                ["range", "tokens", "parts", "sizes", "tells"])

        for batch in batches:
            for rows in chunks(batch):
                values, at = shingle_sets(rows.column(1))
                late = frequent.among(values)
                values = values * factor
                for a, b, part, sizes in zip(at, at[1:], rows.column(2).to_pylist(), rows.column(3).to_pylist()):
                    size = int(b - a)
                    n = _prefix_size(size) if size else 0
                    early = values[a:b][~late[a:b]]
                    early = np.partition(early, n - 1)[:n] if 0 < n < len(early) else early[:n]
                    rest = np.sort(values[a:b][late[a:b]])[:n - len(early)] if len(early) < n else early[:0]
                    short = min(len(rest), max(0, _short_prefix_size(size) - len(early)))
                    found += [early, rest]
                    owners.append((part, sizes, len(early), short, len(rest) - short))
                    gathered += n
                if gathered >= GATHERED:
                    yield send()
                    found, owners, gathered = [], [], 0
        if gathered:
            yield send()

    def share(table: pa.Table) -> pa.Table:
        sent = _fresh(np.stack([np.concatenate([_from_planes(x.as_py(), np.uint64) for x in table[c]]) for c in ("tokens", "parts", "sizes", "tells")]))
        token, tells = sent[0], sent[3]
        names, one, part = np.unique(sent[1].view(np.int64), return_index=True, return_inverse=True)
        sizes = sent[2, one].view(np.int64)
        low, high = sizes >> 32, sizes & 0xFFFFFFFF
        late, short, home = ((tells & np.uint64(bit)) > 0 for bit in (LATE, SHORT, HOME))
        starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        spread = np.diff(np.append(starts, len(token)))
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

        def count(i: np.ndarray, j: np.ndarray, weight: int) -> None:
            """Count the pairs of groups at these places, where their sizes let them be similar."""
            nonlocal keys, counts
            a, b = np.minimum(part[i], part[j]), np.maximum(part[i], part[j])
            alike = (a != b) & (SIMILAR[1] * high[a] >= SIMILAR[0] * low[b]) & (SIMILAR[1] * high[b] >= SIMILAR[0] * low[a])
            new, n = np.unique(a[alike] * len(names) + b[alike], return_counts=True)
            keys, inverse = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(inverse, weights=np.concatenate([counts, n * weight])).astype(np.int64)

        for size in np.unique(spread[spread > 1]):
            runs = starts[(spread == size) & ~late[starts]]
            for first in range(size - 1) if size > PAIRED else ():
                for run in runs:
                    count(np.full(size - 1 - first, run + first), np.arange(run + first + 1, run + size), 1)
            if size <= PAIRED:
                i, j = np.triu_indices(size, 1)
                step = max(1, (1 << 21) // len(i))
                for k in range(0, len(runs), step):
                    at = runs[k:k + step, None]
                    count((at + i).reshape(-1), (at + j).reshape(-1), 1)
        several = spread > 1
        pending, held = [], 0
        for start, size in zip(starts[several & late[starts]], spread[several & late[starts]]):
            whole = np.arange(start, start + size)
            leading = whole[short[whole]]
            for i in leading:
                pending.append((np.full(size, i), whole) if home[i] else (np.full(int(home[whole].sum()), i), whole[home[whole]]))
                held += size
                if held > 1 << 20:
                    count(*(np.concatenate(side) for side in zip(*pending)), 0)
                    pending, held = [], 0
        if pending:
            count(*(np.concatenate(side) for side in zip(*pending)), 0)
        a, b = keys // len(names), keys % len(names)
        return pa.table({"a": names[a], "b": names[b], "shared": counts, "needed": _needed(low[a], high[a], low[b], high[b])})

    sent = docs.select("id", "text", "part", "sizes").mapInArrow(prefixes, "range int, tokens binary, parts binary, sizes binary, tells binary")
    shared = sent.groupBy("range").applyInArrow(share, "a bigint, b bigint, shared bigint, needed double")
    return shared.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))


def _remaining_groups(docs: DataFrame, members: DataFrame, frequent: _Frequent) -> tuple[DataFrame, DataFrame]:
    """Pairs of groups (``a``, ``b``) that no order rules out, and the members of these groups.

    ``members`` has ``id``, ``size``, ``late`` and ``part``; the result also has ``n``, the group's members.
    """
    sizes = members.groupBy("part").agg(F.shiftleft(F.min("size"), 32).bitwiseOR(F.max("size")).alias("sizes"), F.count("id").alias("n"), F.max("late").alias("late"))
    own, pairs = stored(members.drop("late").join(sizes.drop("late"), "part").select("part", "id", "size", "sizes", "n"), "group-sizes"), None
    late = stored(sizes.select("part", "late"), "frequent-in-prefix")
    for order in range(ORDERS):
        tokens = own.agg(F.sum("size")).first()[0] or 0
        found = _sharing_groups(join_counted(docs, own.select("id", "part", "sizes"), "id"), frequent, order, tokens // 4)
        # Of the tokens they must share, only as many as both prefixes hold can be frequent ones.
        found = (found.join(late.toDF("a", "late_a"), "a").join(late.toDF("b", "late_b"), "b")
                 .where(F.col("shared") + F.least("late_a", "late_b") >= F.col("needed")).select("a", "b"))
        pairs = stored(found if pairs is None else found.join(pairs, ["a", "b"]), "candidates")
        left = pairs.select(F.explode(F.array("a", "b")).alias("part")).distinct()
        own = stored(own.join(left, "part", "left_semi"), "candidate-members")
    return pairs, own


def _alike(size_a, size_b, differing):
    """Whether sets of these sizes can be similar if their bitmaps differ in so many places.

    Only tokens that one of two sets lacks can make their bitmaps differ, one bit each.
    """
    return ((SIMILAR[1] * size_a >= SIMILAR[0] * size_b) & (SIMILAR[1] * size_b >= SIMILAR[0] * size_a)
            & (differing * (SIMILAR[1] + SIMILAR[0]) <= (size_a + size_b) * (SIMILAR[1] - SIMILAR[0])))


def _pairs_of_few(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of documents that can be similar, from pairs of small ``groups``."""
    a, b = (members.select(*(F.col(c).alias(f"{c}_{side}") for c in ("part", "id", "size", "bits"))) for side in "ab")
    differing = reduce(add, (F.bit_count(F.col("bits_a")[k].bitwiseXOR(F.col("bits_b")[k])) for k in range(BITMAP_WORDS)))
    return (groups.join(a, groups["a"] == a["part_a"]).join(b, (F.col("b") == F.col("part_b")) & _alike(F.col("size_a"), F.col("size_b"), differing))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def _pairs_of_many(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of documents that can be similar, from pairs of large ``groups``, block by block."""
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    blocks = members.groupBy("part", block.alias("block")).agg(F.collect_list(F.struct("id", "size", "bits")).alias("held"))
    blocks = stored(blocks.select("part", *(F.col(f"held.{c}").alias(c) for c in ("id", "size")), F.flatten("held.bits").alias("bits")), "member-blocks")
    a, b = (blocks.select(*(F.col(c).alias(f"{c}_{side}") for c in blocks.columns)) for side in "ab")
    meeting = groups.join(a, groups["a"] == a["part_a"]).join(b, F.col("b") == F.col("part_b")).select("id_a", "size_a", "bits_a", "id_b", "size_b", "bits_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                id_a, size_a, bits_a, id_b, size_b, bits_b = (c[row].values.to_numpy() for c in batch.columns)
                differing = np.bitwise_count(bits_a.reshape(-1, 1, BITMAP_WORDS) ^ bits_b.reshape(1, -1, BITMAP_WORDS)).sum(axis=2, dtype=np.int64)
                i, j = np.nonzero(_alike(size_a[:, None], size_b[None, :], differing))
                yield pa.RecordBatch.from_arrays([pa.array(id_a[i]), pa.array(id_b[j])], ["a", "b"])

    return meeting.mapInArrow(run, "a bigint, b bigint")


def group_near_duplicates(table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of shingles (``n_shingles``) and group (``component_id``).

    The group is the smallest id that links of the similarity lead to, or the document's own.
    Null, empty and blank texts have no shingles and link with nothing, as do rows with a null
    id.  Repeated rows are returned one by one; rows that share an id but not the text may share
    the group of either.
    An empty table gives an empty result.  Ids are integers; only the two named columns are
    looked at.
    """
    docs = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    frequent = _frequent_tokens(docs)
    profiles = stored(_profiles(docs, frequent), "profiles")
    filled = profiles.where("size > 0 AND id IS NOT NULL")
    key = ["size", "sum", "mixed"]
    classes = stored(filled.groupBy(*key).agg(F.min(F.struct("id", "first", "bits", "late")).alias("one")).select(*key, "one.*"), "shingle-classes")
    likely = stored(_likely_pairs(classes), "likely-pairs")
    first_links = stored(_linked(likely, docs), "first-links")
    groups = connected_components(first_links)
    members = stored(classes.select("id", "size", "late").join(groups, "id", "left")
                     .select(F.coalesce("component", "id").alias("part"), "id", "size", "late"), "members")
    pairs, members = _remaining_groups(docs, members, frequent)
    members = stored(join_counted(classes.select("id", "bits"), members, "id"), "compared-members")
    sizes = members.groupBy("part").agg(F.first("n").alias("n"))
    n_a, n_b = sizes.toDF("a", "n_a"), sizes.toDF("b", "n_b")
    pairs = stored(pairs.join(n_a, "a").join(n_b, "b"), "group-pairs")
    large = F.col("n_a") * F.col("n_b") > LARGE_PRODUCT
    possible = _pairs_of_few(pairs.where(~large), members).withColumn("first", F.lit(True))
    if not pairs.where(large).isEmpty():
        # Where a pair of groups has many pairs of documents, a few of them mostly show a link.
        few = F.pmod(F.xxhash64("a", "b"), F.lit(FEW)) == 0
        wanted = pairs.where(large).select(F.explode(F.array("a", "b")).alias("part")).distinct()
        possible = possible.union(_pairs_of_many(pairs.where(large), members.join(wanted, "part", "left_semi")).withColumn("first", few))
    possible, links = stored(possible, "document-pairs"), first_links
    for chosen in (F.col("first"), ~F.col("first")):
        a, b = groups.toDF("a", "group_a"), groups.toDF("b", "group_b")
        apart = (possible.where(chosen).select("a", "b").join(a, "a", "left").join(b, "b", "left")
                 .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
        found = stored(_linked(stored(apart, "pairs-apart"), docs), "more-links")
        if not found.isEmpty():
            links = links.union(found)
            groups = connected_components(links)
    known = stored(classes.select(*key, "id").join(groups, "id", "left")
                   .select(*key, F.coalesce("component", "id").alias("component")), "class-groups")
    return profiles.join(known, key, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
