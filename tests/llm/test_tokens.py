"""Byte-level BPE and packing against the tokenizer libraries."""

import os
import random
import sys

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from playlens.llm import byte_bpe, packing


def _merged(ranks, data):
    """The merges applied one by one, lowest rank first."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_single_matches_encode_as_by_merging(tokenizers):
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_50k.tiktoken"))
    encoder, draw = byte_bpe.BytePairEncoder(ranks), random.Random(1)
    for _ in range(6000):
        letters = draw.choice(["ab", "a", "=-", "theandig", "theresionating ", "éèüß", "\U0001f600👍日本", "0123"])
        data = "".join(draw.choice(letters) for _ in range(draw.randint(1, 40))).encode()
        assert encoder.encode(data) == _merged(ranks, data) or data in ranks


def test_documents_round_trip(spark, odd_texts, no_texts, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = odd_texts.union(spark.createDataFrame([(8, "<|endoftext|> it's  2024!\r\n\n  x", "", 0, "")], odd_texts.schema))
    want = sorted((r.doc_id or 0, plain.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    got = sorted((r.doc_id or 0, r.ids, bytes(r.decoded)) for r in byte_bpe.decode(byte_bpe.encode(docs, path), path).collect())
    assert got == want
    assert byte_bpe.encode(no_texts, path).count() == 0


def test_pieces_cover_documents_and_fill_sequences(odd_texts, no_texts, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd_texts.coalesce(1), path, capacity=512).collect()
    want = sorted((r.doc_id or 0, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in odd_texts.dropDuplicates().collect())
    got = {}
    for p in sorted(pieces, key=lambda p: p.start):
        got.setdefault(p.doc_id or 0, {})[p.start] = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(p.ids) == 4 * p.length
    assert sorted((k, sum(v.values(), [])) for k, v in got.items()) == want
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 512 and sum(n < 512 for n in used.values()) <= 1
    assert packing.pack_documents(no_texts, path).count() == 0


def test_word_ids_are_those_of_the_whole_tokenizer_in_bounded_memory(tokenizers):
    with open(os.path.join(tokenizers, "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    assert packing.has_known_rules(source)
    words, tokenizer, draw = packing._WordIds(source, True), Tokenizer.from_str(source), random.Random(2)
    tokenizer.encode_special_tokens = True
    # Made-up words with contractions, marks, control characters and special tokens.
    odd = ["", "<|endoftext|>", "IT'S", "''s", "\tx\x0by", "\x1c", "e\u0301", "\u212a's"]
    odd += ["".join(draw.choices("aB'sStTreVEmdLl019_<|>\t.,-\x1c\x7fKké", k=draw.randint(1, 9))) for _ in range(5000)]
    for word in odd:
        assert words[word] == np.array(tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
    for i in range(400_000):
        words[f"w{i}"]
    assert sys.getsizeof(words) + sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in words.items()) < 45_000_000


def test_costs_are_balanced():
    draw = random.Random(4)
    lengths = [draw.randint(1, 3000) for _ in range(2000)]
    pieces = packing.assign(lengths, 4096)
    costs = {}
    for _, _, length, sequence in pieces:
        costs[sequence] = costs.get(sequence, 0) + packing.cost(length)
    assert len(costs) == -(-sum(lengths) // 4096)
    values = sorted(costs.values())
    assert values[-1] < 1.3 * values[len(values) // 2]
