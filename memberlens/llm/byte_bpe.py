"""Byte-level BPE: texts to token ids and back, from a published table of ranks.

Lookup has two tiers. A minimal perfect hash finds pieces of text that are tokens as they stand, many
at a time. The others are merged from single bytes: adjacent pairs wait in a heap by rank, the bytes
form a linked list, and each merge touches only its neighbours. The tables are built on the
executors, once per worker, from the content of the rank file.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.pieces import PieceMemo
from memberlens.llm.tables import read_table

#: Where such vocabularies cut a text into pieces before any merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Token ids after which a worker hands on the documents done so far.
BATCH_IDS = 500_000
ALL_BITS = (1 << 64) - 1
FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def parse_ranks(rank_table: bytes) -> dict[bytes, int]:
    """A rank file's content: one token in base64 and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_table.splitlines())}


class PerfectHash:
    """A minimal perfect hash: n keys fill n slots, and a key's slot takes one displacement to find.

    Keys share buckets. Large buckets come first, each with a displacement that sends its keys to free
    slots; a bucket of one key names its slot directly, as a negative displacement.
    """

    def __init__(self, keys: list[bytes]):
        self.keys = np.empty(len(keys), object)
        self.keys[:] = keys
        hashes = self._hashes(self.keys).tolist()
        buckets: list[list[int]] = [[] for _ in keys]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.displacement = np.zeros(len(buckets), np.int64)
        self.slots = np.full(len(keys), -1, np.int64)
        free = set(range(len(keys)))
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            members, d = buckets[b], 0
            if len(members) == 1:
                places = [free.pop()]
                d = -places[0] - 1
            while len(members) > 1:
                places = [self._slot(hashes[i], d, len(keys)) for i in members]
                if len(set(places)) == len(places) and free.issuperset(places):
                    free.difference_update(places)
                    break
                d += 1
            if members:
                self.displacement[b] = d
                self.slots[places] = members

    @staticmethod
    def _hashes(keys: np.ndarray) -> np.ndarray:
        return pd.util.hash_array(keys, categorize=False)

    @staticmethod
    def _slot(h: int, d: int, n: int) -> int:
        return (((h ^ d * FACTORS[0] & ALL_BITS) * FACTORS[1] & ALL_BITS) >> 32) % n

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the list the hash was built from, -1 for others."""
        n, h = len(self.keys), self._hashes(keys)
        d = self.displacement[h % np.uint64(len(self.displacement))]
        mixed = (h ^ d.astype(np.uint64) * np.uint64(FACTORS[0])) * np.uint64(FACTORS[1]) >> np.uint64(32)
        found = self.slots[np.where(d < 0, -d - 1, (mixed % np.uint64(n)).astype(np.int64))]
        return np.where(self.keys[found] == keys, found, -1)


class ByteBpe:
    """Encoder and decoder for one table of ranks, in which every single byte is a token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.tokens = dict(zip(ranks.values(), ranks))
        self.whole = PerfectHash(list(ranks))
        self.ranks = list(ranks.values())
        self.of_byte = [ranks[bytes([b])] for b in range(256)]
        self.pairs = {(ranks[t[:i]], ranks[t[i:]]): r for t, r in ranks.items()
                      for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a piece: the adjacent pair of lowest rank, the leftmost of equals, merges until none is left."""
        rank_of, n = self.pairs.get, len(piece)
        ids, after, before = [self.of_byte[b] for b in piece], list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r << 32 | i for i, pair in enumerate(zip(ids, ids[1:])) if (r := rank_of(pair)) is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            rank, i = top >> 32, top & 0xFFFFFFFF
            j = after[i]
            if j == n or rank_of((ids[i], ids[j])) != rank:
                continue  # one of the two has merged with another neighbour meanwhile
            ids[i], ids[j], k = rank, -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if (r := rank_of((rank, ids[k]))) is not None:
                    heappush(heap, r << 32 | i)
            k = before[i]
            if k >= 0 and (r := rank_of((ids[k], rank))) is not None:
                heappush(heap, r << 32 | k)
        return [i for i in ids if i >= 0]

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        split = regex.compile(self.pattern).findall
        pieces = [[p.encode() for p in split(t)] for t in texts]
        distinct = list({p for row in pieces for p in row})
        keys = np.empty(len(distinct), object)
        keys[:] = distinct
        found = self.whole.find(keys).tolist() if distinct else []
        ids = {key: [self.ranks[at]] if at >= 0 else self.merged(key) for key, at in zip(distinct, found)}
        return [ids[row[0]] if len(row) == 1 else [i for p in row for i in ids[p]] for row in pieces]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder_of(rank_table: bytes) -> tuple[ByteBpe, PieceMemo]:
    """The encoder of a rank file's content, and its memo of pieces; a worker builds them once."""
    bpe = ByteBpe(parse_ranks(rank_table))
    return bpe, PieceMemo(bpe.encode_many)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ``ids`` and ``decoded`` (the bytes the ids stand for) of every row of ``docs``; a missing text counts as empty.

    One worker per task does both, and hands on a few documents at a time.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        table = file.read()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, memo = encoder_of(table)
        for batch in batches:
            ids, ends, first = array("i"), [0], 0
            for row, found in enumerate(memo.ids_of(t.as_py() for t in batch["text"]), 1):
                ids.frombytes(found.tobytes())
                ends.append(len(ids))
                if len(ids) >= BATCH_IDS or row == batch.num_rows:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
                    decoded = pa.array([bpe.decode(ids[a:b]) for a, b in pairwise(ends)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch["doc_id"][first:row], lists, decoded], ["doc_id", "ids", "decoded"])
                    ids, ends, first = array("i"), [0], row

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(tokens, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the text they decode to."""
    return tokenized(docs).select(
        "doc_id", *(["ids"] if keep_ids else []), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, source_dir, "documents"))
