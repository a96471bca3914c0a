"""Token files: the ids of a text collection, entropy-coded, in order of document.

Format. A folder of Parquet files holds one row per group of about four million ids. A group has one
table of frequencies, shared by its blocks of 1,024 ids. Each block is an independent stream of a range
asymmetric numeral system: its row entry has the state from which decoding starts (a checkpoint), its
number of 32-bit words and the CRC-32 of its ids. Blocks are coded side by side, one id of each at a
time, so that NumPy handles thousands of streams at once; groups are decoded in parallel by Spark.

Documents are dealt to files by ranges of ``doc_id`` and sorted there, so ids lie in the order of the
documents. Each document ends with an end id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from memberlens.llm.pieces import PieceMemo
from memberlens.llm.tables import broadcast_if_small, read_table
from memberlens.session import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLOCK_IDS = 1024
GROUP_IDS = 1 << 22
#: Frequencies add up to 2**SCALE; a state stays within [2**31, 2**63) and sheds 32 bits at a time.
SCALE = 20
LOW = 1 << 31
WORD = np.uint64(32)
GROUP_SCHEMA = ("part int, first long, n_ids long, doc_ids array<bigint>, lengths array<int>, symbols array<int>, "
                "frequencies array<int>, states array<bigint>, n_words array<int>, checksums array<bigint>, words binary")


@dataclass
class Coded:
    """A group's frequency table and its blocks."""

    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    n_words: np.ndarray
    checksums: np.ndarray
    words: bytes


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive counts scaled to a sum of ``2**SCALE``, each at least 1."""
    scaled = np.maximum(1, counts * (1 << SCALE) // counts.sum())
    excess = int(scaled.sum()) - (1 << SCALE)
    order = np.argsort(-scaled)
    if excess <= 0:
        scaled[order[0]] -= excess
    else:  # rare ids were rounded up; take it back from the most frequent ones
        spare = np.cumsum(scaled[order] - 1)
        taken = np.diff(np.minimum(spare, excess), prepend=0)
        scaled[order] -= taken
    return scaled


def _checksums(ids: np.ndarray) -> np.ndarray:
    packed = memoryview(ids.astype("<u4").tobytes())
    return np.array([zlib.crc32(packed[i:i + 4 * BLOCK_IDS]) for i in range(0, len(packed), 4 * BLOCK_IDS)], np.int64)


def encode_group(ids: np.ndarray) -> Coded:
    """Codes a group of ids; at least one."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    frequencies = scaled_frequencies(counts[symbols])
    width, start = np.zeros((2, len(counts)), np.uint64)
    width[symbols], start[symbols] = frequencies, np.cumsum(frequencies) - frequencies
    blocks = -(-len(ids) // BLOCK_IDS)
    last = len(ids) - (blocks - 1) * BLOCK_IDS
    steps = np.ascontiguousarray(np.pad(ids, (0, BLOCK_IDS - last)).reshape(blocks, BLOCK_IDS).T)
    states = np.full(blocks, LOW, np.uint64)
    words, shed = np.zeros(steps.shape, np.uint32), np.zeros(steps.shape, bool)
    for t in range(BLOCK_IDS - 1, -1, -1):
        n = blocks if t < last else blocks - 1  # only the last block can be short
        x, f, c = states[:n], width[steps[t, :n]], start[steps[t, :n]]
        full = x >= f << np.uint64(63 - SCALE)
        words[t, :n], shed[t, :n] = x.astype(np.uint32), full
        x = np.where(full, x >> WORD, x)
        q = x // f
        states[:n] = (q << np.uint64(SCALE)) + (x - q * f) + c
    return Coded(symbols, frequencies, states.view(np.int64), shed.sum(axis=0), _checksums(ids),
                 words.T[shed.T].astype("<u4").tobytes())


def decode_group(coded: Coded, n_ids: int) -> np.ndarray:
    """The ids of a group; raises ValueError if a block's checksum doesn't hold."""
    by_slot = np.repeat(np.arange(len(coded.symbols)), coded.frequencies)
    width = coded.frequencies.astype(np.uint64)
    start = np.cumsum(width) - width
    states, blocks = coded.states.view(np.uint64).copy(), len(coded.states)
    last = n_ids - (blocks - 1) * BLOCK_IDS
    words = np.append(np.frombuffer(coded.words, "<u4"), np.uint32(0)).astype(np.uint64)
    at = np.cumsum(coded.n_words) - coded.n_words
    steps = np.zeros((BLOCK_IDS, blocks), np.uint32)
    for t in range(BLOCK_IDS):
        n = blocks if t < last else blocks - 1
        x = states[:n]
        slot = x & np.uint64((1 << SCALE) - 1)
        s = by_slot[slot]
        x = width[s] * (x >> np.uint64(SCALE)) + slot - start[s]
        low = x < np.uint64(LOW)
        states[:n] = np.where(low, x << WORD | words[np.minimum(at[:n], len(words) - 1)], x)
        at[:n] += low
        steps[t, :n] = coded.symbols[s]
    ids = steps.T.reshape(-1)[:n_ids]
    if (broken := np.flatnonzero(_checksums(ids) != coded.checksums)).size:
        raise ValueError(f"checksum mismatch in block {broken[0]} of a token group")
    return ids


@lru_cache(maxsize=2)
def memo_of(tokenizer_json: str) -> PieceMemo:
    """The tokenizer described by a JSON text, with its memo of pieces; a worker builds them once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cores are busy with other tasks
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
    return PieceMemo(lambda pieces: [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)], 1_000_000)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Writes the token ids of every row of ``docs`` to the folder ``path``.

    Rows without an id come first; rows that share an id follow each other by text.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, end = memo_of(tokenizer_json), np.array([end_id], np.uint32)
        part, first = TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                            ("symbols", pa.list_(pa.int32())), ("frequencies", pa.list_(pa.int32())),
                            ("states", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())),
                            ("checksums", pa.list_(pa.int64())), ("words", pa.binary())])
        doc_ids: list[int | None] = []
        found: list[np.ndarray] = []
        waiting = 0

        def group() -> pa.RecordBatch:
            ids = np.concatenate(found)
            coded = encode_group(ids)
            row = [part, first, len(ids), doc_ids, [len(i) for i in found], coded.symbols, coded.frequencies,
                   coded.states, coded.n_words, coded.checksums, coded.words]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), memo.ids_of(batch["text"].to_pylist())):
                doc_ids.append(doc_id)
                found.append(np.append(ids, end))
                waiting += len(found[-1])
                if waiting >= GROUP_IDS:
                    yield group()
                    first, doc_ids, found, waiting = first + waiting, [], [], 0
        if found:
            yield group()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(groups, GROUP_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and ``packed`` (ids as little-endian 32-bit numbers)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch[name][row]
                array = lambda name: value(name).values.to_numpy()
                n_ids, lengths = value("n_ids").as_py(), array("lengths").astype(np.int64)
                coded = Coded(array("symbols"), array("frequencies"), array("states"), array("n_words").astype(np.int64),
                              array("checksums"), value("words").as_py())
                packed = decode_group(coded, n_ids).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    value("doc_ids").values, pa.array(np.full(len(ends), value("part").as_py(), np.int32)),
                    pa.array(starts + value("first").as_py()), pa.array(lengths),
                    pa.array([packed[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "part", "start", "n_tokens", "packed"])

    files = spark.read.schema(GROUP_SCHEMA).parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", before.alias("before"))
    found = files.mapInArrow(documents, "doc_id long, part int, start long, n_tokens long, packed binary")
    return found.join(broadcast_if_small(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "packed")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents' token ids to files and reads them back: place, length and checksum per document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer_json)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("packed").alias("ids_crc32"))
