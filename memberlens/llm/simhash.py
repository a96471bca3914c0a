"""Near-duplicate documents by SimHash, compared through bit planes.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of its word shingles.
Two documents are linked if their fingerprints differ in few bits; groups are connected through links.

Documents with equal fingerprints are first reduced to one row. Fingerprints that may be close then
meet in buckets: of ``radius + 2`` blocks of bits, two close fingerprints share at least two, so each
fingerprint goes into one bucket per pair of blocks. A bucket with very many members is cut into
cells in which every two of its parts meet. Inside a cell, bit k of all members forms one long
integer; a query's distances to all members grow together in carry-save counters, plane by plane, and
the comparison stops when all have passed the radius. A cell yields a spanning tree of each group it
finds, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.components import connected_components
from memberlens.llm.tables import free_name, read_table, row_key, stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Members of a bucket's part; a cell holds two parts at most.
PART_ROWS = 2048


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text over its word shingles, repeats included; 0 if it has no word.

    Words are separated by ASCII white space, A-Z are lower-cased, and a text shorter than a shingle
    is one shingle. A bit is set if it is set in over half of the shingles' XXH64 values.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = map(slice, [0, *ends], [e - 1 for e in ends[size - 1:]])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row (see :func:`row_key`) and fingerprint (bigint) of every row of ``docs``."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        found = [fingerprint(t or "", shingle_words) for t in texts]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return docs.select("doc_id", row_key().alias("row"), of_texts(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def near_members(planes: list[int], query: int, radius: int, among: int) -> int:
    """The members of a cell (as bits of an integer) within ``radius`` differing bits of ``query``.

    ``planes[k]`` has bit k of every member. The counters start so that they overflow beyond the radius.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [among if start >> k & 1 else 0 for k in range(width)]
    for k in range(0, 64, 2):
        first = planes[k] ^ among if query >> k & 1 else planes[k]
        second = planes[k + 1] ^ among if query >> k + 1 & 1 else planes[k + 1]
        if not width:
            among &= ~(first | second)
        else:
            half = counters[0] ^ first
            carry = counters[0] & first | half & second
            counters[0] = half ^ second
            for i in range(1, width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            among &= ~carry
        if not among:
            break
    return among


def linked_members(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links (as indexes) that connect each group of near fingerprints in a cell, and no more than needed."""
    bits = np.unpackbits(members.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rows = np.packbits(bits, axis=0, bitorder="little").T
    planes, values = [int.from_bytes(r.tobytes(), "little") for r in rows], members.tolist()
    left = (1 << len(values)) - 1
    while left:
        queue = [(left & -left).bit_length() - 1]
        left &= left - 1
        while queue and left:
            at = queue.pop()
            near = near_members([p & left for p in planes], values[at], radius, left)
            left &= ~near
            while near:
                other = (near & -near).bit_length() - 1
                near &= near - 1
                queue.append(other)
                yield at, other


def near_links(prints: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """(a, b): links that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    value = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(signed(x | y)))) for i, (x, y) in enumerate(combinations(blocks, 2))]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / part_rows).cast("int")
    split = placed.join(shared, "bucket").select(
        "fingerprint", "bucket", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint", F.lit("part")), parts).cast("int").alias("part"))
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part")))
    cells = split.select("fingerprint", "bucket", "part", F.explode(others).alias("other")).select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "fingerprint")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(cell: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            found: list[tuple[int, int]] = []
            starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1)) if len(cell) else []
            for low, high in zip(starts, [*starts[1:], len(cell)]):
                if high - low > 1:
                    found += [(low + i, low + j) for i, j in linked_members(values[low:high], radius)]
            at = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(values[at[:, i]].view(np.int64)) for i in (0, 1)], ["a", "b"])

        cell, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            yield compared(cell[:whole], values[:whole])
            cell, values = cell[whole:], values[whole:]
        yield compared(cell, values)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, row, fingerprint, component_id and keeper_row of every row of ``docs``.

    component_id is the smallest doc_id in the row's group, null if no row there has one. keeper_row
    tells which row (by :func:`row_key`) stands for the group: one with the smallest doc_id. Texts
    without words have fingerprint 0 and are linked like others.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    distinct = stored(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    linked = groups.join(distinct, "fingerprint")
    roots = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    smallest = linked.select("fingerprint", "root").join(roots, "root").select("fingerprint", "smallest")
    keepers = distinct.join(smallest, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("keeper"))
    return prints.join(keepers, "fingerprint").select(
        "doc_id", "row", "fingerprint", F.col("keeper.doc_id").alias("component_id"), F.col("keeper.row").alias("keeper_row"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, that of the smallest doc_id."""
    found = near_duplicates(docs, shingle_words, radius)
    keep = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("row") == F.col("keeper_row")))
    kept_id, kept_row = free_name(docs, "kept_id"), free_name(docs, "kept_row")
    keep = keep.select(F.col("doc_id").alias(kept_id), F.col("row").alias(kept_row)).distinct()
    return (docs.join(keep, (row_key() == F.col(kept_row)) & F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
