"""Near-duplicate documents by a forest of MinHash orders, confirmed on whole shingle sets.

Every distinct shingle set gets a signature of MinHash values for each of several trees. Within a tree,
sets that agree on the first values stand next to each other in the order of signatures, and the longer
the common prefix, the more alike they are. The candidates of a set are those in its region, the sets
that share a prefix with it. How long this prefix is adapts to the place: it starts at two values, and where
more than ``REGION_ROWS`` sets share it, it grows until each region is small enough. Sets stay in a
region only if their whole signature agrees well enough with another one there. A region is then compared in one task,
set against set over all their shingles, and yields links that connect each of its groups, not all pairs. Copies with
equal sets are reduced to one before.

Longer prefixes part some sets that are alike. So where many sets share two values, a second pass compares all of them
that the first one has not connected yet. Two sets with similarity s share two values in a tree with probability
s ** 2. At s = 0.8 and ten trees, 1 pair in 28,000 is missed, however crowded its place is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.components import connected_components
from memberlens.llm.tables import broadcast_if_small, read_table, row_key, stored

SHINGLE_WORDS = 4
PERCENT = 80
TREES = 10
#: Values of a tree's signature, and how many of them sets must share at least to be compared.
DEPTH = 8
FIRST_DEPTH = 2
#: Sets compared with each other in one region.
REGION_ROWS = 512

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 63, (TREES * DEPTH, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, (TREES * DEPTH, 1), np.uint64)


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct word shingles, ascending.

    Words are separated by ASCII white space, A-Z are lower-cased, and a text shorter than a shingle is
    one shingle. A text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    spans = zip([0, *ends[:len(words) - size].tolist()], (ends[size - 1:] - 1).tolist())
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans), np.uint64))


def signature(hashes: np.ndarray) -> bytes:
    """16 bits of each MinHash value, tree by tree.

    They come from the middle: the upper ones are close to zero in every minimum, so that unlike sets would often agree.
    """
    lowest = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(hashes, len(hashes) // 4096 + 1):
        if len(part):
            lowest = np.minimum(lowest, (part * _FACTORS + _SHIFTS).min(axis=1))
    return (lowest >> np.uint64(24)).astype("<u2").tobytes()


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row (see :func:`row_key`), n_shingles, set_id and signature of every row of ``docs``."""
    @F.pandas_udf("n_shingles long, set_id binary, signature binary")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        def described(text: bytes) -> tuple[int, bytes, bytes]:
            hashes = shingle_set(text, shingle_words)
            return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), signature(hashes)
        return pd.DataFrame(map(described, texts), columns=["n_shingles", "set_id", "signature"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", row_key().alias("row"), of_texts(text).alias("s")).select("doc_id", "row", "s.*")


def regions(signatures: DataFrame, max_rows: int = REGION_ROWS) -> tuple[DataFrame, DataFrame]:
    """(node, region): which sets are compared with each other, from (node, signature) rows; and the crowded regions.

    The latter, also (node, region), are those of more than ``max_rows`` sets that share the first values; see :func:`between_groups`.

    A region of more than ``max_rows`` sets that share a tree's whole signature, and so are nearly equal, is dealt into
    parts at random. The set with the smallest node is in every part and connects them, as do the other trees.
    """
    own = F.substring(F.col("signature"), F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * DEPTH))
    crowded = (signatures.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
               .select("node", "tree", own.alias("own")))
    found, first_crowded = [], None
    for depth in range(FIRST_DEPTH, DEPTH + 1):
        keyed = crowded.select("node", "tree", "own", F.xxhash64(
            "tree", F.lit(depth), F.substring("own", 1, 2 * depth)).alias("region"))
        sizes = keyed.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first")).where("n > 1")
        sized = stored(keyed.join(sizes, "region"), "regions")
        found.append(sized.where(F.col("n") <= max_rows).select("node", "region"))
        crowded = sized.where(F.col("n") > max_rows)
        first_crowded = first_crowded or crowded.select("node", "region")
        if crowded.isEmpty():
            return reduce(DataFrame.union, found), first_crowded
    parts = F.ceil(F.col("n") / max_rows).cast("int")
    part = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node", "tree"), parts).cast("int")))
    dealt = crowded.select("node", "region", F.explode(part).alias("part"))
    return reduce(DataFrame.union, found).union(dealt.select("node", F.xxhash64("region", "part"))), first_crowded


def between_groups(crowded: DataFrame, groups: DataFrame, max_rows: int = REGION_ROWS) -> DataFrame:
    """(node, region): regions of at most ``max_rows`` sets or so, in which every two sets of a crowded region meet
    that are in different groups.

    ``groups`` has node and root of the sets connected so far. The largest group of a crowded region is not compared with itself.
    """
    rooted = stored(crowded.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "crowded-regions")
    sizes = rooted.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("region").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("in_main"), F.sum("n").alias("n"))
    parts = lambda n: F.ceil(n * 2 / max_rows).cast("int")
    others = parts(F.col("n") - F.col("in_main"))
    dealt = rooted.join(sizes.where("n > in_main").withColumns({"others": others, "mains": parts(F.col("in_main"))}), "region")
    draw = lambda n: F.pmod(F.xxhash64("node", "region"), n).cast("int")
    part = F.when(F.col("root") == F.col("main"), F.col("others") + draw(F.col("mains"))).otherwise(draw(F.col("others")))
    met = F.when(F.col("root") == F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains"))
    return dealt.withColumn("part", part).select("node", "region", "part", F.explode(F.sequence(F.lit(0), met - 1)).alias("other")).select(
        "node", F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other")).alias("region"))


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, int]]:
    """Links (as indexes) that connect all sets whose intersection has ``percent`` % of their union or more."""
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    in_query = np.zeros(len(distinct), np.int64)
    left = np.arange(len(sets))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            in_query[codes[at]] = 1
            starts = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(in_query[np.concatenate([codes[i] for i in left])], starts)
            in_query[codes[at]] = 0
            near = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
            for other in left[near].tolist():
                queue.append(other)
                yield int(at), other
            left = left[~near]


def by_region(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Each region of batches sorted by region, with the values of each of ``columns``."""
    region, rows = None, []
    for batch in batches:
        for at, *row in zip(*(batch[c].to_pylist() for c in ("region", *columns))):
            if at != region and rows:
                yield region, *zip(*rows)
                rows = []
            region = at
            rows.append(row)
    if rows:
        yield region, *zip(*rows)


def number_rows(names: list[str], rows: Iterator[tuple[int, int]], size: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Pairs of numbers as batches of at most ``size`` rows."""
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part)], names)


def promising(placed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``placed`` (node, region, signature, root) that agree with one of another root in their region on most MinHash values.

    Two sets of exactly ``percent`` % are asked to agree on three quarters of the values to be expected, 4.5 standard
    deviations less, so one such pair in 300,000 is lost in a tree.

    Sets that are alike meet in most trees. Regions left with the same sets become one, so that these are fetched and compared once.
    """
    least = TREES * DEPTH * percent * 3 // 400

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int]]:
            for _, nodes, signatures, roots in by_region(batches, "node", "signature", "root"):
                values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(nodes), -1)
                roots = np.array(roots)
                left = sorted(node for node, own, root in zip(nodes, values, roots)
                              if ((values == own).sum(axis=1) >= least)[roots != root].any())
                same = xxhash.xxh64_intdigest(np.array(left, np.int64).tobytes()) - (1 << 63)
                yield from ((node, same) for node in left)
        yield from number_rows(["node", "region"], rows())

    return placed.repartition("region").sortWithinPartitions("region").mapInArrow(kept, "node long, region long").distinct()


def near_links(members: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(a, b): links between the nodes of ``members`` (node, region, text) that connect the groups of each region.

    Texts travel to the regions instead of their sets, which take several times the space and can't be compressed.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[int, int]]:
            for _, nodes, texts in by_region(batches, "node", "text"):
                if len(nodes) > 1:
                    for i, j in linked_sets([shingle_set(t, shingle_words) for t in texts], percent):
                        yield nodes[i], nodes[j]
        yield from number_rows(["a", "b"], rows())

    return members.repartition("region").sortWithinPartitions("region", "node").mapInArrow(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    region_rows: int = REGION_ROWS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``docs``.

    Documents are linked if the intersection of their shingle sets has ``percent`` % of the union or more. component_id
    is the smallest doc_id of the group, null if none there has one; kept marks rows that bear it. A missing text
    counts as empty; documents without words are in no group, not even with each other.
    """
    sets = stored(shingle_sets(docs, shingle_words), "shingle-sets")
    node = F.xxhash64("set_id").alias("node")
    distinct = stored(sets.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"), F.any_value("signature").alias("signature")),
        "distinct-sets").withColumn("node", node)
    signatures = distinct.select("node", "signature")

    def links_in(placed: DataFrame) -> DataFrame:
        placed = stored(promising(placed, percent), "placed")
        shown = stored(distinct.join(placed.select("node").distinct(), "node").select("node", F.col("first.row").alias("row")), "shown-sets")
        texts = docs.select(row_key().alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
        whole = texts.join(broadcast_if_small(shown), "row").dropDuplicates(["node"]).select("node", "text")
        return stored(near_links(whole.join(placed, "node"), shingle_words, percent), "near-links")

    placed, crowded = regions(signatures, region_rows)
    links = links_in(placed.join(signatures, "node").withColumn("root", F.col("node")))
    groups = connected_components(links)
    if not crowded.isEmpty():
        rooted = signatures.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        more = links_in(between_groups(crowded, groups, region_rows).join(rooted, "node"))
        groups = groups if more.isEmpty() else connected_components(links.union(more))
    linked = distinct.join(groups, "node")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    components = distinct.join(linked.join(smallest, "root").select("node", "smallest"), "node", "left").select(
        "set_id", F.coalesce("smallest", "first").alias("smallest"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("smallest.doc_id"))
    return sets.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's number of shingles, the smallest id of its near-duplicate group, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
