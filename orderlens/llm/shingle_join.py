"""Near-duplicate classes: an exact Jaccard join of texts on word shingles.

1. Texts with equal shingle sets are one class from the start.
2. Sets as similar as asked share an element among the first few of each, in
   any fixed order of all shingles. Each class is listed under those elements,
   common shingles last, so that passages shared by many texts rarely serve.
3. Under each element, every set is compared with the least doc_id there only.
   That links groups of near copies in linear time.
4. Where an element still lists several unlinked classes, a signature tree
   finds the pairs left to compare: nodes hold the OR of their sets' bitmaps
   and their range of sizes, and a pair of nodes whose greatest possible
   overlap is too small is dropped with all pairs below it.

Every pair that may link two classes is compared on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import shingles, small_batches
from orderlens.operators.graph import connected_components
from orderlens.session import checkpoint_dir, scratch_path

#: Bits of the tree's bitmaps. A long text's own bitmap has more, at least two
#: per element, and is folded for the tree.
SIGNATURE_BITS = 1024
#: Common shingles are those in at least ``COMMON`` of about ``SAMPLED`` texts.
#: They only order the elements; links do not depend on them.
SAMPLED, COMMON = 10_000, 10
#: Up to so many ids (16 MB) are sent to every executor.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the shingles that many texts share (at most a tenth of
    the shingles of the sampled texts)."""
    share = SAMPLED / max(docs.count(), SAMPLED)

    def sets(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(shingles(text, width).view(np.int64))],
                                                 ["shingle"])

    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = (chosen.select("text").mapInArrow(sets, "shingle bigint")
            .groupBy("shingle").count().filter(F.col("count") >= COMMON).select("shingle"))
    return np.sort(np.array([r.shingle for r in rows.collect()], np.int64).view(np.uint64))


def _described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: its set's size, fingerprint and bitmap, and the elements it
    is listed under."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width))

    def describe(batches):
        frequent = common.value
        for batch in small_batches(batches, 1):
            out = []
            for text in batch.column(1).to_pylist():
                found = shingles(text, width)
                n = len(found)
                if not n:
                    out.append((0, None, None, []))
                    continue
                near = np.searchsorted(frequent, found)
                rare = frequent.take(near, mode="clip") != found if len(frequent) else found == found
                listed = n - -(-percent * n // 100) + 1
                first = np.concatenate([found[rare], found[~rare]])[:listed].copy()
                bits = np.zeros(max(SIGNATURE_BITS, 1 << (2 * n).bit_length()), bool)
                bits[found & np.uint64(len(bits) - 1)] = True
                out.append((n, blake2b(found.tobytes(), digest_size=16).digest(),
                            np.packbits(bits, bitorder="little").tobytes(), first.view(np.int64)))
            n, content, bits, first = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(content, pa.binary()),
                 pa.array(bits, pa.binary()), pa.array(first, pa.list_(pa.int64()))],
                ["doc_id", "n", "content", "bits", "first"])

    schema = "doc_id bigint, n bigint, content binary, bits binary, first array<bigint>"
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(describe, schema),
                  "shingle-sets")


def _links(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows (a, b) of ``pairs`` whose full sets are similar enough."""

    def sets(batches):
        for batch in small_batches(batches, 1):
            found = [shingles(t, width).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    if ids.count() <= BROADCAST_IDS:  # else the texts are shuffled
        ids = F.broadcast(ids)
    full = (docs.select(F.col("doc_id").cast("bigint"), "text").join(ids, "doc_id", "left_semi")
            .mapInArrow(sets, "doc_id bigint, shingles array<bigint>"))
    left, right = (full.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"_{c}"))
                   for c in "ab")
    both = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - F.col("_both")
    return stored(pairs.join(right, "b").join(left, "a").withColumn("_both", both)
                  .filter(100 * F.col("_both") >= percent * union).select("a", "b"), "links")


def _fold(bits: int, width: int, to: int) -> int:
    """A bitmap of ``width`` bits as one of ``to`` bits."""
    while width > to:
        width //= 2
        bits = (bits | bits >> width) & ((1 << width) - 1)
    return bits


def _may_overlap(a: dict, b: dict, percent: int) -> bool:
    """Whether two sets may be similar enough, by their own bitmaps.

    A bitmap hides the elements that share a bit with others, so two sets
    overlap by at most the bits they share and the lesser number hidden.
    """
    width = 8 * min(len(a["bits"]), len(b["bits"]))
    x, y = (_fold(int.from_bytes(r["bits"], "little"), 8 * len(r["bits"]), width) for r in (a, b))
    hidden = min(a["n"] - x.bit_count(), b["n"] - y.bit_count())
    return (100 + percent) * ((x & y).bit_count() + hidden) >= percent * (a["n"] + b["n"])


def tree_pairs(rows: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets of different classes that may be similar enough.

    ``rows`` are sorted by class and size and hold doc_id, n, class and bits. A
    node is (bits, least n, greatest n, greatest number hidden, class if all
    agree, row of a leaf, children).
    """
    level = []
    for r in rows:
        bits = _fold(int.from_bytes(r["bits"], "little"), 8 * len(r["bits"]), SIGNATURE_BITS)
        level.append((bits, r["n"], r["n"], r["n"] - bits.bit_count(), r["class"], r, ()))
    while len(level) > 1:
        level = [x[0] if len(x) == 1 else (
            x[0][0] | x[1][0], min(x[0][1], x[1][1]), max(x[0][2], x[1][2]), max(x[0][3], x[1][3]),
            x[0][4] if x[0][4] == x[1][4] else None, None, x)
            for x in (level[i:i + 2] for i in range(0, len(level), 2))]
    waiting = [(level[0], level[0])] if level else []
    while waiting:
        a, b = waiting.pop()
        if a[4] is not None and a[4] == b[4]:
            continue
        if a is b:
            left, right = a[6]
            waiting += [(left, left), (left, right), (right, right)]
            continue
        if 100 * a[2] < percent * b[1] or 100 * b[2] < percent * a[1]:
            continue
        if (100 + percent) * ((a[0] & b[0]).bit_count() + min(a[3], b[3])) < percent * (a[1] + b[1]):
            continue
        if not a[6] and not b[6]:
            if _may_overlap(a[5], b[5], percent):
                yield tuple(sorted((a[5]["doc_id"], b[5]["doc_id"])))
        elif not b[6] or a[6] and a[2] - a[1] >= b[2] - b[1]:
            waiting += [(x, b) for x in a[6]]
        else:
            waiting += [(a, x) for x in b[6]]


def _tree_search(lists: DataFrame, percent: int) -> DataFrame:
    """Run ``tree_pairs`` on the rows of each element: (a, b), distinct."""

    def rows_of(batches):
        for batch in batches:
            yield from batch.to_pylist()

    def search(batches):
        for _, rows in groupby(rows_of(batches), itemgetter("element")):
            pairs = list(tree_pairs(list(rows), percent))
            for at in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_pylist(
                    [{"a": a, "b": b} for a, b in pairs[at:at + 100_000]],
                    pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return (lists.repartition("element").sortWithinPartitions("element", "class", "n", "doc_id")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has doc_id and text. A set holds the distinct runs of ``width``
    words; a shorter text is one run; one without words (or null) has an empty
    set and is linked with nothing. Returns a row per row of ``docs``: doc_id,
    n_shingles and component_id, the least doc_id that links lead to. Rows that
    share a doc_id count as one document. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    sets = _described(docs, width, percent)
    classes = sets.filter("n > 0").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    single = (sets.filter("n > 0 and doc_id is not null").join(
        classes.withColumnRenamed("content", "_content"),
        (F.col("content") == F.col("_content")) & (F.col("doc_id") == F.col("first_id"))))

    def similar_size(n: Column, m: Column) -> Column:
        return 100 * F.least(n, m) >= percent * F.greatest(n, m)

    element = Window.partitionBy("element")
    lists = stored(
        single.select(F.explode("first").alias("element"), "doc_id", "n")
        .withColumn("_rows", F.count(F.lit(1)).over(element))
        .withColumn("least", F.min(F.struct("doc_id", "n")).over(element))
        .filter("_rows > 1").drop("_rows"), "shared-shingles")
    to_least = stored(lists.filter(
        (F.col("doc_id") != F.col("least.doc_id")) & similar_size(F.col("n"), F.col("least.n")))
        .select(F.col("least.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct(), "pairs")
    links = _links(docs, to_least, width, percent)

    linked = connected_components(links, "a", "b").select(
        F.col("node").alias("doc_id"), F.col("component").alias("_class"))
    unlinked = (lists.drop("least").join(linked, "doc_id", "left")
                .withColumn("class", F.coalesce("_class", "doc_id"))
                .withColumn("_mixed", F.min("class").over(element) != F.max("class").over(element))
                .withColumn("_members", F.bit_xor(F.xxhash64("doc_id")).over(element))
                .withColumn("_rows", F.count(F.lit(1)).over(element)).filter("_mixed"))
    # Elements of one passage list the same texts; one of them will do.
    same_members = Window.partitionBy("_members", "_rows")
    unlinked = unlinked.withColumn("_one", F.min("element").over(same_members)).filter(
        "element = _one")
    pairs = _tree_search(
        unlinked.select("element", "doc_id", "n", "class")
        .join(single.select("doc_id", "bits").dropDuplicates(["doc_id"]), "doc_id"), percent)
    more = _links(docs, stored(pairs.join(to_least, ["a", "b"], "left_anti"), "pairs"), width, percent)
    if not more.isEmpty():
        linked = connected_components(links.union(more), "a", "b").select(
            F.col("node").alias("doc_id"), F.col("component").alias("_class"))

    return (sets.select("doc_id", "n", "content").join(classes, "content", "left")
            .join(linked.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("_class", "first_id", "doc_id").alias("component_id")))
