"""Compressing vectors to one byte per part, with codebooks fitted exactly.

Vectors are scaled to integers and cut into equal parts. Every distinct part
is stored once with its count, in lexicographic order, so each task holds a
trie of parts. Walking it depth first, the distances to all codebook entries
are accumulated one dimension at a time and shared by all parts below.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

#: A subtree with at most this many parts is finished as one matrix.
LEAVES = 512
#: Larger components count as this, so that distances and sums stay exact.
LARGEST = 2 ** 27


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance.

    ``parts`` is sorted lexicographically, one row each; ties go to the lower
    entry. A node of the trie is a range of rows with a common prefix.
    """
    codes = np.zeros(len(parts), np.int64)
    errors = np.zeros(len(parts), np.int64)
    stack = [(0, len(parts), 0, np.zeros(len(codebook), np.int64))]
    while stack:
        first, last, depth, shared = stack.pop()
        rest = parts[first:last, depth:]
        if len(rest) > LEAVES and rest.shape[1]:
            edges = [0, *(np.flatnonzero(np.diff(rest[:, 0])) + 1).tolist(), len(rest)]
            for a, b in zip(edges, edges[1:]):
                step = rest[a, 0] - codebook[:, depth]
                stack.append((first + a, first + b, depth + 1, shared + step * step))
            continue
        distances = np.repeat(shared[None], max(1, len(rest)) if rest.shape[1] else 1, 0)
        for d in range(rest.shape[1]):
            step = rest[:, d, None] - codebook[None, :, depth + d]
            distances += step * step
        codes[first:last] = distances.argmin(1)
        errors[first:last] = distances.min(1)
    return codes, errors


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def integer_parts(vectors: DataFrame, column: str, parts: int = 4, scale: int = 1024) -> DataFrame:
    """Add ``_parts``, the vector's parts as arrays of floor(scale * x).

    Rows whose vector is null, empty or holds null or non-finite components are
    dropped. Vectors must be equally long to share codebooks: those of another
    length than the first kept vec_id's are dropped too. A length that
    ``parts`` does not divide is filled up with zeros.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    first = kept.select("vec_id", F.size(column)).orderBy("vec_id", F.size(column)).first()
    length = first[1] if first else parts
    width = -(-length // parts)
    whole = F.transform(column, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("bigint"))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("bigint"), parts * width - length))
    return (kept.filter(F.size(column) == length).withColumn("_whole", filled)
            .withColumn("_parts", F.array(*[F.slice("_whole", 1 + p * width, width)
                                            for p in range(parts)]))
            .drop("_whole"))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> list[np.ndarray]:
    """One codebook per part position, from rows of ``integer_parts``.

    They start as the parts of the smallest vec_ids. Each round replaces every
    entry by the floored mean of the parts nearest to it; unused ones stay.
    An empty table gives codebooks without entries.
    """
    start = [r._parts for r in vectors.select("vec_id", "_parts")
             .orderBy("vec_id", "_parts").limit(entries).collect()]
    if not start:
        return [np.zeros((0, 1), np.int64)] * parts
    codebooks = [np.array([row[p] for row in start], np.int64) for p in range(parts)]
    width = codebooks[0].shape[1]
    checkpoint_dir(vectors.sparkSession)
    distinct = (vectors.select(F.posexplode("_parts").alias("position", "part"))
                .groupBy("position", "part").agg(F.count(F.lit(1)).alias("n"))
                .repartitionByRange("position", "part").sortWithinPartitions("position", "part")
                .checkpoint())

    def assigned(books: list[np.ndarray]):
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                positions, weights = batch["position"].to_numpy(), batch["n"].to_numpy()
                values = _matrix(batch["part"])
                for p in np.unique(positions):
                    here = positions == p
                    codes, _ = nearest_entries(values[here], books[p])
                    totals = np.zeros((len(books[p]), width + 1), np.int64)
                    np.add.at(totals, codes, np.column_stack([values[here], np.ones_like(codes)])
                              * weights[here, None])
                    used = np.flatnonzero(totals[:, width])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(used), p, np.int32)), pa.array(used),
                         *map(pa.array, totals[used].T.copy())],
                        names=["position", "entry", *(f"s{d}" for d in range(width)), "n"])
        return sums

    columns = [*(f"s{d}" for d in range(width)), "n"]
    schema = ", ".join(["position int, entry bigint", *(f"{c} bigint" for c in columns)])
    for _ in range(rounds):
        means = (distinct.mapInArrow(assigned(codebooks), schema).groupBy("position", "entry")
                 .agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns]))
        codebooks = [book.copy() for book in codebooks]
        for position, entry, *totals, n in means.collect():
            codebooks[position][entry] = [int(t) // int(n) for t in totals]
    return codebooks


def digest(codebooks: list[np.ndarray]) -> str:
    """Identifies codebooks: SHA-256 of all components as decimal text."""
    return sha256(",".join(str(x) for book in codebooks for x in book.ravel()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Add ``code`` (binary, one byte per part) and ``error``, the squared
    distance to the entries it names, to rows of ``integer_parts``.

    The columns come as vec_id, label, code and error.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.empty((len(batch), len(codebooks)), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for p, book in enumerate(codebooks):
                distinct, rows = np.unique(_matrix(batch[f"p{p}"]), axis=0, return_inverse=True)
                entry, error = nearest_entries(distinct, book)
                codes[:, p] = entry[rows.ravel()]
                errors += error[rows.ravel()]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"],
                 pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"])

    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                           *[F.get("_parts", F.lit(p)).alias(f"p{p}") for p in range(len(codebooks))])
            .mapInArrow(encode, "vec_id bigint, label bigint, code binary, error bigint"))
