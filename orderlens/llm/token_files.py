"""Token files: documents as token ids, entropy-coded and decodable in parallel.

Documents are range-partitioned by doc_id, tokenized, and written as segments
of a few million ids. Each row of the files is a segment with its documents'
ids and lengths, one frequency table and independent coded blocks, so any
segment, and any block in it, decodes without the others.
"""

from __future__ import annotations

from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import rans
from orderlens.llm.tokenizing import PieceMemo, read_definition, worker_memo
from orderlens.llm.words import small_batches

#: A segment is closed once it holds this many ids; it ends with a document.
SEGMENT_IDS = 64 * rans.BLOCK

SEGMENT_SCHEMA = (
    "part int, seq int, n_ids bigint, doc_ids array<bigint>, doc_lengths array<int>, "
    "symbols binary, freqs binary, "
    "blocks array<struct<n_ids:int, states:binary, words:binary, checksum:bigint>>")
_ARROW = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int32())),
    ("symbols", pa.binary()), ("freqs", pa.binary()),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("states", pa.binary()),
                                   ("words", pa.binary()), ("checksum", pa.int64())])))])

#: What the bytes of UTF-8 say about their character: an ASCII letter, other ASCII,
#: visible ASCII, a space, a line break, the start of what is surely no white space.
_LETTER, _OTHER, _VISIBLE, _SPACE, _BREAK, _SOLID = (1 << i for i in range(6))
_BYTES = np.array([
    _LETTER * (b < 128 and chr(b).isalpha()) | _OTHER * (b < 128 and not chr(b).isalpha())
    | _VISIBLE * (32 < b < 127) | _SPACE * (b == 32) | _BREAK * (b == 10)
    | _SOLID * (32 < b < 127 or 0xC3 <= b <= 0xE0 or 0xE4 <= b)
    for b in range(256)], np.uint8)


def _pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where to cut texts, joined as UTF-8, so that no token is cut: at their
    ``starts``, after a letter before anything else in ASCII, between a single line
    break and a letter, and before a space with something visible on either side."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        kinds = _BYTES[data]
        solid = np.append(kinds & _SOLID, np.uint8(0))
        solid[starts] = 0
        before, here = kinds[:-1], kinds[1:]
        cut[1:-1] = ((before & _LETTER != 0) & (here & _OTHER != 0)
                     | (here & _SPACE != 0) & (before & _VISIBLE | solid[2:] != 0))
        cut[2:-1] |= ((kinds[:-2] & _VISIBLE != 0) & (before[1:] & _BREAK != 0)
                      & (here[1:] & _LETTER != 0))
    cut[starts] = True
    return np.flatnonzero(cut)


def _id_memo(definition: str) -> PieceMemo:
    return PieceMemo(definition, lambda ids: pack(f"<{len(ids)}I", *ids), b"".join)


def encode_texts(memo: PieceMemo, texts: list[str | None]) -> list[bytes]:
    """The ids of each text. Texts are cut into words and what is between them,
    and each distinct piece among them is looked up once."""
    whole = {i: memo[t] for i, t in enumerate(texts) if t and any(s in t for s in memo.special)}
    column = pa.array(["" if i in whole else t or "" for i, t in enumerate(texts)], pa.large_string())
    _, ends, data = column.buffers()
    starts = np.frombuffer(ends, np.int64)[:len(texts) + 1]
    cuts = _pieces(np.frombuffer(data, np.uint8)[:starts[-1]], starts)
    found = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1,
                                  [None, pa.py_buffer(cuts), data]).dictionary_encode()
    ids = pa.array([memo[p] for p in found.dictionary.to_pylist()],
                   pa.large_binary()).take(found.indices)
    _, ends, data = ids.buffers()
    ends = np.frombuffer(ends, np.int64)[np.searchsorted(cuts, starts)].tolist()
    return [whole[i] if i in whole else data[a:b].to_pybytes()
            for i, (a, b) in enumerate(pairwise(ends))]


def _segment(part: int, seq: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    every = np.frombuffer(b"".join(ids), "<u4")
    symbols, freqs = rans.frequency_table(every)
    row = {"part": part, "seq": seq, "n_ids": len(every), "doc_ids": doc_ids,
           "doc_lengths": [len(x) // 4 for x in ids], "symbols": symbols.tobytes(),
           "freqs": freqs.tobytes(), "blocks": rans.encode(every, symbols, freqs)}
    return pa.RecordBatch.from_pylist([row], schema=_ARROW)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write it to ``path``.

    ``tokenizer_file`` names a byte-level BPE tokenizer. ``end_id`` closes each
    document; a null or empty text is that id alone. Rows with a null doc_id
    come first; repeated rows are kept. An empty table makes empty files.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        memo = worker_memo(_id_memo, definition.value)
        part, seq, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in small_batches(batches, 1):
            encoded = encode_texts(memo, batch.column(1).to_pylist())
            for key, own in zip(batch.column(0).to_pylist(), encoded):
                doc_ids.append(key)
                ids.append(own + end)
                size += len(ids[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(part, seq, doc_ids, ids)
                    seq, doc_ids, ids, size = seq + 1, [], [], 0
        if ids:
            yield _segment(part, seq, doc_ids, ids)

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(encode, SEGMENT_SCHEMA)
     .write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: doc_id, n_tokens, ids (binary, little-endian unsigned
    32-bit), with part, seq and first (its offset in the segment) as place."""

    def decode(batches):
        worker_memo.cache_clear()  # the worker has done its encoding; free the memory
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(row["blocks"], np.frombuffer(row["symbols"], "<u4"),
                                  np.frombuffer(row["freqs"], "<u4")).tobytes()
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                n = len(lengths)
                for at in range(0, n, 2000):
                    part = slice(at, at + 2000)
                    firsts = ends[part] - lengths[part]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][part], pa.int64()),
                        pa.array(lengths[part]),
                        pa.array([ids[4 * a:4 * b] for a, b in zip(firsts, ends[part])],
                                 pa.binary()),
                        pa.array(np.full(len(firsts), row["part"], np.int32)),
                        pa.array(np.full(len(firsts), row["seq"], np.int32)),
                        pa.array(firsts)],
                        names=["doc_id", "n_tokens", "ids", "part", "seq", "first"])

    return (spark.read.schema(SEGMENT_SCHEMA).parquet(path)
            .select("part", "seq", "doc_ids", "doc_lengths", "symbols", "freqs", "blocks")
            .mapInArrow(decode, "doc_id bigint, n_tokens bigint, ids binary, "
                                "part int, seq int, first bigint"))


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids before each segment: part, seq, ids_before.

    Windows run over one row per partition, and over the segments of one.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path).select("part", "seq", "n_ids")
    earlier = (Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select(
        "part", F.coalesce(F.sum("_ids").over(Window.orderBy("part").rowsBetween(*earlier)),
                           F.lit(0)).alias("_parts_before"))
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(*earlier)
    return (segments.withColumn("_inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)))
            .join(parts, "part")
            .select("part", "seq", (F.col("_parts_before") + F.col("_inside")).alias("ids_before")))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the decoded files: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 of its ids."""
    docs = read_token_files(spark, path).select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"), "part", "seq", "first")
    return (docs.join(segment_starts(spark, path), ["part", "seq"])
            .select("doc_id", (F.col("ids_before") + F.col("first")).alias("start"),
                    "n_tokens", "ids_crc32"))
