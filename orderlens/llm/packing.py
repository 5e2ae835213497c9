"""Packing documents into training sequences of a fixed length.

Documents are tokenized once and cut every ``capacity`` ids: a full piece is a
sequence of its own. What remains of each document is packed by first-fit
decreasing, apart in randomised groups of documents, so that no task ever
needs the lengths of all of them. A tournament tree over the free room of a
group's sequences finds the first one that has room for a piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tokenizing import PieceMemo, read_definition, worker_memo
from orderlens.llm.words import small_batches

#: Documents per group on average: their last pieces lie in one task's memory.
GROUP_DOCUMENTS = 8192

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("group", pa.int64())])
_PACKED = pa.schema([*list(_PIECES)[:5], ("sequence_id", pa.int64()), ("offset", pa.int64())])


def first_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each size, in the order given: the first with room for it.

    ``room`` is a tournament tree: its leaves are the bins' free room and each
    inner node holds the larger of its two children.
    """
    sizes = list(sizes)
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins.append(node - leaves)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_pieces(sizes: list[int], capacity: int, slack: int) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces of at most ``capacity`` ids, longest first.

    Returns (piece, first id in it, length, sequence, offset). Sequences that
    first-fit leaves more than ``slack`` ids short are laid end to end and cut
    anew, so at most one sequence has much padding, whatever the sizes are.
    """
    bins: dict[int, list[int]] = {}
    for piece, b in enumerate(first_fit(sizes, capacity)):
        bins.setdefault(b, []).append(piece)
    places, loose, sequence = [], [], 0
    for pieces in bins.values():
        if sum(sizes[p] for p in pieces) < capacity - slack:
            loose += pieces
            continue
        offset = 0
        for p in pieces:
            places.append((p, 0, sizes[p], sequence, offset))
            offset += sizes[p]
        sequence += 1
    offset = 0
    for p in loose:
        first = 0
        while first < sizes[p]:
            length = min(sizes[p] - first, capacity - offset)
            places.append((p, first, length, sequence, offset))
            first, offset = first + length, offset + length
            if offset == capacity:
                sequence, offset = sequence + 1, 0
    return places


def _word_ids(definition: str) -> PieceMemo:
    return PieceMemo(definition, lambda ids: pack(f"<{len(ids)}I", *ids), b"".join)


def _pack_group(group: int, sequences: int, held: list[pa.RecordBatch], capacity: int,
                slack: int) -> pa.RecordBatch:
    """The last pieces of a group's documents, packed after its full sequences."""
    rows = pa.Table.from_batches(held).to_pydict()
    ids, starts = rows["ids"], rows["start"]
    places = pack_pieces(rows["length"], capacity, slack)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip((
        [rows["doc_id"][p] for p, *_ in places],
        [starts[p] + first for p, first, *_ in places],
        [length for _, _, length, *_ in places],
        [ids[p][4 * first:4 * (first + length)] for p, first, length, *_ in places],
        [rows["doc_tokens"][p] for p, *_ in places],
        [(group << 32) + sequences + s for *_, s, _ in places],
        [offset for *_, offset in places]), _PACKED)], schema=_PACKED)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 2048,
                   slack: int = 32, seed: int = 11) -> DataFrame:
    """Cut and place every token of ``docs`` (doc_id, text) in a sequence.

    ``tokenizer_file`` names a tokenizer that drops white space between words.
    ``end_id`` closes each document; a null or empty text is that id alone.
    Returns a row per piece: doc_id, start (its document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset, without gaps from 0 in each sequence of at most ``capacity`` ids.
    The same seed gives the same sequences. Rows with a null or repeated
    doc_id are packed like others, other columns are ignored, and an empty
    table gives no sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = worker_memo(_word_ids, definition.value).__getitem__
        end = pack("<I", end_id)
        for batch in small_batches(batches, 1):
            columns: list[list] = [[] for _ in _PIECES]
            for doc_id, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                ids = b"".join([*map(ids_of, (text or "").encode().split()), end])
                total = len(ids) // 4
                for n, start in enumerate(range(0, total, capacity)):
                    piece = ids[4 * start:4 * (start + capacity)]
                    for column, value in zip(columns, (doc_id, start, len(piece) // 4, piece, total,
                                                       (key + n) % groups)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _PIECES)], schema=_PIECES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, full, held = None, 0, []
        for batch in batches:
            group, length = batch["group"].to_numpy(), batch["length"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if group[a] != current:
                    if held:
                        yield _pack_group(current, full, held, capacity, slack)
                    current, full, held = int(group[a]), 0, []
                whole = int(np.count_nonzero(length[a:b] == capacity))
                if whole:
                    sequences = (current << 32) + full + np.arange(whole)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.slice(a, whole).columns[:5], pa.array(sequences),
                         pa.array(np.zeros(whole, np.int64))], schema=_PACKED)
                full += whole
                if whole < b - a:
                    held.append(batch.slice(a + whole, b - a - whole))
        if held:
            yield _pack_group(current, full, held, capacity, slack)

    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    return (docs.select(F.col("doc_id").cast("bigint"), "text", key)
            .mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids binary, "
                             "doc_tokens bigint, group bigint")
            .repartition("group")
            .sortWithinPartitions("group", F.desc("length"), "doc_id", "start", "ids")
            .mapInArrow(place, "doc_id bigint, start bigint, length bigint, ids binary, "
                               "doc_tokens bigint, sequence_id bigint, offset bigint"))
