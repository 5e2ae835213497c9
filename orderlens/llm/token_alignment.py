"""Aligning the tokens of two tokenizers on the bytes they cover.

Texts are tokenized by a byte-level BPE (A) and by a sentencepiece model (B).
Each batch is one Arrow table per tokenizer: token lists are flattened with
their parent indices, a cumulative sum per document gives the byte where each
token ends, and a hash join on (document, end) finds the places where both
tokenizers end a token. There a document's tokens are cut into groups, and the
two tokens that end there are linked.

Of two linked tokens the shorter one is a suffix of the longer one. So the
number of different linked pairs is bounded by the bytes of both vocabularies
(under a million), whatever the corpus holds, and their counts can be sent to
every task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from orderlens.llm.tokenizing import (BYTE_LEVEL, PLAIN, byte_symbols, read_definition,
                                      worker_memo)
from orderlens.llm.words import small_batches

#: Words in a worker's memory, twice: about 250 bytes each.
REMEMBERED = 200_000
#: Bytes of text aligned at a time; each takes about 100 bytes of memory.
BATCH_BYTES = 400_000

#: No token of either tokenizer crosses the start of a space after another
#: character than white space.
_WORD_START = re.compile(r"(?<=\S) ")
_SPACE_AFTER_SPACE = re.compile(r"\s (?!\S)|  ")

ALIGNED = ("doc_id bigint, a_ids array<int>, b_ids array<int>, "
           "a_sizes array<int>, b_sizes array<int>")
_INTS = pa.list_(pa.int32())
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("a_ids", _INTS), ("b_ids", _INTS),
                      ("a_sizes", _INTS), ("b_sizes", _INTS)])


class WordTokens:
    """The ids of words, with their leading spaces, in A and in B.

    ``a_bytes`` and ``b_bytes`` hold the bytes of every token. Results are
    remembered while their words keep coming: ``older`` is dropped whenever
    ``recent`` is full.
    """

    def __init__(self, files: tuple[str, bytes]):
        definition, model = files
        self.recent: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        self.space = [self.b.piece_to_id("▁")]
        byte_of = {symbol: b for b, symbol in byte_symbols().items()}
        vocab = self.a.get_vocab()
        a_bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            a_bytes[i] = (bytes(byte_of[c] for c in token) if all(c in byte_of for c in token)
                          else token.encode())
        self.a_bytes = pa.array(a_bytes, pa.large_binary())
        # Merges in the order of their ids, as byte-level BPE files have them:
        # the same tokens several times faster.
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        self.merges = Encoding("a", pat_str=BYTE_LEVEL, special_tokens={}, mergeable_ranks={
            a_bytes[i]: i for token, i in vocab.items() if token not in special})
        self.b_bytes = pa.array([
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.vocab_size())], pa.large_binary())

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids of each word."""
        new = []
        for word in words:
            if word not in self.recent:
                found = self.older.get(word)
                if found is None:
                    new.append(word)
                else:
                    self.recent[word] = found
        for word, b in zip(new, self.b.encode([w[1:] for w in new], num_threads=1)):
            a = (self.merges.encode_ordinary(word) if word.isascii() or max(word) < PLAIN
                 else self.a.encode(word, add_special_tokens=False).ids)
            self.recent[word] = (array("i", a).tobytes(), array("i", b or self.space).tobytes())
        out = [self.recent[w] for w in words]
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        return out


def _words(texts: list[str | None]) -> pa.Array:
    """Each text after a space, cut into words that hold their leading spaces;
    null and empty texts are null."""
    mark = next(c for c in map(chr, range(0x10FFFD, 0xF0000, -1)) if not any(c in t for t in texts if t))
    cut = []
    for text in texts:
        if not text:
            cut.append(None)
        elif text[0] == " " or _SPACE_AFTER_SPACE.search(text):
            cut.append(_WORD_START.sub(mark + " ", " " + text))
        else:
            cut.append(" " + text.replace(" ", mark + " "))
    return pc.split_pattern(pa.array(cut, pa.large_string()), mark)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                    values.astype(np.int32, copy=False))


def _token_ends(tokens: pa.Array, widths: pa.Array) -> pa.Table:
    """Where each token of a list per document ends: the document and its byte
    as one key, with the token's position in the flattened lists."""
    docs = pc.list_parent_indices(tokens).to_numpy()
    total = pc.cumulative_sum(widths.take(pc.list_flatten(tokens))).to_numpy()
    before = np.concatenate([[0], total])[tokens.offsets.to_numpy()[:-1]]
    return pa.table({"end": (docs.astype(np.int64) << 32) + total - before[docs],
                     "at": np.arange(len(docs))})


def _unspelled(words: pa.Array, ids: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Which words differ from the bytes of their tokens."""
    starts = np.frombuffer(ids.buffers()[1], np.int64)[:len(ids) + 1] // 4
    spelled = tokens.take(pa.array(np.frombuffer(ids.buffers()[2], "<i4")[:starts[-1]]))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[starts]
    as_words = pa.Array.from_buffers(pa.large_binary(), len(words),
                                     [None, pa.py_buffer(ends.tobytes()), spelled.buffers()[2]])
    return pc.not_equal(as_words, words.cast(pa.large_binary())).to_numpy(False)


def align_batch(memo: WordTokens, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """The tokens of each text and how many of A and of B make up each group."""
    words = _words(texts)
    distinct = words.flatten().dictionary_encode()
    parents = pc.list_parent_indices(words).to_numpy()
    lists, sides = [], (memo.a_bytes, memo.b_bytes)
    found = [pa.array(side, pa.large_binary()) for side in
             zip(*memo.encode(distinct.dictionary.to_pylist()))] or [pa.array([], pa.large_binary())] * 2
    wrong = np.zeros(len(distinct.dictionary), bool)
    if len(wrong):
        for ids, tokens in zip(found, sides):
            wrong |= _unspelled(distinct.dictionary, ids, tokens)
    if wrong.any():
        bad = set(parents[wrong[distinct.indices.to_numpy()]].tolist())
        return align_batch(memo, doc_ids, [None if i in bad else t for i, t in enumerate(texts)])
    for ids in found:
        packed = ids.take(distinct.indices)
        sizes = np.bincount(parents, pc.binary_length(packed).to_numpy() // 4, len(texts))
        data = packed.buffers()[2]
        lists.append(_lists(np.frombuffer(data or b"", "<i4")[:int(sizes.sum())], sizes))
    a, b = (_token_ends(ids, pc.binary_length(tokens)) for ids, tokens in zip(lists, sides))
    both = a.join(b, "end", join_type="inner", right_suffix="_b", use_threads=False)
    per_doc = np.bincount(both["end"].to_numpy() >> 32, minlength=len(texts))
    sizes = [_lists(np.diff(np.sort(both[c].to_numpy()), prepend=-1), per_doc)
             for c in ("at", "at_b")]
    return pa.RecordBatch.from_arrays([doc_ids, *lists, *sizes], schema=_ALIGNED)


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text), read after a space.

    ``a_file`` is a byte-level BPE of the tokenizers library, ``b_file`` a
    sentencepiece model that adds the space itself; strings of special tokens
    are plain text. Returns doc_id, a_ids, b_ids and, for each group of tokens
    that cover the same bytes, a_sizes and b_sizes. A null or empty text, and
    one that a tokenizer's tokens do not spell out, has empty lists. Rows with
    a null or repeated doc_id stay, other columns are ignored, and an empty
    table gives an empty result.
    """
    return _aligned_batches(docs, a_file, b_file, lambda batch: batch, ALIGNED)


def _aligned_batches(docs: DataFrame, a_file: str, b_file: str,
                     then: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """What ``then`` makes of the alignment of each batch of texts."""
    with open(b_file, "rb") as file:
        files = docs.sparkSession.sparkContext.broadcast((read_definition(a_file), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_memo(WordTokens, files.value)
        for batch in small_batches(batches, 1, BATCH_BYTES):
            yield then(align_batch(memo, batch.column(0), batch.column(1).to_pylist()))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _spelled_groups(batch: pa.RecordBatch, texts: pa.Array, marks: dict[str, int]) -> list[str]:
    """A digest of each row's groups as text: ids in order, commas inside a
    group, a bar between A and B, semicolons between groups.

    ``texts`` holds every id followed by each mark. Taken in the order of the
    text, they lie one after another in memory, and a row is a slice of it.
    """
    a_sizes, b_sizes = (pc.list_flatten(batch[c]).to_numpy() for c in ("a_sizes", "b_sizes"))
    if not len(a_sizes):
        return [""] * len(batch)
    a, b = (pc.list_flatten(batch[c]).to_numpy() for c in ("a_ids", "b_ids"))
    groups = np.diff(batch["a_sizes"].offsets.to_numpy())
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_marks, b_marks = np.full(len(a), marks["a,"]), np.full(len(b), marks["b,"])
    a_marks[a_ends - 1], b_marks[b_ends - 1] = marks["a|"], marks["b;"]
    row_ends = np.cumsum(groups)
    b_marks[b_ends[row_ends[groups > 0] - 1] - 1] = marks["b"]
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a + a_marks
    order[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b + b_marks
    spelled = texts.take(pa.array(order))
    _, offsets, data = spelled.buffers()
    tokens = np.concatenate([[0], a_ends + b_ends])[np.concatenate([[0], row_ends])]
    at = np.frombuffer(offsets, np.int64)[tokens].tolist()
    return [sha256(data[x:y]).hexdigest() if y > x else "" for x, y in zip(at, at[1:])]


@cache
def _id_texts() -> tuple[pa.Array, dict[str, int]]:
    ids, marks, texts = 2 ** 16, {}, []
    for mark in ("a,", "a|", "b,", "b;", "b"):
        marks[mark] = len(texts)
        texts += [f"{i}{mark[1:]}" for i in range(ids)]
    return pa.array(texts, pa.large_string()), marks


def _last_tokens(batch: pa.RecordBatch, side: str) -> pa.Array:
    """The last token of each group, as a list per document."""
    sizes = batch[f"{side}_sizes"]
    last = np.cumsum(pc.list_flatten(sizes).to_numpy()) - 1
    return pa.ListArray.from_arrays(sizes.offsets, pc.list_flatten(batch[f"{side}_ids"]).take(pa.array(last)))


def links(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The linked tokens of every text, as ``align`` finds them.

    Returns doc_id, n_a, n_b, n_groups, groups_sha256 and the lists a and b:
    the ids that end each group. Ids must be below 65,536.
    """

    def summary(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [pc.list_value_length(batch[c]).cast(pa.int64()) for c in ("a_ids", "b_ids", "a_sizes")]
        digests = pa.array(_spelled_groups(batch, *_id_texts()), pa.string())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, digests, _last_tokens(batch, "a"), _last_tokens(batch, "b")],
            names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b"])

    return _aligned_batches(docs, a_file, b_file, summary,
                            "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, "
                            "groups_sha256 string, a array<int>, b array<int>")


def _link_tables(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[tuple[pa.RecordBatch, pa.Table]]:
    """Few rows of ``links`` at a time, and their links as a table of (doc, a,
    b), where doc counts those rows."""
    worker_memo.cache_clear()  # the worker has done its encoding; free the memory
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, pa.table({"doc": pc.list_parent_indices(part["a"]),
                                  **{c: pc.list_flatten(part[c]) for c in "ab"}})
        pa.default_memory_pool().release_unused()


def pair_counts(linked: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``links``: a, b, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"a": pa.array([], pa.int32()), "b": pa.array([], pa.int32()),
                          "n": pa.array([], pa.int64())})
        for _, table in _link_tables(batches):
            counts = table.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
            total = (pa.concat_tables([total, counts.rename_columns(total.column_names)])
                     .group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
                     .rename_columns(total.column_names))
        yield from total.to_batches()

    return (linked.select("a", "b").mapInArrow(count, "a int, b int, n bigint")
            .groupBy("a", "b").agg(F.sum("n").alias("n")))


def judge_links(linked: DataFrame) -> DataFrame:
    """Rows of ``links`` judged by the pair counts of all rows.

    Replaces the lists by n_links, n_best (links to the id of A that their id
    of B is linked with most often, ties included) and count_sum (the counts of
    their pairs). ``linked`` is read twice, so it should be a stored table.
    """
    counts = pair_counts(linked).toArrow()
    known = counts.join(counts.group_by("b").aggregate([("n", "max")]), "b")
    known = known.append_column("best", pc.equal(known["n"], known["n_max"]).cast(pa.int64()))
    shared = linked.sparkSession.sparkContext.broadcast(
        known.select(["a", "b", "n", "best"]).combine_chunks())
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, table in _link_tables(batches):
            sums = np.zeros((3, len(rows)), np.int64)
            per_doc = (table.join(shared.value, ["a", "b"], use_threads=False)
                       .group_by("doc", use_threads=False)
                       .aggregate([([], "count_all"), ("best", "sum"), ("n", "sum")]))
            for total, column in zip(sums, ("count_all", "best_sum", "n_sum")):
                total[per_doc["doc"].to_numpy()] = per_doc[column].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in names[:4]), *map(pa.array, sums), rows["groups_sha256"]], names=names)

    return linked.mapInArrow(judge, ", ".join(
        [*(f"{c} bigint" for c in names[:-1]), "groups_sha256 string"]))
