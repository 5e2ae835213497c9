"""Language-model scores from a weighted backoff automaton.

The empty history is the start state. A word, or two in a row, is a state if some
run of it and a next word occurs ``LEAST`` times or more in the training part; each
such next word is an arc. A state without an arc for the next word fails, at a cost,
to the state of one word less. At the start state every word has an arc: its share
of the training part, with one added to every count.

The automaton grows with the training part, and no task holds it whole. Texts are
packed into blocks. A block sends the keys of its words and runs with what it knows
of them, and gets back the sums over all blocks: first the counts of words and
pairs, then those of triples of frequent pairs, then what its states' arcs add up
to. With that it has every state and arc that its texts can reach, and walks them.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import small_batches, word_hashes
from orderlens.session import checkpoint_dir, scratch_path

#: A run seen less often is no arc.
LEAST = 2
#: What an arc leaves of its count to the arcs of shorter histories. Sums of what is
#: left are sent in this unit, as whole numbers, which take little space.
DISCOUNT = 0.5
#: Bytes of text in a block, and words of text to a range of keys.
BLOCK_BYTES = 8_000_000
RANGE_WORDS = 2_000_000
#: Stands for the end of a text.
_END = np.array([0x656E64], np.uint64)
#: Whether Spark deletes a query's shuffle files when the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: What a block asks: keys in order and two numbers for each. The answer: the sums
#: of both over all blocks, and which keys are this block's to report on.
Question = tuple[np.ndarray, np.ndarray, np.ndarray]
Answer = tuple[np.ndarray, np.ndarray, np.ndarray]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back. Its shuffle files do not outlast the writing."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def _packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes: all first bytes, then all second ones and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values at each place, as whole numbers."""
    return np.bincount(at, values, size).astype(np.int64)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and the number of each key's own."""
    distinct, at = np.unique(keys, return_inverse=True)
    place = np.empty(len(distinct), np.int64)
    place[at] = np.arange(len(at))
    return distinct, place, at


def _blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """The texts as numbered words: ``tokens`` are places in ``words``, the distinct
    hashes of the block from the most frequent on, since small numbers take less
    space. Every text is closed by the end."""

    def pack(batches):
        for batch in small_batches(batches, 2, BLOCK_BYTES):
            if len(batch):
                texts = batch.column(2).to_pylist()
                words, tokens, n = np.unique(
                    np.concatenate([x for t in texts for x in (word_hashes(t), _END)]),
                    return_inverse=True, return_counts=True)
                by_count = np.argsort(-n)
                number = np.empty(len(words), np.uint32)
                number[by_count] = np.arange(len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([batch.column(1).to_pylist()], pa.list_(pa.bool_())),
                     pa.array([_packed(words[by_count])]), pa.array([_packed(number[tokens])]),
                     pa.array([len(tokens)])],
                    ["doc_id", "training", "words", "tokens", "size"])

    return _stored(docs.select(F.col("doc_id").cast("bigint"), F.coalesce(is_training, F.lit(False)), "text")
                   .mapInArrow(pack, "doc_id array<bigint>, training array<boolean>, words binary, "
                                     "tokens binary, size bigint")
                   .withColumn("block", F.monotonically_increasing_id()), "blocks")


def _read(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts of a block, and whether each is to train on."""
    tokens = _unpacked(block["words"], np.uint64)[_unpacked(block["tokens"], np.uint32)]
    ends = tokens == _END
    return tokens, np.array(block["training"], bool)[np.cumsum(ends) - ends]


def _key(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of runs from those of their histories and last words."""
    mixed = (history ^ history >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(32)


def _count_words(blocks: DataFrame) -> tuple[int, int]:
    """How many words and ends the training part has, and how many distinct ones."""

    def count(batches):
        for batch in batches:
            for block in batch.to_pylist():
                tokens, training = _read(block)
                keys, n = np.unique(tokens[training], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = blocks.select("training", "words", "tokens").mapInArrow(count, "key bigint, n bigint")
    return tuple(counts.groupBy("key").agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("key")).first())


def _walk(block: dict, scale: int) -> Generator[Question, Answer, tuple[np.ndarray, ...]]:
    """Ask for the states and arcs that a block's texts reach, then walk the texts.

    Returns for every text: tokens, known tokens, weight by single words and weight
    of its path. A state is known by its last two words, so all tokens take their
    step at the same time: from the longest history first; those without an arc
    there fail to the next shorter one and step again.
    """
    tokens, training = _read(block)
    size = len(tokens)
    inner = tokens != _END
    second = np.flatnonzero(inner[:-1]) + 1
    third = np.flatnonzero(inner[:-2] & inner[1:-1]) + 2
    run = np.zeros(size, np.uint64)
    run[second] = _key(tokens[second - 1], tokens[second])

    keys, first, at = _distinct(np.concatenate([tokens, run[second]]))
    n = _sums(at, np.concatenate([training, training[second]]), len(keys))
    n, _, mine = yield keys, n, n[:0]
    word, pair = n[at[:size]], np.zeros(size)
    pair[second] = n[at[size:]]
    pair[pair < LEAST] = 0
    first = first[mine & (first >= size)] - size
    own_pairs = second[first][pair[second[first]] > 0]

    frequent = third[(pair[third - 1] > 0) & (pair[third] > 0)]
    keys, first, at = _distinct(_key(run[frequent - 1], tokens[frequent]))
    n = _sums(at, training[frequent], len(keys))
    n, _, mine = yield keys, n, n[:0]
    triple = np.zeros(size)
    triple[frequent] = n[at]
    triple[triple < LEAST] = 0
    first = frequent[first[mine]]
    own_triples = first[triple[first] > 0]

    fail_pair = third[(triple[third] == 0) & (pair[third - 1] > 0)]
    fail_word = second[(pair[second] == 0) & (word[second - 1] > 0)]
    keys, at = np.unique(np.concatenate([
        run[fail_pair - 1], tokens[fail_word - 1], run[own_triples - 1], tokens[own_pairs - 1]]),
        return_inverse=True)
    asked = np.zeros(len(fail_pair) + len(fail_word))
    taken = np.concatenate([asked, triple[own_triples] / DISCOUNT - 1, pair[own_pairs] / DISCOUNT - 1])
    lower = np.concatenate([asked, pair[own_triples] / DISCOUNT - 1, word[own_pairs] + 1])
    taken, lower, _ = yield keys, _sums(at, taken, len(keys)), _sums(at, lower, len(keys))
    taken, lower = taken[at[:len(asked)]] * DISCOUNT, lower[at[:len(asked)]]
    lower = lower / np.concatenate([word[fail_pair - 1] / DISCOUNT, np.full(len(fail_word), scale)])
    whole = np.concatenate([pair[fail_pair - 1], word[fail_word - 1]])
    cost = np.where(taken > 0, np.log10(np.maximum(1 - taken / whole, 1e-9) / np.maximum(1 - lower, 1e-9)), 0)

    base = np.log10((word + 1) / scale)
    path, waiting = np.zeros(size), np.ones(size, bool)
    path[fail_pair] += cost[:len(fail_pair)]
    for arc, state in ((triple, pair), (pair, word)):
        step = np.flatnonzero(waiting & (arc > 0))
        path[step] += np.log10((arc[step] - DISCOUNT) / state[step - 1])
        waiting[step] = False
    path[fail_word] += cost[len(fail_pair):]
    path[waiting] += base[waiting]
    starts = np.concatenate([[0], np.flatnonzero(~inner)[:-1] + 1])
    return tuple(np.add.reduceat(x, starts) for x in (
        np.ones(size, np.int64), (word > 0).astype(np.int64), base, path))


def _questions(block: dict, question: Question, bits: int) -> Iterator[tuple]:
    """A row for each range of keys that a question touches, with the keys'
    differences. Ranges are told apart by the first ``bits`` bits."""
    keys = question[0]
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield i, block["block"], b - a, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), *(
                _packed(x[a:b]) for x in question[1:])


def _table(rows: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 6
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["range", "block", "size", "keys", "x", "y"])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays of all rows, one after another."""
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x, kind) for x in column.to_pylist())])


def _add(questions: pa.Table) -> pa.Table:
    """Answer all blocks' questions on one range of keys."""
    keys = np.concatenate([np.cumsum(_unpacked(k, np.uint64)) for k in questions["keys"].to_pylist()])
    distinct, first, at = _distinct(keys)
    mine = np.zeros(len(keys), bool)
    mine[first] = True
    x, y = (_sums(at, v, len(distinct))[at] if len(v) else v
            for v in (_joined(questions[c], np.int64) for c in "xy"))
    cuts = np.cumsum([0, *questions["size"].to_pylist()])
    return pa.table([questions["range"], questions["block"], *(
        pa.array([_packed(v[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()) for v in (x, y, mine))],
        ["range", "block", "x", "y", "mine"])


def _resume(scale: int, steps: int) -> Callable[[pa.Table, pa.Table], tuple]:
    """A function that takes a block's walk up again after ``steps`` answers. It
    returns the block with its next question, or with its results."""

    def resume(blocks: pa.Table, answers: pa.Table) -> tuple:
        block = blocks.to_pylist()[0]
        walk = _walk(block, scale)
        question = next(walk)
        answers = answers.sort_by("range")
        for step in range(steps):
            part = answers.filter(pc.equal(answers["step"], step))
            try:
                question = walk.send(tuple(_joined(part[c], t) for c, t in (
                    ("x", np.int64), ("y", np.int64), ("mine", bool))))
            except StopIteration as end:
                return block, end.value
        return block, question

    return resume


def score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Scores of all ``docs`` under a model of those where ``is_training`` holds.

    Returns a row per row: doc_id, n_tokens (words and the end), n_known (those
    the training part has), train_tokens, base_score (log10 probability by
    single words) and score (by the automaton). A null text is empty: its end
    only. Repeated rows count and are scored each; an empty table has no scores.
    Without training rows every token has count 0.
    """
    checkpoint_dir(docs.sparkSession)
    blocks = _blocks(docs, is_training)
    total, distinct = _count_words(blocks)
    scale = total + distinct + 1
    size = blocks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = max((size // RANGE_WORDS).bit_length(), 1)

    def begin(batches):
        for batch in batches:
            for block in batch.to_pylist():
                yield from _table(_questions(block, next(_walk(block, scale)), bits)).to_batches()

    def go_on(steps: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        resume = _resume(scale, steps)
        return lambda block, answers: _table(_questions(*resume(block, answers), bits))

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, sums = _resume(scale, 3)(block, answers)
        return pa.table([pa.array(block["doc_id"], pa.int64()), *sums],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = "range int, block bigint, size bigint, keys binary, x binary, y binary"
    questions, answers = blocks.mapInArrow(begin, schema), None
    for step in range(3):
        if answers is not None:
            questions = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(go_on(step), schema)
        new = _stored(questions.groupBy("range").applyInArrow(
            _add, "range int, block bigint, x binary, y binary, mine binary"), "answers").withColumn(
            "step", F.lit(step))
        answers = new if answers is None else answers.union(new)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    ).select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
             "base_score", "score")
