"""Sequence packing, token alignment and vector codes against plain versions,
on small invented rows that include odd ones."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from math import floor, inf, isfinite, nan
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import packing, token_alignment, vector_codes
from orderlens.llm.queries import aligned_tokens, packed_sequences, vector_code_table

ALPHABET = ["a", "th", "ing", "é", "漢", "字", "🙂", " ", "  ", "   ", "\n", "\t", "\0", "\x1c", "\x85", "\xa0",
            "▁", ".", ",", "'s", "12", "<|endoftext|>", "<s>", "<0x0A>", "The", "ǅ", "́", "\U0010fffd"]


def odd_texts(n, seed=3):
    pick = random.Random(seed)
    return ["", None, " ", "  ", "word" * 3000, *(
        "".join(pick.choices(ALPHABET, k=pick.randint(1, 40))) for _ in range(n))]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_documents(spark, folder, texts):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, ids string, length int") \
        .write.parquet(f"{folder}/documents.parquet")


def test_first_fit_takes_the_first_bin_with_room():
    pick = random.Random(1)
    sizes = sorted((pick.randint(1, 100) for _ in range(300)), reverse=True)
    room, expected = [], []
    for size in sizes:
        b = next((b for b, free in enumerate(room) if free >= size), len(room))
        room += [100] * (b == len(room))
        room[b] -= size
        expected.append(b)
    assert packing.first_fit(sizes, 100) == expected
    assert packing.first_fit([], 100) == []


def test_pieces_that_never_pair_up_are_cut_to_fill_sequences():
    places = packing.pack_pieces([60] * 50, 100, 3)
    filled = Counter()
    for _, _, length, sequence, _ in places:
        filled[sequence] += length
    assert sorted(filled.values()) == [100] * 30


def test_packing_places_every_token_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", 50)
    texts = odd_texts(300) + ["one two three"] * 40 + ["many words " * 5000]
    write_documents(spark, tmp_path, texts)
    rows = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(rows) == sorted(packed_sequences(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for row in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == crc32(np.array(ids[row.start:at], "<u4").tobytes())
        assert at == len(ids)
    assert not pieces
    total = 0
    for placed in sequences.values():
        end = 0
        for row in sorted(placed, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 2048
        total += end
    assert len(sequences) * 2048 - total < 8 * 2048 + 32 * len(sequences)


def spelled(texts):
    """Groups, links and counts of each text, one token at a time."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in shown]
    symbols = {chr(x): x for x in shown} | {chr(256 + n): x for n, x in enumerate(hidden)}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    docs = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [(i, bytes(symbols[c] for c in a.id_to_token(i)))
                 for i in a.encode(" " + (text or ""), add_special_tokens=False).ids], \
                [(i, b_bytes(i)) for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != whole for side in sides):
            docs.append(([], [], []))
            continue
        ends = []
        for side in sides:
            at, found = 0, {}
            for i, token in side:
                at += len(token)
                found[at] = i
            ends.append(found)
        groups, links, last = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in found.items() if last < at <= end)
                                   for found in ends))
            links.append((ends[0][end], ends[1][end]))
            last = end
        docs.append((groups, links, [len(s) for s in sides]))
    counts = Counter(link for _, links, _ in docs for link in links)
    best = defaultdict(int)
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    for groups, links, sizes in docs:
        yield (*(sizes or (0, 0)), len(groups), len(links),
               sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_alignment_equals_a_token_by_token_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 100)
    texts = odd_texts(1500)
    write_documents(spark, tmp_path, texts)
    rows = {r.doc_id: tuple(r)[1:] for r in aligned_tokens(spark, str(tmp_path)).collect()}
    assert [rows[i] for i in range(len(texts))] == list(spelled(texts))


def plain_codes(rows):
    """The same codebooks and codes by comparing every part with every entry."""
    kept = sorted((i, [floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and isfinite(x) for x in v) and len(v) == 8)
    cut = [[v[2 * p:2 * p + 2] for _, v, _ in kept] for p in range(4)]
    books = [[list(x) for x in part[:256]] for part in cut]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(4):
        for part, book in zip(cut, books):
            members = defaultdict(list)
            for x in part:
                members[nearest(x, book)[1]].append(x)
            for e, xs in members.items():
                book[e] = [sum(c) // len(xs) for c in zip(*xs)]
    found = [[nearest(x, book) for x in part] for part, book in zip(cut, books)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    errors = [sum(f[n][0] for f in found) for n in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    return [(i, "".join(f"{f[n][1]:02x}" for f in found), errors[n], by_label[label],
             sha256(text.encode()).hexdigest()) for n, (i, _, label) in enumerate(kept)]


@pytest.mark.parametrize("leaves", [1, 512])
def test_vector_codes_equal_a_plain_search(spark, tmp_path, monkeypatch, leaves):
    monkeypatch.setattr(vector_codes, "LEAVES", leaves)
    pick = random.Random(5)
    rows = [(i, [pick.choice([-0.01, 0.0, 0.25, pick.uniform(-1, 1)]) for _ in range(8)],
             pick.choice([None, 1, 2])) for i in range(700)]
    rows += [(700, None, 1), (701, [0.5, None] * 4, 1), (702, [nan] * 8, 1), (703, [inf] * 8, None),
             (704, [], 1), (705, [1.0], 1), (706, rows[3][1], 2), (707, [-9.0, 1000.0] * 4, 2)]
    spark.createDataFrame([(*r, "clash") for r in rows],
                          "vec_id bigint, embedding array<float>, label int, n string") \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_code_table(spark, str(tmp_path)).collect())) == plain_codes(rows)


def test_empty_tables(spark, tmp_path):
    write_documents(spark, tmp_path, [None])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").filter(F.lit(False))
    docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int") \
        .write.parquet(f"{tmp_path}/none/embeddings.parquet")
    for query in (packed_sequences, aligned_tokens, vector_code_table):
        assert query(spark, f"{tmp_path}/none").count() == 0
