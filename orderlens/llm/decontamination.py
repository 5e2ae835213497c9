"""Benchmark decontamination: documents that hold a benchmark item, up to a few
edits.

An item may differ from a passage by a share of its length. Cut into one piece
more than that many edits, at least one piece must occur unchanged
(pigeonhole). One Aho-Corasick scan finds all pieces; each hit is verified by
Myers' bit-parallel edit distance around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
ERROR_SHARE = 0.05
#: Characters of benchmark text sent to the tasks at once; a larger benchmark
#: is searched for in several scans.
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits`` + 1 pieces of nearly equal length with their offsets."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_distance(item: str, text: str) -> int:
    """The least edit distance between ``item`` and any substring of ``text``."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = every, 0, len(item)
    best = distance
    for c in text:
        match = places.get(c, 0)
        vertical = match | minus
        same = (((match & plus) + plus) ^ plus) | match
        up = minus | ~(same | plus) & every
        down = plus & same
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up = up << 1 & every
        plus = (down << 1 | ~(vertical | up)) & every
        minus = up & vertical
    return best


class Finder:
    """Finds items in texts. ``items`` are (id, normalized text), not empty."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [(key, text, int(len(text) * error_share)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for offset, piece in pieces(text, edits):
                places.setdefault(piece, []).append((number, offset))
        self.scan = ahocorasick.Automaton()
        for piece, found in places.items():
            self.scan.add_word(piece, (len(piece), found))
        self.scan.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of each item in the text, its best place found."""
        text = normalized(text)
        best: dict[int, int] = {}
        tried = set()
        for end, (length, found) in self.scan.iter(text):
            for number, offset in found:
                key, item, edits = self.items[number]
                start = end + 1 - length - offset
                if best.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                around = text[max(0, start - edits):start + len(item) + edits]
                distance = 0 if item in around else best_distance(item, around)
                if distance <= min(edits, best.get(number, edits)):
                    best[number] = distance
        return [(self.items[n][0], d) for n, d in sorted(best.items())]


def contained_items(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                    error_share: float = ERROR_SHARE) -> Column:
    """A column of ``docs``: array of (item_id, edits), the items a text holds.

    ``benchmark`` has item_id and text. Upper and lower case and the kind of
    white space do not matter. Null or blank items are ignored; a null text
    holds nothing.
    """
    blocks, size = [[]], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        if item := normalized(row.text):
            if size + len(item) > BLOCK_CHARS and blocks[-1]:
                blocks.append([])
                size = 0
            blocks[-1].append((row.item_id, item))
            size += len(item)
    context = docs.sparkSession.sparkContext

    def search(items: list[tuple[int, str]]) -> Column:
        shared = context.broadcast(items)

        @F.pandas_udf("array<struct<item_id:bigint,edits:int>>")
        def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = Finder(shared.value, error_share) if shared.value else None
            for texts in parts:
                yield pd.Series([[{"item_id": k, "edits": d} for k, d in finder.find(t)]
                                 if finder else [] for t in texts])

        return find(docs[text])

    return F.concat(*map(search, blocks)) if len(blocks) > 1 else search(blocks[0])
