"""Exact tokenization that merges each distinct piece of text once.

Callers cut texts where no token can cross. A new piece is split into
pre-tokens and merged by the ``tokenizers`` library's model; the result is
remembered by the Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from typing import Any

import regex
from tokenizers import Tokenizer

#: Results remembered per worker, about 200 bytes each: of pieces met once
#: lately, and of pieces met again. Others, and very long ones, are merged anew.
ONCE, AGAIN = 400_000, 400_000
LONGEST_REMEMBERED = 64

#: How byte-level tokenizers split a text unless they state a pattern.
BYTE_LEVEL = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
              r"|\s+(?!\S)|\s+")
#: Below this character, normal forms and classes are the same in all versions
#: of Unicode. Pieces with others go through the whole tokenizer.
PLAIN = "ɐ"


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


class PieceMemo(dict):
    """Maps a piece, as UTF-8 or text, to what ``keep`` makes of its ids.

    ``join`` makes the same of the results of a piece's pre-tokens.
    """

    def __init__(self, definition: str, keep: Callable[[list[int]], Any],
                 join: Callable[[list], Any]):
        super().__init__()
        self.keep, self.join = keep, join
        self.once: dict = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.lower = '"Lowercase"' in json.dumps(spec["normalizer"])
        steps = spec["pre_tokenizer"].get("pretokenizers", [])
        stated = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.split = regex.compile(stated[0] if stated else BYTE_LEVEL).findall
        self.symbols = byte_symbols()

    def merge(self, pre_token: str) -> Any:
        symbols = pre_token.encode().decode("latin-1").translate(self.symbols)
        return self.keep([t.id for t in self.model.tokenize(symbols)])

    def encode(self, piece: str, as_key: Callable[[str], Any]) -> Any:
        if not piece.isascii() and max(piece) >= PLAIN or any(s in piece for s in self.special):
            return self.keep(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if self.lower:
            piece = piece.lower()
        if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
            return self.merge(piece)
        parts = self.split(piece)
        if len(parts) == 1:
            return self.merge(parts[0])
        return self.join([self[as_key(p)] for p in parts])

    def __missing__(self, piece):
        kept = self.once.pop(piece, None)
        again = kept is not None and len(self) < AGAIN
        if kept is None:
            kept = (self.encode(piece.decode(), str.encode) if isinstance(piece, bytes)
                    else self.encode(piece, str))
        if again:
            self[piece] = kept
        elif len(piece) <= LONGEST_REMEMBERED:
            if len(self.once) >= ONCE:
                self.once.clear()
            self.once[piece] = kept
        return kept


@lru_cache(maxsize=4)
def worker_memo(kind: Callable[[Any], PieceMemo], shared: Any) -> PieceMemo:
    """The worker's memo for a tokenizer, kept from task to task."""
    return kind(shared)


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
