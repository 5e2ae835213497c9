"""Range asymmetric numeral system coding of token ids, in vectorised form.

One static frequency table serves all blocks of a segment. A block is coded on
its own by ``LANES`` interleaved coders that share one stream of 32-bit words;
equally long blocks are coded and decoded side by side.

State x is 64 bits wide and lies in [2^31, 2^63) between symbols. Frequencies
sum to 2^20.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

LANES = 64
BLOCK = LANES * 1024
SCALE_BITS = 20
_LOWEST = np.uint64(1 << 31)
_SCALE = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 each, summing to 2^20."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE_BITS
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct ids in one segment")
    spare = total - len(symbols)
    exact = counts / counts.sum() * spare
    freqs = exact.astype(np.int64) + 1
    short = total - int(freqs.sum())
    freqs[np.argsort(exact % 1, kind="stable")[len(symbols) - short:]] += 1
    return symbols.astype("<u4"), freqs.astype("<u4")


def _starts(freqs: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(freqs[:-1], dtype=np.int64)]).astype(np.uint64)


def _encode_equal(codes: np.ndarray, freqs: np.ndarray):
    """States and word streams of blocks given as (blocks, steps, lanes)."""
    blocks, steps, lanes = codes.shape
    freq, start = freqs.astype(np.uint64), _starts(freqs)
    state = np.full((blocks, lanes), _LOWEST)
    words = np.empty((blocks, steps, lanes), "<u4")
    full = np.empty((blocks, steps, lanes), bool)
    scale = np.uint64(1 << SCALE_BITS)
    for step in range(steps - 1, -1, -1):
        code = codes[:, step]
        f = freq.take(code)
        over = state >= f << np.uint64(63 - SCALE_BITS)
        words[:, step], full[:, step] = state, over
        state[over] >>= _WORD
        whole = state // f
        whole *= scale - f
        state += whole
        state += start.take(code)
    return state, [words[b][full[b]] for b in range(blocks)]


def encode(ids: np.ndarray, symbols: np.ndarray, freqs: np.ndarray) -> list[dict]:
    """Blocks of at most ``BLOCK`` ids, each with what is needed to decode it
    alone: its number of ids, entry states, words and checksum."""
    code_of = np.zeros(int(symbols[-1]) + 1, np.int32)
    code_of[symbols] = np.arange(len(symbols))
    codes = code_of[ids]
    whole = len(ids) // BLOCK * BLOCK
    out = []
    for part, first in ((codes[:whole], 0), (codes[whole:], whole)):
        if not len(part):
            continue
        size = BLOCK if not first and whole else -(-len(part) // LANES) * LANES
        padded = np.concatenate([part, np.full(-len(part) % size, np.argmax(freqs))])
        states, words = _encode_equal(padded.reshape(-1, size // LANES, LANES), freqs)
        for k, (state, stream) in enumerate(zip(states, words)):
            own = ids[first + k * size:first + (k + 1) * size].astype("<u4")
            out.append({"n_ids": len(own), "states": state.astype("<u8").tobytes(),
                        "words": stream.tobytes(), "checksum": crc32(own.tobytes())})
    return out


def _decode_equal(blocks: list[dict], symbols: np.ndarray, freqs: np.ndarray,
                  slots: np.ndarray) -> np.ndarray:
    steps = -(-blocks[0]["n_ids"] // LANES)
    freq, start = freqs.astype(np.uint64), _starts(freqs)
    codes = np.empty((steps, len(blocks), LANES), np.int32)
    state = np.stack([np.frombuffer(b["states"], "<u8") for b in blocks])
    streams = [np.frombuffer(b["words"], "<u4") for b in blocks]
    words = np.concatenate([*streams, np.zeros(1, "<u4")]).astype(np.uint64)
    at = np.cumsum([0, *map(len, streams[:-1])])[:, None] - 1
    low = np.uint64((1 << SCALE_BITS) - 1)
    for step in range(steps):
        slot = state & low
        code = codes[step] = slots.take(slot.view(np.int64))
        state >>= _SCALE
        state *= freq.take(code)
        state += slot
        state -= start.take(code)
        empty = state < _LOWEST
        place = at + np.cumsum(empty, axis=1)
        state[empty] = state[empty] << _WORD | words.take(place[empty])
        at = place[:, -1:]
    return symbols[codes.transpose(1, 0, 2)].reshape(len(blocks), -1)


def decode(blocks: list[dict], symbols: np.ndarray, freqs: np.ndarray) -> np.ndarray:
    """The ids of the given blocks, in order; raises if a checksum differs."""
    slots = np.repeat(np.arange(len(freqs), dtype=np.int32), freqs)
    whole = [b for b in blocks if b["n_ids"] == BLOCK]
    full = iter(_decode_equal(whole, symbols, freqs, slots) if whole else ())
    parts = []
    for block in blocks:
        ids = next(full) if block["n_ids"] == BLOCK else _decode_equal(
            [block], symbols, freqs, slots)[0, :block["n_ids"]]
        if crc32(ids.tobytes()) != block["checksum"]:
            raise ValueError("a block of token ids does not match its checksum")
        parts.append(ids)
    return np.concatenate(parts) if parts else np.empty(0, "<u4")
