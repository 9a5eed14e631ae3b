"""Words of UTF-8 texts as 64-bit hashes, computed on whole byte arrays.

A word is a run of characters other than space and the ASCII controls 9 to 13. The same text
gives the same hashes in every process, so they can be stored and joined.
"""

from __future__ import annotations

import numpy as np

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5
#: Bytes that are hashed together; it bounds the working memory for texts of any length.
BLOCK_BYTES = 1 << 20
#: Positions in a word that have a multiplier of their own.
_SPAN = 1 << 12

_random = np.random.default_rng(20_240_517)
_POWERS = _random.integers(0, 1 << 63, _SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

IN_WORD = np.ones(256, bool)
IN_WORD[list(WHITE_SPACE)] = False
#: Letters, digits and all characters beyond ASCII; punctuation separates words here.
IN_PLAIN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes, lower: bool = True, in_word: np.ndarray = IN_WORD) -> np.ndarray:
    """The hash of every word in order; ``lower`` makes A-Z equal to a-z."""
    codes = np.where(in_word, _CODES[_LOWER] if lower else _CODES, np.uint64(0))
    data = np.frombuffer(text, np.uint8)
    parts, open_bytes = [], 0  # length so far of a word that the last block left open
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        inside = in_word[block]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if inside[0]:
            starts = np.concatenate([[0], starts])
        if not len(starts):
            open_bytes = 0
            continue
        first = starts[0]
        ends = np.append(starts[1:], len(block))
        place = np.arange(first, len(block)) - np.repeat(starts, ends - starts)
        goes_on = bool(open_bytes and inside[0])
        if goes_on:
            place[: ends[0]] += open_bytes
        terms = codes[block[first:]] * _POWERS[place % _SPAN]
        if place.max() >= _SPAN:
            terms *= (place // _SPAN * 2 + 1).astype(np.uint64)
        sums = np.add.reduceat(terms, starts - first)
        if goes_on:
            parts[-1][-1] += sums[0]
        open_bytes = int(place[-1]) + 1 if inside[-1] else 0
        if len(sums) > goes_on:
            parts.append(sums[int(goes_on) :])
    return mixed(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words; fewer words than that have none."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += words[k : k + n] * _PLACES[k]
    return mixed(total)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct ``size``-word shingles, ascending; a shorter text is one shingle, an empty one has none."""
    if 0 < len(words) < size:
        return mixed(np.array([(words * _PLACES[: len(words)]).sum() + np.uint64(len(words))], np.uint64))
    return np.unique(windows(words, size))
