"""Words and word shingles of a text as 64-bit hashes, for code that runs inside tasks.

A word is a run of characters other than space and ``\\x09``-``\\x0D``; only the letters
A-Z are lower-cased, as ``bytes.lower`` does on UTF-8."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_CACHED_WORDS = 200_000
_PIECE = 1 << 16
_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
#: Odd factors for the places of a shingle, so that the order of its words counts.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so no two values collide)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX[1])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX[2])
    return values ^ (values >> np.uint64(31))


_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IN_WORD = np.array([not _SPACE.match(bytes([b])) for b in range(256)], np.int8)
_BASE = 0xD1342543DE82EF95
#: A value for each byte, with no pattern that sums could cancel out.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MIX[0]))


class _WordHashes(dict):
    """Hash of each word seen lately: frequent words are hashed once per worker."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``_BASE`` and of its inverse, modulo 2**64."""
    steps = np.full((2, count), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.multiply.accumulate(steps, axis=1))


def _pieces(data: bytes) -> Iterator[np.ndarray]:
    """``data`` in pieces of about ``_PIECE`` bytes that end between words."""
    start = 0
    while start < len(data):
        gap = _SPACE.search(data, start + _PIECE)
        end = gap.end() if gap else len(data)
        yield np.frombuffer(data, np.uint8, end - start, start)
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order.

    A word's hash is a polynomial in its bytes.  Running sums over a piece of text give
    those of all its words at once, without making a Python object for each."""
    found = [np.zeros(0, np.uint64)]
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        powers, inverse = _powers(max(2 * _PIECE, 1 << len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES.take(piece) * powers[:len(piece)], out=sums[1:])
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = _IN_WORD.take(piece)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        found.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
    return np.concatenate(found)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``width`` words, repeats included; a shorter text is one
    shingle as a whole, and a text without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    used = min(width, len(hashes))
    count = len(hashes) - used + 1
    out = np.full(count, used, np.uint64)
    for offset in range(used):
        if offset and offset % len(_PLACES) == 0:
            out = mix(out)
        out += hashes[offset:offset + count] * _PLACES[offset % len(_PLACES)]
    return mix(out)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of ``text`` in ascending order."""
    found = np.sort(shingles(text))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found
