"""Hashed word shingles of whole texts."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

#: Bytes hashed at once; longer texts are hashed in such stretches to bound memory.
STRETCH = 1 << 18
#: Longer words are hashed one by one.
LONG_WORD = 1 << 12
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def powers(base: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2 and so on, modulo 2**64."""
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(STRETCH, base, np.uint64))), dtype=np.uint64)


POWERS, INVERSE = powers(BASE), powers(pow(BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of ``data``, in order; words stand between ASCII white space."""
    found = [np.zeros(0, np.uint64)]
    space = IS_SPACE[np.frombuffer(data, np.uint8)]
    begin = 0
    while begin < len(data):
        end = min(len(data), begin + STRETCH)
        if end < len(data):  # end the stretch at white space, or behind the one word that fills it
            gaps = np.flatnonzero(space[begin:end])
            after = begin + int(gaps[-1]) + 1 if len(gaps) else end
            while not len(gaps) and after < len(data) and not space[after]:
                after += 1
            end = after
        part, edge = np.frombuffer(data, np.uint8, end - begin, begin), np.diff(np.concatenate(([True], space[begin:end], [True])).astype(np.int8))
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(part) <= STRETCH:
            # A word's hash is a polynomial in its bytes, read off running sums and shifted back to the word's start.
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * POWERS[: len(part)], dtype=np.uint64)))
            hashes = mixed((sums[ends] - sums[starts]) * INVERSE[starts])
        else:
            hashes = np.zeros(len(starts), np.uint64)
        for i in np.flatnonzero(ends - starts > LONG_WORD):
            hashes[i] = int.from_bytes(blake2b(part[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
        found.append(hashes)
        begin = end
    return np.concatenate(found)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words, A-Z lower-cased.

    A shorter text is one run; a text without words has none.
    """
    words = word_hashes((text or "").encode().lower())  # bytes.lower changes A-Z only
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(size, len(words)), np.uint64)
    for k in range(min(size, len(words))):
        total = mixed(total * np.uint64(BASE) + words[k : k + runs])
    return np.unique(total)
