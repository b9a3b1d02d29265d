"""Words of a text as 64-bit numbers, and hashes of word runs."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

CACHED_WORDS = 400_000
PUNCTUATION = b".,;:!?\"'()[]{}*#<>|"
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


class WordNumbers(dict):
    """Hash numbers of words, remembered while they fit."""

    def __init__(self, strip: bytes = b""):
        super().__init__()
        self.strip = strip

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        number = xxhash.xxh3_64_intdigest(word.strip(self.strip) if self.strip else word)
        if len(word) <= 64:
            self[word] = number
        return number

    def of(self, text: bytes) -> np.ndarray:
        """The numbers of a text's words: A-Z lower-cased, split at ASCII white space."""
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


@lru_cache(maxsize=4)
def word_numbers(strip: bytes = b"") -> WordNumbers:
    """This process's word numbers."""
    return WordNumbers(strip)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def runs(numbers: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words; a shorter text is one run."""
    length = min(length, len(numbers))
    if length == 0:
        return numbers
    n = len(numbers) - length + 1
    out = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        out = mix(out * _ODD[1] + numbers[i:i + n])
    return out


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD[1])
_powers = np.ones(1, dtype=np.uint64)


def _powers_to(length: int) -> np.ndarray:
    global _powers
    if len(_powers) < length:
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(max(length, 64) * 2, _ODD[0], dtype=np.uint64)])
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, for all words of a text at once: A-Z lower-cased, split at ASCII white space."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    at = np.flatnonzero(~_SPACE[data])
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(np.r_[True, np.diff(at) > 1])
    sizes = np.diff(np.r_[first, len(at)])
    place = np.arange(len(at)) - np.repeat(first, sizes)
    return mix(np.add.reduceat(_BYTES[data[at]] * _powers_to(int(sizes.max()))[place], first) + sizes.astype(np.uint64))
