"""Word and hash helpers shared by the corpus jobs.

They work on UTF-8 bytes, so a whole batch of documents is handled by a few
C-level or numpy calls instead of a loop over characters.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# ASCII A-Z become a-z; ASCII characters other than letters and digits become spaces; bytes of
# non-ASCII characters stay, so every run of the rest is one word.
_WORD_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
# Only lower-cases A-Z.
_LOWER_TABLE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, ASCII digits and non-ASCII characters."""
    return text.translate(_WORD_TABLE).split()


def same_length_words(text: bytes) -> bytes:
    """The text with every separator byte blanked; word offsets are those of the input."""
    return text.translate(_WORD_TABLE)


def lower_ascii(text: bytes) -> bytes:
    """The text with A-Z lower-cased and all else unchanged."""
    return text.translate(_LOWER_TABLE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_rng = np.random.default_rng(20240229)
# Hashes are sums of byte codes times powers of a base, modulo each of these primes.  (Modulo a power of
# two, some regular texts would have one hash whatever the base.)
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = [int(b) for b in _rng.integers(2**20, 2**30, 2)]
_BYTE_CODES = _rng.integers(1, 2**31 - 20, (2, 256), dtype=np.uint64)
# Powers are kept for texts of this size, a little above the pieces that jobs hash at a time.
_CACHED_SIZE = (1 << 19) + (1 << 16)


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders, in place; numpy divides by one number faster than it takes remainders."""
    whole = values // np.uint64(prime)
    whole *= np.uint64(prime)
    values -= whole
    return values


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo the prime."""
    out = np.ones(max(n, 1), np.uint32)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = _modulo(out[:more].astype(np.uint64) * np.uint64(pow(base, done, prime)), prime)
        done += more
    return out


@lru_cache(maxsize=1)
def _usual_powers() -> list[tuple[np.ndarray, np.ndarray]]:
    return _both_powers(_CACHED_SIZE)


def _both_powers(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Powers of every base and of its inverse."""
    return [(_powers(b, p, n), _powers(pow(b, -1, p), p, n)) for b, p in zip(_BASES, _PRIMES)]


class SpanHasher:
    """62-bit hashes, spread over 64 bits, of any spans of one byte buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = _usual_powers() if n < _CACHED_SIZE else _both_powers(n + 1)
        self._parts = []
        for prime, codes, (up, down) in zip(_PRIMES, _BYTE_CODES, powers):
            sums, terms = np.zeros(n + 1, np.uint64), codes[data]
            terms *= up[:n]
            np.cumsum(_modulo(terms, prime), out=sums[1:])
            self._parts.append((prime, sums, down))

    def _hash(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        high, low = (_modulo(_modulo(sums[ends] - sums[starts], prime) * down[:len(sums)][starts], prime)
                     for prime, sums, down in self._parts)
        return mix(high << np.uint64(32) | low)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hash(starts, ends)

    def sliding(self, width: int) -> np.ndarray:
        """Hashes of all spans of ``width`` bytes, by start."""
        n = len(self._parts[0][1]) - width
        return self._hash(slice(0, n), slice(width, None)) if n > 0 else np.zeros(0, np.uint64)
