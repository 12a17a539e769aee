"""Vectorised 64-bit hashes of byte spans and words, computed from prefix sums."""

from __future__ import annotations

import numpy as np

from supplyscope.llm.rows import BLANKS

#: Two primes below 2**32, whose products fit in 64 bits, and the base of the powers that weigh each byte.
_PRIMES = (4294967291, 4294967279)
_BASE = 0x9E3779B1
_powers: dict[tuple[int, int], np.ndarray] = {}


def _rest(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``; division by a constant is much faster than the remainder operator."""
    return x - x // np.uint64(prime) * np.uint64(prime)


def _power_table(base: int, prime: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``prime`` for i below ``n``; grown by doubling and kept."""
    table = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate((table, _rest(table * np.uint64(pow(base, len(table), prime)), prime)))
    _powers[base, prime] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A fixed random number for each byte value.
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class SpanHashes:
    """Hashes of any spans of one byte array; equal spans have equal hashes wherever they lie.

    A span is a polynomial modulo two primes. Modulo a power of two, as plain
    64-bit arithmetic gives it, some regular strings would collide for every base.
    """

    def __init__(self, data: np.ndarray) -> None:
        n = len(data)
        self.parts = []
        for prime in _PRIMES:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_rest((BYTE_CODES[data] >> np.uint64(32)) * _power_table(_BASE, prime, n), prime), out=sums[1:])
            self.parts.append((prime, _rest(sums, prime), _power_table(pow(_BASE, -1, prime), prime, n + 1)))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of each span ``[start, stop)``; its length counts too."""
        high, low = (
            _rest(_rest(sums[stops] + np.uint64(prime) - sums[starts], prime) * inverse[starts], prime) for prime, sums, inverse in self.parts
        )
        return mix((high << np.uint64(32) | low) + (stops - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def ascii_lower_bytes(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z lower-cased."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text: start, stop, and how many words lie before each text's start.

    Words are runs of bytes other than blanks; texts, cut at ``bounds``, never share one.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_IS_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cut = np.unique(cuts[inside[cuts] & inside[cuts - 1]]) if len(cuts) else cuts
    begins[cut] = True
    stops[cut] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.searchsorted(starts, bounds)
