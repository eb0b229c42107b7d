"""Prefix polynomial hashes over byte buffers, vectorised with numpy.

One cumulative pass over a buffer gives the hash of any span in constant
time, which is what repeated-text detection needs: hashes of every window,
of whole words and lines, or of two spans being compared for a common prefix.

Hashes are polynomials modulo 2**64 over a pseudo-random code per byte value.
Equal spans always have equal hashes. Unequal spans hardly ever do, except for
some of a regular build and 1,024 bytes or more, such as a Thue-Morse sequence and its
opposite; where that matters, callers compare the bytes too.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


class PrefixHashes:
    """Hashes of any span of ``data`` (uint8 array) from one cumulative pass."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.size = len(data)
        powers = np.full(self.size + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:-1], out=self._sums[1:])
        # powers of the inverse take a span's place in the buffer out of its hash
        self._back = powers[::-1] * np.uint64(pow(pow(int(BASE), -1, 2**64), self.size, 2**64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair, the same in any buffer."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from every start that has so many."""
        if self.size < length:
            return np.empty(0, np.uint64)
        count = self.size - length + 1
        return mix((self._sums[length:] - self._sums[:count]) * self._back[:count])
