"""Words of a text and 64-bit hashes of runs of words, computed on whole arrays of bytes.

Words are what lies between spaces, tabs and line ends; ASCII letters are
lower-cased.  The same words give the same hashes in every process.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8 bytes; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all 64 bits; different numbers stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    while len(_powers) < n:
        inverse = np.uint64(pow(int(_STEP), -1, 2**64))
        _powers = np.concatenate([_powers, _powers * (_powers[-1:] * _STEP)])
        _inverses = np.concatenate([_inverses, _inverses * (_inverses[-1:] * inverse)])


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; of all words if there are fewer; none without words."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    text = np.frombuffer(b" ".join(words), dtype=np.uint8)
    _grow(len(text) + 1)
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[text] * _powers[:len(text)], out=sums[1:])
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(width, len(words))
    first, last = starts[:len(words) - width + 1], ends[width - 1:]
    return mix((sums[last] - sums[first]) * _inverses[first])


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct hashes of the text's runs of ``width`` words, ascending."""
    return np.unique(run_hashes(words_of(text), width))
