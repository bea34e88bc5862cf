"""Word shingles of whole texts as sets of 64-bit hashes, and their similarity sketches.

Sketches are filled by rounds of hashed bin placement: in each round every set
member falls into one bin with a random value, and a bin keeps the smallest
(round, value) it has seen.  Large sets fill all bins in the first round; small
ones take more, and from round `bins` on each round fills its own bin, so every
coordinate is set after 2 * bins rounds at the latest.  Two sets agree in a
coordinate with the probability of their Jaccard similarity, with the
concentration of independent samples.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BINS = 252
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `size` words, A-Z in lower case.

    A text with fewer words is one run; without words the set is empty.
    """
    # bytes.lower() and bytes.split() know ASCII letters and blanks only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs + hashes[k:len(words) - size + 1 + k]) * _ODD
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of `bins` values for each set; sets must not be empty."""
    out = np.full((len(sets), bins), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    open_sets = np.arange(len(sets))
    for step in range(2 * bins):
        if not len(open_sets):
            break
        members = np.concatenate([sets[i] for i in open_sets])
        rows = np.repeat(open_sets * bins, [len(sets[i]) for i in open_sets])
        drawn = mix(members + np.uint64((step + 1) * int(_ODD) % (1 << 64)))
        bin_of = (drawn % np.uint64(bins)).astype(np.int64) if step < bins else step - bins
        np.minimum.at(flat, rows + bin_of, (np.uint64(step) << np.uint64(54)) | (drawn >> np.uint64(10)))
        open_sets = open_sets[(out[open_sets] == np.iinfo(np.uint64).max).any(1)]
    return out
