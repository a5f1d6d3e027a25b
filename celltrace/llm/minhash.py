"""SuperMinHash signatures of sets of 64-bit hashes.

Every element draws a random permutation of the signature's slots and puts the
value `rank + fraction` into the slot that its permutation visits at that rank;
each slot keeps its smallest value. Because one element never uses a rank twice,
the estimate varies less than with independent hash functions. Ranks are worked
through for all sets at once, and a set leaves as soon as no later rank could
lower any of its slots: after two or three ranks for a text of ordinary length.
"""

from __future__ import annotations

import numpy as np

from celltrace.llm.words import mix

_STEP = 0xD1342543DE82EF95
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One row of `slots` values per set; set i holds elements[bounds[i]:bounds[i + 1]]."""
    sets = len(bounds) - 1
    result = np.full((sets, slots), _EMPTY)
    flat = result.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    swaps: list[np.ndarray] = []
    for rank in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((rank + 1) * _STEP % (1 << 64)))
        swap = rank + ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - rank) >> np.uint64(24)).astype(np.int32)
        np.minimum.at(flat, owner * slots + _visited(swap, swaps), np.uint64(rank << 48) | draw >> np.uint64(16))
        open_sets = result.max(axis=1) >= np.uint64((rank + 1) << 48)
        going = open_sets[owner]
        swaps = [s[going] for s in [*swaps, swap]]
        elements, owner = elements[going], owner[going]
    return result


def _visited(position: np.ndarray, swaps: list[np.ndarray]) -> np.ndarray:
    """Slot at `position` after the earlier swaps of positions (i, swaps[i]), traced back to the start."""
    position = position.copy()
    for i in range(len(swaps) - 1, -1, -1):
        here, there = position == i, position == swaps[i]
        position[there] = i
        position[here] = swaps[i][here]
    return position


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of `rows` neighbouring slots; equal bands of two sets have equal keys."""
    bands = signature.shape[1] // rows
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(_STEP) + signature[:, i:bands * rows:rows])
    return keys


def bands_for(similarity: float, rows: int, miss: float = 1e-6) -> int:
    """Bands needed so that a pair of this similarity shares none with probability `miss` at most."""
    return int(np.ceil(np.log(miss) / np.log1p(-(similarity ** rows))))
