"""Vectorised SuperMinHash signatures (Ertl, 2017) and LSH banding."""

from collections.abc import Sequence

import numpy as np

from jobmart.llm.words import mix64

NUM_SLOTS = 256
_EMPTY_SLOT = np.iinfo(np.uint64).max
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_FRACTION_BITS = np.uint64(40)


def compute_signatures(
    sets: Sequence[np.ndarray], num_slots: int = NUM_SLOTS
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set of 64-bit hashes.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets. Each element draws
    its own permutation of the slots and gives the slot at rank j the candidate value j plus a random fraction; each
    slot keeps its minimum. No element can have a low rank in every slot, so variance is lower than with independent
    minima. All elements advance in lockstep, and a set stops once its slots are filled, as later candidates are larger.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])
    active_sets, swaps = np.flatnonzero([len(hashes) for hashes in sets]), []
    while len(active_sets):
        rank = len(swaps)
        swap_index, fraction = draw_shuffle_step(elements, rank, num_slots)
        candidates = (np.uint64(rank) << _FRACTION_BITS) | fraction
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + _resolve_slot(swap_index, swaps),
            candidates,
        )
        swaps.append(swap_index)
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.all():
            active_sets = active_sets[has_empty_slot]
            active_idx = np.flatnonzero(np.isin(set_ids, active_sets, kind="table"))
            elements, set_ids, swaps = (
                elements[active_idx],
                set_ids[active_idx],
                [swap[active_idx] for swap in swaps],
            )
    return signatures


def draw_shuffle_step(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the swap index and random fraction for step ``rank`` of each element's Fisher-Yates shuffle."""
    bits = mix64(elements + np.uint64((rank + 1) * _SPLITMIX_INCREMENT % 2**64))
    offset = ((bits >> _FRACTION_BITS) * np.uint64(num_slots - rank)) >> (
        np.uint64(64) - _FRACTION_BITS
    )
    return offset.astype(np.int16) + np.int16(rank), bits & (
        (np.uint64(1) << _FRACTION_BITS) - np.uint64(1)
    )


def _resolve_slot(swap_index: np.ndarray, swaps: list[np.ndarray]) -> np.ndarray:
    """Find the slot at ``swap_index`` by undoing earlier swaps, which is cheaper than storing each permutation."""
    slot = swap_index.copy()
    for rank in reversed(range(len(swaps))):
        slot[slot == swaps[rank]] = rank
    return slot


def choose_band_width(
    similarity: float, miss_rate: float, num_slots: int = NUM_SLOTS
) -> int:
    """Return the largest band width whose false negative rate at ``similarity`` is at most ``miss_rate``, else 1."""
    valid_widths = [
        width
        for width in range(1, num_slots + 1)
        if (1 - similarity**width) ** (num_slots // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each complete band of each signature to a 64-bit key, seeded by band index to keep bands distinct."""
    num_bands = signatures.shape[1] // width
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for offset in range(width):
        keys = mix64(keys + signatures[:, offset : num_bands * width : width])
    return keys.view(np.int64)
