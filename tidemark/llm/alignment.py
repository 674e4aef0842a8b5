"""Check whether two sequences are within a given edit distance using banded alignment."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 8
_CELLS_PER_BATCH = 1 << 22


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Most near-duplicates align close to the diagonal, so the band starts narrow. It is widened until
    an alignment is found or every path within ``max_distance`` has been tried.
    """
    short, long = sorted((left, right), key=len)
    edit_budget = max_distance - (len(long) - len(short))
    if edit_budget < 0:
        return False
    for _ in ("start", "end"):
        mismatches = short != long[: len(short)]
        if np.count_nonzero(mismatches) <= edit_budget:
            return True
        # Trimming a common prefix or suffix preserves the distance, as does reversing both inputs.
        short = short[mismatches.argmax() :][::-1]
        long = long[mismatches.argmax() :][::-1]
    max_margin = edit_budget // 2
    margin = _INITIAL_BAND_MARGIN
    while margin < max_margin:
        if _aligns_within_band(short, long, margin, edit_budget):
            return True
        margin *= 8
    return _aligns_within_band(short, long, max_margin, edit_budget)


def _aligns_within_band(
    short: np.ndarray, long: np.ndarray, margin: int, edit_budget: int
) -> bool:
    """Return whether the banded distance is at most the length difference plus ``edit_budget``.

    The band spans the start and end diagonals plus ``margin`` more on each side. Each column is a
    bit vector with one bit per diagonal, as in Hyyrö's variant of Myers' algorithm (2003).
    ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
    ``d0`` marks zero diagonal deltas.
    """
    width = len(long) - len(short) + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (width - margin - 1)
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for match_mask in _match_masks(short, long, margin, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & final_diagonal:
            edit_budget -= 1
            if edit_budget < 0:
                return False
        hp = vn | band_mask ^ (d0 | vp)
        hn = d0 & vp
        d0_shifted = d0 >> 1
        vn = d0_shifted & hp
        vp = hn | band_mask ^ (d0_shifted | hp)
    return True


def _match_masks(
    short: np.ndarray, long: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield a bitmask per item of ``short`` marking the band diagonals where ``long`` matches."""
    windows = sliding_window_view(np.pad(long, margin), width)
    in_bounds = sliding_window_view(np.pad(np.ones(len(long), bool), margin), width)
    batch_size = max(1, _CELLS_PER_BATCH // width)
    bytes_per_mask = (width + 7) // 8
    for start in range(0, len(short), batch_size):
        rows = slice(start, start + batch_size)
        matches = (windows[rows] == short[rows, None]) & in_bounds[rows]
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for offset in range(0, len(packed), bytes_per_mask):
            yield int.from_bytes(packed[offset : offset + bytes_per_mask], "little")
