"""Bit-parallel edit distance between symbol sequences, using arbitrary-precision integers.

Each column of the dynamic programming matrix is stored as two bit vectors, which mark the cells
with a vertical delta of +1 and -1. See Myers, "A fast bit-vector algorithm for approximate string
matching based on dynamic programming" (1999). For the banded variant, see Hyyrö, "A bit-vector
algorithm for computing Levenshtein and Damerau edit distances" (2003).
"""

from collections.abc import Hashable, Sequence

Symbols = Sequence[Hashable]


def best_occurrence(pattern: Symbols, text: Symbols) -> tuple[int, int]:
    """Return (edit distance, end offset) for the substring of `text` closest to `pattern`.

    Ties are broken by the earliest end offset.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = (full_mask + 1) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | (full_mask & ~(diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            best_match = min(best_match, (distance, end))
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return best_match


def banded_distance(left: Symbols, right: Symbols, max_edits: int) -> int | None:
    """Return the edit distance, or None if it exceeds `max_edits`.

    Only the diagonals reachable within the limit are computed, at most `max_edits` + 1. The bit
    vectors shift down one row per column. The distance is tracked along the diagonal that ends in
    the bottom-right cell of the matrix, where it never decreases.
    """
    rows, columns = sorted((left, right), key=len)
    distance = len(columns) - len(rows)
    if distance > max_edits:
        return None
    lower_bandwidth = (max_edits - distance) // 2
    upper_bandwidth = distance + lower_bandwidth
    full_mask = (1 << (upper_bandwidth + lower_bandwidth + 1)) - 1
    final_diag_bit = 1 << lower_bandwidth
    vert_neg = (1 << upper_bandwidth) - 1
    vert_pos = full_mask ^ vert_neg

    # Map each symbol to its first tracked row and a bitmask of its occurrences from that row on.
    symbol_masks: dict[Hashable, tuple[int, int]] = {}
    for column in range(-lower_bandwidth, len(columns)):
        top_row = column - upper_bandwidth
        bottom_row = column + lower_bandwidth
        if bottom_row < len(rows):
            base_row, mask = symbol_masks.get(rows[bottom_row], (bottom_row, 0))
            if base_row < top_row:
                base_row, mask = top_row, mask >> (top_row - base_row)
            symbol_masks[rows[bottom_row]] = base_row, mask | 1 << (
                bottom_row - base_row
            )
        if column < 0:
            continue
        base_row, mask = symbol_masks.get(columns[column], (top_row, 0))
        match_mask = (
            mask << (base_row - top_row)
            if base_row >= top_row
            else mask >> (top_row - base_row)
        )
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & full_mask
        if not diag_zero & final_diag_bit:
            distance += 1
            if distance > max_edits:
                return None
        horiz_pos = vert_neg | (full_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | (full_mask ^ (diag_zero | horiz_pos))
        vert_neg = diag_zero & horiz_pos
    return distance
