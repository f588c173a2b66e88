"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    exists,
    get,
    getbit,
    least,
    length,
    lit,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

# The band of 2 * MAX_EDITS + 1 cells and one carry bit must fit into a bigint.
MAX_EDITS = 30


def within_edit_distance(
    left: Column, right: Column, max_edits: int, limit: Column | None = None
) -> Column:
    """Return whether the Levenshtein distance, in code points, is at most ``max_edits``.

    Deltas between adjacent cells of the dynamic programming matrix are bit-packed into bigints that
    cover a band around the diagonal. Each character of ``right`` advances the band by one column.
    ``limit`` is an optional per-row threshold that applies where it is below ``max_edits``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"edits must be between 0 and {MAX_EDITS}")
    pair = struct(characters(left).alias("rows"), characters(right).alias("columns"))
    threshold = lit(max_edits) if limit is None else least(lit(max_edits), limit)
    # Bind the character arrays through a one-element array so that they are evaluated only once.
    is_match = exists(
        array(pair),
        lambda x: _bounded_edit_distance(x["rows"], x["columns"], max_edits)
        <= threshold,
    )
    return (F.abs(length(left) - length(right)) <= max_edits) & is_match


def characters(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return F.slice(split(text, ""), 1, length(text))


def _bounded_edit_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``, otherwise some value above that."""
    band_mask = 2 ** (2 * max_edits + 1) - 1
    above_diagonal_mask = 2**max_edits - 1
    length_diff = size(rows) - size(columns)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        fields = {"rises": vp, "falls": vn, "distance": distance}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def advance_band(state: Column, column: Column) -> Column:
        # Hyyrö's delta vectors: vp/vn = vertical +1/-1, hp = horizontal +1, d0 = diagonal 0.
        vp, vn = state["rises"], state["falls"]
        match_bits = (
            when(
                get(rows, column + bit - max_edits) == columns[column], 2**bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

        def compute_d0(match_mask: Column) -> Column:
            carries = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
            return carries.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            shifted_d0 = shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(bitwise_not(shifted_d0.bitwiseOR(hp)))
            # Track the distance along the diagonal that ends in the last cell of the matrix.
            distance = state["distance"] + 1 - getbit(d0, length_diff + max_edits)
            return make_state(
                next_vp.bitwiseAND(band_mask), shifted_d0.bitwiseAND(hp), distance
            )

        match_masks = array(reduce(add, match_bits, lit(0).cast("long")))
        next_state = transform(transform(match_masks, compute_d0), compute_next_state)[
            0
        ]
        return when(state["distance"] > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(band_mask - above_diagonal_mask),
        lit(above_diagonal_mask),
        F.abs(length_diff),
    )
    return aggregate(
        transform(columns, lambda _, column: column), initial_state, advance_band
    )["distance"]
