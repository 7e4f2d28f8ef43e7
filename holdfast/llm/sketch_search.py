"""Find all pairs of short sketches within a Hamming radius using multi-index block probing.

The Hamming distance from a fixed sketch is linear in the bits of the other sketch, so one matrix product computes
many distances. Each distance needs only a few bits, so a *bundle* of sketches is packed into one float64, with one
bit *field* per sketch. Every sum is an integer below 2 ** 53, so the product is exact regardless of summation order.
"""

from collections.abc import Iterator

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    chunk_runs,
)
from holdfast.llm.buckets import SKETCH_BYTES

PRODUCTS_AT_ONCE = 1 << 19
_BITS, _BLOCKS = 8 * SKETCH_BYTES, 4
_BLOCK_BITS = _BITS // _BLOCKS
_OTHER_BITS = _BITS - _BLOCK_BITS
_BLOCK_VALUES = np.arange(1 << _BLOCK_BITS)
# In [2 ** 52, 2 ** 53), the mantissa bits of a float64 equal the low bits of the integer it represents.
_EXACT_BITS = 52
_NO_BITS = np.uint64(0)

Pairs = tuple[np.ndarray, np.ndarray]


def find_close_sketch_pairs(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield all pairs of left and right indices whose sketches are within the Hamming radius.

    A pair may be yielded more than once, and in either order if both sides are the same array.
    """
    for _ in range(_BLOCKS if radius >= 0 else 0):
        yield from _close_in_lowest_block(sketches, left, right, min(radius, _BITS))
        sketches = (
            sketches >> _BLOCK_BITS | (sketches & len(_BLOCK_VALUES) - 1) << _OTHER_BITS
        )


class _SketchBundles:
    """Sketches packed into bundles by lowest block value. ``per_value`` holds the bundle count for each value.

    In the product of a bundle's ``weights`` and another sketch's ``_sketch_terms``, each field holds the radius minus
    the distance, biased by the field's highest bit. That bit is therefore set if and only if the pair is within the
    radius. The parity term rounds the difference down to an even number, so adjacent fields can overlap by one bit.
    """

    def __init__(self, sketches: np.ndarray, indices: np.ndarray, radius: int):
        max_distance = _OTHER_BITS + radius // _BLOCKS
        self._stride = max(radius, max_distance - radius - 1).bit_length()
        self._fields = (_EXACT_BITS - 1) // self._stride
        field_scales = 2.0 ** (self._stride * np.arange(self._fields))
        self.one_each = int(field_scales.sum())
        self.close_bits = np.uint64(self.one_each << self._stride)

        indices, counts = _sort_by_lowest_block(sketches, indices)
        self.per_value = -(-counts // self._fields)
        offsets = self._fields * lengths_to_offsets(self.per_value)
        # Padding fields hold only the block value and are never emitted as matches.
        members = offsets_to_run_ids(offsets).view(np.uint64)
        self._places = np.zeros(len(members), np.int64)
        filled_slots = concat_ranges(offsets[:-1], counts)
        members[filled_slots], self._places[filled_slots] = sketches[indices], indices
        bundle_sizes = np.bincount(filled_slots // self._fields)
        self._used_bits = ((2 << self._stride * bundle_sizes) - 1).view(np.uint64)

        terms = _sketch_terms(members, radius % 2).view(np.int8)
        coefficients = 2 * terms - 1
        coefficients[:, -1] = (
            (1 << self._stride) + radius - terms[:, :-1].sum(axis=1, dtype=np.int8)
        )
        self.weights = np.einsum(
            "f,bft->bt",
            field_scales,
            coefficients.reshape(-1, self._fields, terms.shape[1]),
        )
        self.weights[:, -1] += 2.0**_EXACT_BITS

    def paired(
        self, rows: np.ndarray, bundle_ids: np.ndarray, match_bits: np.ndarray
    ) -> Iterator[Pairs]:
        """Pair each row with the members of its bundle whose bit is set in ``match_bits``."""
        match_bits = match_bits & self._used_bits.take(bundle_ids)
        while len(remaining := (match_bits != 0).nonzero()[0]):
            rows = rows.take(remaining)
            bundle_ids = bundle_ids.take(remaining)
            match_bits = match_bits.take(remaining)
            decremented = match_bits - 1
            fields = (np.bitwise_count(decremented ^ match_bits) - 2) // self._stride
            yield rows, self._places.take(self._fields * bundle_ids + fields)
            match_bits &= decremented


def _close_in_lowest_block(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[Pairs]:
    (rows, row_counts), bundles = _sort_by_lowest_block(sketches, left), _SketchBundles(
        sketches, right, radius
    )
    terms = _sketch_terms(sketches[rows], 0).T
    block_values = np.flatnonzero(row_counts)
    flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
    flip_distances = np.bitwise_count(flip_masks) * float(bundles.one_each)
    bundle_offsets = lengths_to_offsets(bundles.per_value)
    bundle_counts = bundles.per_value[block_values[:, None] ^ flip_masks]
    if left is right:
        bundle_counts[block_values[:, None] ^ flip_masks < block_values[:, None]] = 0

    # Each tile compares a slice of the rows sharing one block value against all bundles probed for that value.
    tiles = _split_into_tiles(
        lengths_to_offsets(row_counts)[block_values],
        row_counts[block_values],
        bundle_counts.sum(axis=1),
    )
    for batch in chunk_runs(
        lengths_to_offsets(tiles[-2] * tiles[-1]), PRODUCTS_AT_ONCE
    ):
        value_ids, row_starts, heights, widths = tiles[:, batch]
        probe_counts = bundle_counts[value_ids].ravel()
        bundle_ids = concat_ranges(
            bundle_offsets[block_values[value_ids, None] ^ flip_masks].ravel(),
            probe_counts,
        )
        block_distances = np.repeat(
            np.tile(flip_distances, len(value_ids)), probe_counts
        )
        tile_offsets = lengths_to_offsets(heights * widths)
        col_starts = lengths_to_offsets(widths)[:-1]
        # When neither operand is transposed, BLAS multiplies small matrices without copying them first.
        batch_terms = terms[:, row_starts[0] : row_starts[-1] + heights[-1]].astype(
            np.float64, order="C"
        )
        match_bits = np.empty(tile_offsets[-1], np.uint64)
        is_match = np.empty(tile_offsets[-1], bool)
        products = match_bits.view(np.float64)
        layout = np.array(
            [row_starts - row_starts[0], heights, col_starts, widths, tile_offsets[:-1]]
        )
        for row, height, col, width, offset in layout.T.tolist():
            weights = bundles.weights.take(bundle_ids[col : col + width], axis=0)
            tile = slice(offset, offset + height * width)
            weights[:, -1] -= block_distances[col : col + width]
            np.matmul(
                weights,
                batch_terms[:, row : row + height],
                out=products[tile].reshape(width, height),
            )
            # Scan the tile for matches while it is still in the CPU cache.
            fields = match_bits[tile]
            fields &= bundles.close_bits
            np.not_equal(fields, _NO_BITS, out=is_match[tile])
        (matches,) = is_match.nonzero()
        match_counts = np.diff(np.searchsorted(matches, tile_offsets))
        tile_positions = (matches - tile_offsets[:-1].repeat(match_counts)).astype(
            np.uint32
        )
        tile_cols, tile_rows = np.divmod(
            tile_positions, heights.astype(np.uint32).repeat(match_counts)
        )
        yield from bundles.paired(
            rows.take(row_starts.repeat(match_counts) + tile_rows),
            bundle_ids.take(col_starts.repeat(match_counts) + tile_cols),
            match_bits.take(matches),
        )


def _sort_by_lowest_block(
    sketches: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices sorted by their sketch's lowest block, and the count for each block value."""
    keys = (sketches[indices] & len(_BLOCK_VALUES) - 1).astype(np.uint16)
    return indices[np.argsort(keys, kind="stable")], np.bincount(
        keys, minlength=len(_BLOCK_VALUES)
    )


def _sketch_terms(sketches: np.ndarray, parity_flip: int) -> np.ndarray:
    """Return one row per sketch: the bits outside its lowest block, its parity bit, and a constant 1."""
    parity = (np.bitwise_count(sketches) & 1 ^ parity_flip).astype(np.uint64)
    packed = (
        (sketches >> _BLOCK_BITS | (parity | 2) << _OTHER_BITS)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    return np.unpackbits(packed, axis=1, count=_OTHER_BITS + 2, bitorder="little")


def _split_into_tiles(
    row_starts: np.ndarray, heights: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Split rectangles by row into tiles of bounded size. Return four rows: rectangle id, start row, height, width."""
    rows_per_tile = np.maximum(PRODUCTS_AT_ONCE // np.maximum(widths, 1), 1)
    tile_counts = -(-heights // rows_per_tile) * (widths > 0)
    rect_ids = offsets_to_run_ids(lengths_to_offsets(tile_counts))
    row_offsets = concat_ranges(0, tile_counts) * rows_per_tile[rect_ids]
    return np.stack(
        [
            rect_ids,
            row_starts[rect_ids] + row_offsets,
            np.minimum(rows_per_tile[rect_ids], heights[rect_ids] - row_offsets),
            widths[rect_ids],
        ]
    )
