"""Vectorized word splitting for Arrow text batches, without allocating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 17

SPACE, NEWLINE = ord(" "), ord("\n")
_HASH_BASE = 0x9E3779B97F4A7C15

Spans = tuple[np.ndarray, np.ndarray]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which diffuses every input bit across all 64 output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent values."""
    return mix64(hashes[:-1] * _HASH_BASE + hashes[1:])


def find_true_runs(mask: np.ndarray) -> Spans:
    """Return the start and end offsets of each run of True values. The mask must end with False."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[0::2], edges[1::2]


class TextBlock:
    """The `rows` slice of a batch as one UTF-8 byte array of newline-terminated texts. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, rows: slice):
        terminated = pc.binary_join_element_wise(
            texts[rows].cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        _, offsets, data = terminated.buffers()
        self.rows = rows
        self.bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1)
        self.data = np.frombuffer(data, np.uint8, self.bounds[-1])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def is_visible(self) -> np.ndarray:
        """Return a mask of bytes that are not ASCII whitespace. Each run of True values is a word."""
        return (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )

    def starts_character(self) -> np.ndarray:
        """Return a mask of bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def is_alphanumeric(self) -> np.ndarray:
        """Return a mask of bytes in ASCII letters and digits, or in non-ASCII characters outside the punctuation blocks."""
        data, case_folded = self.data, self.data | 0x20
        mask = (
            (data >= 0x80)
            | (case_folded >= ord("a")) & (case_folded <= ord("z"))
            | (data >= ord("0")) & (data <= ord("9"))
        )
        latin1_symbol_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero((data == 0xE2) | (data == 0xE3))
        general_and_cjk_punct_starts = three_byte_starts[
            data[three_byte_starts + 1] == 0x80
        ]
        for starts, width in (
            (latin1_symbol_starts, 2),
            (general_and_cjk_punct_starts, 3),
        ):
            mask.put(starts[:, None] + np.arange(width), False, mode="clip")
        return mask

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. `positions` must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )

    def per_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the occurrences of each text in `text_indices`, or sum `weights` per text if given."""
        return np.bincount(text_indices, weights, len(self))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each span from one prefix sum. Hashes are consistent across blocks."""
        size = len(self.data)
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        prefix_sums = np.cumulative_sum(powers * self.data, include_initial=True)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers[size - 1 - starts]
            * pow(_HASH_BASE, -size, 1 << 64)
        )

    def codes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Dictionary-encode ascending spans. Spans share a zero-based code if and only if their bytes are equal."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return (
            spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Yield consecutive texts in blocks of about `block_bytes`. Texts are never split, even if they exceed that size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    for start, end in pairwise([*block_starts.tolist(), len(texts)]):
        yield TextBlock(texts, slice(start, end))
