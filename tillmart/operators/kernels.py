"""NumPy kernels for the two matrix products computed inside Spark tasks.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_CHUNK = 2_000_000
ROWS_PER_OUTPUT = 64
CUSTOMERS_PER_BLOCK = 128


def _chunk_baskets(
    batches: Iterator[pa.RecordBatch], entries_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole baskets, flushing as soon as `entries_per_chunk` is reached, even mid-batch."""
    buffer, num_entries = [], 0
    for batch in batches:
        while len(batch):
            cumulative_entries = num_entries + np.cumsum(
                batch["items"].value_lengths().to_numpy()
            )
            num_rows = min(
                len(batch), np.searchsorted(cumulative_entries, entries_per_chunk) + 1
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            num_entries = cumulative_entries[num_rows - 1]
            if num_entries >= entries_per_chunk:
                yield pa.concat_batches(buffer)
                buffer, num_entries = [], 0
    if num_entries:
        yield pa.concat_batches(buffer)


def _sum_weights_by_code(
    codes: np.ndarray, weights: np.ndarray, cardinality: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum positive weights per code, using a dense accumulator, or sorting if the codes are sparse."""
    if 16 * len(codes) >= cardinality:
        sums = np.bincount(codes, weights)
        unique_codes = np.flatnonzero(sums)
        return unique_codes, sums[unique_codes]
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    return unique_codes, np.bincount(inverse, weights)


def gram_matrix(
    batches: Iterator[pa.RecordBatch], entries_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of B'WB per `context`, where B is each chunk's basket-by-item matrix.

    Uses row-wise sparse multiplication (Gustavson, 1978): an item's row is the weighted sum of the
    items that follow it in each basket. Memory usage is proportional to the chunk size.
    """
    for chunk in _chunk_baskets(batches, entries_per_chunk):
        yield from _gram_rows(chunk)


def _gram_rows(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    items = chunk["items"].flatten().dictionary_encode()
    contexts = chunk["context"].dictionary_encode()
    codes = items.indices.to_numpy()
    cardinality = len(items.dictionary)
    sizes = chunk["items"].value_lengths().to_numpy()
    weights = chunk["weight"].to_numpy()
    basket_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    basket_ends = np.cumsum(sizes)

    row_keys = (
        contexts.indices.to_numpy().astype(np.int64)[basket_ids] * cardinality + codes
    )
    sort_order = np.argsort(row_keys, kind="stable")
    row_keys.sort()
    row_offsets = np.r_[
        0, np.flatnonzero(row_keys[1:] != row_keys[:-1]) + 1, len(row_keys)
    ]
    for start in range(0, len(row_offsets) - 1, ROWS_PER_OUTPUT):
        sparse_rows = []
        for row_start, row_end in pairwise(
            row_offsets[start : start + ROWS_PER_OUTPUT + 1]
        ):
            entries = sort_order[row_start:row_end]
            row_baskets = basket_ids[entries]
            lengths = basket_ends[row_baskets] - entries - 1
            ends = np.cumsum(lengths)
            positions = np.repeat(entries + 1 + lengths - ends, lengths) + np.arange(
                ends[-1]
            )
            b_codes, sums = _sum_weights_by_code(
                codes[positions], np.repeat(weights[row_baskets], lengths), cardinality
            )
            sparse_rows.append((np.full(len(b_codes), entries[0]), b_codes, sums))
        a_positions, b_codes, sums = map(np.concatenate, zip(*sparse_rows))
        columns = [
            items.dictionary.take(codes[a_positions]),
            items.dictionary.take(b_codes),
            sums.astype(float),
        ]
        yield pa.record_batch(
            [chunk["context"].take(basket_ids[a_positions]), *columns],
            ["context", "a", "b", "weight"],
        )


def _quantize_factors(table: pa.Table) -> np.ndarray:
    """Quantize `factors` to fixed point so that dot products are exact regardless of summation order."""
    return np.rint(
        table["factors"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
        * 2**18
    )


def best_unowned(places: int, customers: pa.Table, products: pa.Table) -> pa.Table:
    """Return each customer's top `places` products not already in their `items`; ties go to the lowest `item`."""
    products = products.sort_by("item")
    items = products["item"].to_numpy()
    item_factors = _quantize_factors(products)
    candidates = []
    for start in range(0, len(customers), CUSTOMERS_PER_BLOCK):
        block = customers.slice(start, CUSTOMERS_PER_BLOCK)
        scores = _quantize_factors(block) @ item_factors.T / 2**36
        item_lists = block["items"].combine_chunks()
        customer_indices = np.repeat(np.arange(len(block)), item_lists.value_lengths())
        owned_items = item_lists.flatten().to_numpy()
        in_tile = np.isin(owned_items, items)
        scores[
            customer_indices[in_tile], np.searchsorted(items, owned_items[in_tile])
        ] = -np.inf
        for _ in range(places):
            best_indices = scores.argmax(axis=1)
            rows = np.flatnonzero(
                np.isfinite(scores[np.arange(len(block)), best_indices])
            )
            columns = [
                block["customer_id"].take(rows),
                items[best_indices[rows]],
                scores[rows, best_indices[rows]],
            ]
            candidates.append(pa.table(columns, ["customer_id", "item", "score"]))
            scores[rows, best_indices[rows]] = -np.inf
    return pa.concat_tables(candidates).combine_chunks()
