"""Implicit-feedback alternating least squares (ALS) over buyers and their purchased products.

In each iteration, MLlib shuffles a buyer's factor vector to every product block they bought from, and
more purchases require more blocks. However, a product update only needs sums over its buyers. When the
sums for all products fit in a task's memory, these partial aggregates are shuffled instead of the buyers.
Both strategies use MLlib's random initialization and solve the same equations, so they give the same model.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import ArrayType, FloatType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At rank 32, this many products need 147 MB per task for sums and 4 MB on the driver for factors.
MAX_AGGREGATED_PRODUCTS = 32_768
_PRODUCTS_PER_BAND = 64
_PURCHASES_PER_SOLVE = 512


def factorise(
    buyers: DataFrame,
    products: int,
    als: ALS,
    most_summed: int = MAX_AGGREGATED_PRODUCTS,
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the `learned` factor vectors for the materialized `buyers` and each purchased `item`.

    Each buyer has an integer `user` id and a non-empty `items` array of product indices below `products`.
    """
    ratings = buyers.select(
        "user", explode("items").alias("item"), lit(1.0).alias("rating")
    )
    use_aggregation = products <= most_summed
    model = als.fit(ratings, {als.maxIter: 0} if use_aggregation else None)
    users = buyers.join(model.userFactors.toDF("user", "learned"), "user")
    items = model.itemFactors.toDF("item", "learned")
    if not use_aggregation:
        return users, items

    rank = als.getRank()
    solve = partial(_solve_factors, als.getAlpha(), als.getRegParam())
    schema = StructType([*buyers.schema]).add("learned", ArrayType(FloatType()))
    # Each task shuffles a full set of partial sums, so many small tasks would cost more than they save.
    num_partitions = max(
        als.getNumUserBlocks(), buyers.sparkSession.sparkContext.defaultParallelism
    )

    def solve_band(band: pa.Table) -> pa.Table:
        return _solve_product_factors(solve, rank, band)

    for _ in range(als.getMaxIter()):
        factor_table = (
            users.select("items", "learned")
            .coalesce(num_partitions)
            .mapInArrow(
                partial(_sum_product_moments, products, rank),
                "band int, sums array<double>",
            )
            .groupBy("band")
            .applyInArrow(solve_band, "item int, learned array<float>")
            .toArrow()
        )
        item_factors = np.zeros((products, rank), np.float32)
        item_factors[factor_table["item"].to_numpy()] = _to_matrix(
            factor_table["learned"].combine_chunks()
        )
        users = buyers.mapInArrow(
            partial(_solve_buyer_factors, solve, item_factors), schema
        )
        items = buyers.sparkSession.createDataFrame(factor_table)
    return users, items


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _append_ones(vectors: np.ndarray) -> np.ndarray:
    """Append a column of ones, so that summed outer products (moments) also contain the vector sum and count."""
    return np.column_stack([vectors, np.ones(len(vectors))])


def _solve_factors(
    alpha: float, penalty: float, own: np.ndarray, overall: np.ndarray
) -> np.ndarray:
    """Solve the ALS normal equations from the fixed factors' per-row (`own`) and global (`overall`) moments."""
    lhs = overall[:-1, :-1] + alpha * own[:, :-1, :-1]
    diagonal = np.arange(lhs.shape[1])
    lhs[:, diagonal, diagonal] += penalty * own[:, -1, -1:]
    return np.linalg.solve(lhs, (1 + alpha) * own[:, :-1, -1:])[:, :, 0].astype(
        np.float32
    )


def _solve_buyer_factors(
    solve: partial, products: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add buyer factors as `learned`, given the factors in `products`. Solves are batched by item count."""
    item_factors = _append_ones(products)
    global_moments = item_factors.T @ item_factors
    for batch in batches:
        sizes = batch["items"].value_lengths().to_numpy()
        item_ids = batch["items"].flatten().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        buyer_factors = np.empty((len(batch), products.shape[1]), np.float32)
        for size in np.unique(sizes):
            same_size_rows = np.flatnonzero(sizes == size)
            chunk_size = 1 + _PURCHASES_PER_SOLVE // size
            for rows in np.split(
                same_size_rows, range(chunk_size, len(same_size_rows), chunk_size)
            ):
                purchased_factors = item_factors[
                    item_ids[offsets[rows, None] + np.arange(size)]
                ]
                buyer_factors[rows] = solve(
                    purchased_factors.mT @ purchased_factors, global_moments
                )
        yield batch.append_column("learned", _to_list_array(buyer_factors))


def _sum_product_moments(
    products: int, rank: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each product band, yield this partition's buyer moments per product, then overall, as upper triangles."""
    upper_indices = np.triu_indices(rank + 1)
    sums = np.zeros((products + 1, len(upper_indices[0])))
    for batch in batches:
        factors = _append_ones(_to_matrix(batch["learned"]))
        item_ids = batch["items"].flatten().to_numpy()
        buyer_rows = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())[
            np.argsort(item_ids, kind="stable")
        ]
        items, counts = np.unique(item_ids, return_counts=True)
        for item, rows in zip(items, np.split(buyer_rows, np.cumsum(counts))):
            buyer_factors = factors[rows]
            sums[item] += (buyer_factors.T @ buyer_factors)[upper_indices]
        sums[-1] += (factors.T @ factors)[upper_indices]
    if sums[-1, -1]:
        for band, band_sums in enumerate(
            np.split(sums[:-1], range(_PRODUCTS_PER_BAND, products, _PRODUCTS_PER_BAND))
        ):
            row = _to_list_array(np.vstack([band_sums, sums[-1]]).reshape(1, -1))
            yield pa.record_batch([pa.array([band], pa.int32()), row], ["band", "sums"])


def _solve_product_factors(solve: partial, rank: int, band: pa.Table) -> pa.Table:
    rows, columns = np.triu_indices(rank + 1)
    sums = _to_matrix(band["sums"].combine_chunks()).sum(axis=0).reshape(-1, len(rows))
    moments = np.empty((len(sums), rank + 1, rank + 1))
    moments[:, rows, columns] = moments[:, columns, rows] = sums
    purchased_indices = np.flatnonzero(sums[:-1, -1])
    items = pa.array(
        band["band"][0].as_py() * _PRODUCTS_PER_BAND + purchased_indices, pa.int32()
    )
    return pa.table(
        [items, _to_list_array(solve(moments[purchased_indices], moments[-1]))],
        ["item", "learned"],
    )
