"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tillmart.storage.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data directory without enforcing a schema."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def literal_array(rows: Sequence[Sequence], fields: str) -> Column:
    """Build a literal array of structs with the given DDL `fields`."""
    return array(*(struct(*map(lit, row)) for row in rows)).cast(
        f"array<struct<{fields}>>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Deterministically sample up to `max_rows` rows by taking the lowest hashes of `keys`.

    A limit alone would send `max_rows` rows from every partition to a single task. Prefiltering on the
    hash reduces this to about twice `max_rows` in total.
    """
    key_hash = shiftrightunsigned(xxhash64(*keys), 1)
    return (
        df.filter(key_hash / 2.0**63 * df.count() <= 2 * max_rows + 100)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text` and `label` for a sample of at most `max_examples` labelled document ids.

    Capping the sample lets the labels be broadcast, which avoids shuffling the text for the join.
    Rows of `labels` with a null id or label are ignored.
    """
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    sampled_labels = bounded_sample(
        valid_labels, max_examples, "doc_id", "label"
    ).distinct()
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
