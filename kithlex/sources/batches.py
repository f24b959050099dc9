"""Split a table into consecutive batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_BATCHES = 3

# Row index within the source Parquet file.
STORED_ORDER = "_metadata.row_index"


def split_into_batches(
    df: DataFrame, order: str = STORED_ORDER, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into similarly sized batches by a non-null numeric or timestamp column."""
    sort_key = F.col(order).cast("double")
    quantiles = df.select(
        F.percentile_approx(
            sort_key, [i / num_batches for i in range(num_batches)], 100
        )
    ).first()[0]
    bounds = [float("-inf"), *(quantiles or [])[1:], float("inf")]
    return [
        df.where((sort_key > low) & (sort_key <= high))
        for low, high in pairwise(bounds)
    ]
