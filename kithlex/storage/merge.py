"""Change detection for merging incoming rows into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.storage.store import Store, Table


def _as_struct(df: DataFrame, table: Table, alias: str) -> DataFrame:
    value_cols = (column for column in df.columns if column not in table.key)
    return df.select(*table.key, F.struct(*value_cols).alias(alias))


def get_newer_rows(
    store: Store, table: Table, incoming_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or are newer than the stored row by `order`.

    The `stored` struct holds the existing values, or null for new keys. Upserting only these rows
    makes writes idempotent and independent of input batching and arrival order.
    """
    stored_df = _as_struct(
        store.read(table, among=incoming_df.select(*table.key)), table, "stored"
    )
    is_newer = F.struct(*order) > F.struct(*(f"stored.{column}" for column in order))
    return incoming_df.join(stored_df, list(table.key), "left").where(
        F.isnull("stored") | is_newer
    )


def replace_rows(
    store: Store, table: Table, incoming_df: DataFrame, among: DataFrame
) -> None:
    """Replace the stored rows matching `among` with `incoming_df`, writing only the changes."""
    write_diff(store, table, store.read(table, among), incoming_df)


def write_diff(
    store: Store, table: Table, stored_df: DataFrame, incoming_df: DataFrame
) -> None:
    """Write the upserts and deletes needed to turn `stored_df` into `incoming_df`."""
    old_df = _as_struct(stored_df, table, "old")
    new_df = _as_struct(incoming_df.select(stored_df.columns), table, "new")
    changed_df = old_df.join(new_df, list(table.key), "full").where("NOT old <=> new")
    store.write(
        table, changed_df.select(*table.key, "new.*", "new"), delete_if="new IS NULL"
    )
