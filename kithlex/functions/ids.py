"""Helpers for parsing, pairing and formatting user ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id consists of ASCII digits with an optional sign and optional surrounding spaces. This
# pattern rules out invalid characters; Spark's cast then validates the format and range.
_INVALID_ID_CHARACTER = "[^0-9+, -]"

PAIR_COLUMNS = ["user_a", "user_b"]


def parse_id(text: Column) -> Column:
    """Parse text as a 64-bit id, returning null if it is malformed or out of range."""
    return F.when(~text.rlike(_INVALID_ID_CHARACTER), text.try_cast("long"))


def parse_ids(text: Column) -> Column:
    """Parse comma-separated ids. If any is invalid, the array is null or contains a null."""
    ids = F.split(text, ",").try_cast("array<long>")
    return F.when(text == "", F.array()).when(~text.rlike(_INVALID_ID_CHARACTER), ids)


def ordered_pair(left: str, right: str) -> list[Column]:
    """Order two non-null id columns as `user_a` (lower) and `user_b` (higher)."""
    return [
        F.least(left, right).alias("user_a"),
        F.greatest(left, right).alias("user_b"),
    ]


def explode_both_directions(left: str, right: str, *, names: tuple[str, str]) -> Column:
    """Explode a pair into two rows, one for each direction."""
    src_alias, dst_alias = names
    return F.expr(
        f"inline(array(struct({left} AS {src_alias}, {right} AS {dst_alias}),"
        f" struct({right} AS {src_alias}, {left} AS {dst_alias})))"
    )


def format_ids(ids: Column | str) -> Column:
    """Format an integer array as a comma-separated string."""
    ids_col = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(ids_col.cast("array<string>"), ",")
