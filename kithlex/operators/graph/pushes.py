"""One forward-push iteration of personalized PageRank: accumulate residuals, then push them.

Between iterations, each walk is stored as one row. Its `visits` column holds the compressed state
of the `n_visits` users visited so far: id, degree, score, residual and last pushed amount.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithlex.executors import ship_package
from kithlex.operators.graph.walks import DAMPING, RESTART_PROBABILITY

_WALK_SCHEMA = """walker long, depth long, n_visits long, visits binary,
    pushes array<struct<user_id: long, share: double>>,
    contenders array<struct<user_id: long, n_friends: long, score: double, held: double>>"""

# Each visited user is stored as an id plus this many state fields, eight bytes each.
_NUM_STATE_FIELDS = 4


def advance_walks(walks: DataFrame, momentum: float, tolerance: float) -> DataFrame:
    """Apply each walk's `arrivals` and run one push iteration.

    An arrival holds a `share` and its recipients' `ids` and `degrees`. Active walks return
    `visits` and `pushes`, the `share` sent to each friend of a `user_id`. Converged walks return
    only `contenders`, their top candidates.
    """
    ship_package(walks.sparkSession)
    schema = StructType.fromDDL(_WALK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def advance_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for walker, depth, n_visits, visits, arrivals in zip(*batch.columns):
                user_ids, state = _deserialize_visits(visits.as_py(), n_visits.as_py())
                user_ids, state = _accumulate_arrivals(user_ids, state, arrivals.values)
                result = _push_residuals(user_ids, state, momentum, tolerance)
                result = result or {
                    "contenders": _select_top_candidates(user_ids, state, depth.as_py())
                }
                rows.append(
                    {"walker": walker.as_py(), "depth": depth.as_py(), **result}
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    inputs = walks.select("walker", "depth", "n_visits", "visits", "arrivals")
    return inputs.mapInArrow(advance_batches, schema)


def _accumulate_arrivals(
    user_ids: np.ndarray, state: np.ndarray, arrivals: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    # Add shares in sorted order so structurally equivalent users get identical floating-point sums.
    shares, recipient_ids, degrees = arrivals.sort(by="share").flatten()
    unique_ids, inverse_idx = np.unique(
        np.append(user_ids, recipient_ids.flatten()), return_inverse=True
    )
    existing_idx, recipient_idx = np.split(inverse_idx, [len(user_ids)])
    n_friends, _, residual, _ = new_state = np.zeros(
        (_NUM_STATE_FIELDS, len(unique_ids))
    )
    new_state[:, existing_idx] = state
    n_friends[recipient_idx] = degrees.flatten().to_numpy()
    np.add.at(
        residual,
        recipient_idx,
        np.repeat(shares.to_numpy(), recipient_ids.value_lengths().to_numpy()),
    )
    return unique_ids, new_state


def _push_residuals(
    user_ids: np.ndarray, state: np.ndarray, momentum: float, tolerance: float
) -> dict | None:
    """Push residuals above `tolerance` per friend. Return the updated walk, or `None` if converged."""
    n_friends, score, residual, pushed = state
    is_active = np.abs(residual) > tolerance * n_friends
    if not is_active.any():
        return None
    pushed = np.where(is_active, residual + momentum * (residual + pushed), 0)
    shares = (DAMPING * pushed / n_friends)[is_active]
    new_state = np.array(
        [n_friends, score + RESTART_PROBABILITY * pushed, residual - pushed, pushed]
    )
    return {
        "n_visits": len(user_ids),
        "visits": _serialize_visits(user_ids, new_state),
        "pushes": list(zip(user_ids[is_active].tolist(), shares.tolist())),
    }


def _select_top_candidates(
    user_ids: np.ndarray, state: np.ndarray, depth: int
) -> list[tuple]:
    """Return a converged walk's top `depth` users, or all if a push could exceed the cutoff score."""
    n_friends, score, residual, _ = state
    estimates = score + RESTART_PROBABILITY * residual
    order = np.argsort(-estimates, kind="stable")
    threshold = estimates[order[depth - 1 : depth]].max(initial=0)
    if (RESTART_PROBABILITY * DAMPING * residual / n_friends).max() <= threshold:
        order = order[:depth]
    columns = (user_ids, n_friends.astype(np.int64), score, residual)
    return list(zip(*(column[order].tolist() for column in columns)))


def _serialize_visits(user_ids: np.ndarray, state: np.ndarray) -> bytes:
    id_deltas = np.diff(user_ids, prepend=0)
    return pa.compress(id_deltas.tobytes() + state.tobytes(), "zstd", asbytes=True)


def _deserialize_visits(
    visits: bytes | None, n_visits: int
) -> tuple[np.ndarray, np.ndarray]:
    data = (
        pa.decompress(visits, 8 * (1 + _NUM_STATE_FIELDS) * n_visits, "zstd")
        if visits
        else b""
    )
    values = np.frombuffer(data, np.int64).reshape(1 + _NUM_STATE_FIELDS, n_visits)
    return np.cumsum(values[0]), values[1:].view(float)
