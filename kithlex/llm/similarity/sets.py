"""Per-document shingle sets, pruned to the shingles that occur in more than one document."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from kithlex.llm import documents, exchange
from kithlex.llm.arrays import Ragged, tally
from kithlex.llm.similarity.threshold import Threshold
from kithlex.llm.tasks import balanced_group_count, map_group_pairs, map_groups
from kithlex.llm.words import shingle_sets

_PROFILE_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("size", pa.int64()),
        ("shared", pa.list_(pa.int64())),
        ("n_prefix", pa.int32()),
        ("home_at", pa.int32()),
        ("district_at", pa.int32()),
    ]
)
_PROFILE_SCHEMA = (
    "doc_id long, key_hash long, digest binary, size long, shared array<long>, n_prefix int,"
    " home_at int, district_at int"
)


def build_profiles(docs: DataFrame, width: int, threshold: Threshold) -> DataFrame:
    """Return each row's `doc_id`, `key_hash`, and its shingle set's 128-bit `digest` and `size`.

    Sets with enough shared shingles for a possible match also have:

    - `shared`: the shared shingles, rarest first, in a globally consistent order.
    - `n_prefix`: the prefix length for prefix filtering. The prefixes of linked sets overlap.
    - `home_at`: the index of the bucket key, a prefix shingle that most near duplicates also use.
    - `district_at`: the index of a coarser key, a mid-frequency shingle that less similar
      duplicates also use.
    """
    n_bytes = documents.total_bytes(docs)
    n_ranges = balanced_group_count(
        docs.sparkSession, n_bytes, 2 * exchange.BATCH_BYTES
    )
    batches = exchange.assign_batches(docs, n_bytes)
    counts = map_groups(
        batches,
        "batch",
        partial(_count, width=width, n_ranges=n_ranges),
        "range int, marks binary, counts binary, batch int",
    )
    log_freqs = map_groups(
        counts,
        "range",
        _log_document_frequencies,
        "batch int, range int, levels binary",
    )
    profile_batch = partial(_build_batch_profiles, width=width, threshold=threshold)
    return map_group_pairs(batches, log_freqs, "batch", profile_batch, _PROFILE_SCHEMA)


def _count(batch: pa.Table, width: int, n_ranges: int) -> pa.Table:
    """Count a batch's documents per shingle, using 32-bit fingerprints within each hash range.

    A collision only overestimates a shingle's frequency.
    """
    shingles, counts = tally(shingle_sets(batch["text"], width).values)
    fingerprints = shingles.astype(np.uint32)
    counts = counts.astype(np.uint32)
    runs = exchange.partition_by_hash_range(
        shingles, n_ranges, marks=fingerprints, counts=counts
    )
    return exchange.tag_with_batch(runs, batch)


def _log_document_frequencies(runs: pa.Table) -> pa.Table:
    """Return floor(log2(document frequency)) per shingle; 0 means it occurs in one document."""
    fingerprints = Ragged.from_arrow(runs["marks"], np.uint32)
    _, inverse = np.unique(fingerprints.values, return_inverse=True)
    doc_freqs = np.bincount(
        inverse, Ragged.from_arrow(runs["counts"], np.uint32).values
    )
    return exchange.build_responses(
        runs,
        fingerprints,
        levels=(np.frexp(doc_freqs)[1] - 1).astype(np.uint8)[inverse],
    )


def _build_batch_profiles(
    batch: pa.Table, answers: pa.Table, width: int, threshold: Threshold
) -> pa.Table:
    sets = shingle_sets(batch["text"], width)
    _, inverse = np.unique(sets.values, return_inverse=True)
    log_freqs = Ragged(
        exchange.concat_runs(answers, "levels", np.uint8)[inverse], sets.offsets
    )
    profiles = pa.array(
        [_build_profile(*row, threshold) for row in zip(sets, log_freqs)], _PROFILE_TYPE
    )
    keys = {name: batch[name] for name in ("doc_id", "key_hash")}
    return pa.table(keys | dict(zip(_PROFILE_TYPE.names, profiles.flatten())))


def _build_profile(
    shingles: np.ndarray, log_freqs: np.ndarray, threshold: Threshold
) -> dict:
    profile = {"digest": xxh3_128_digest(shingles), "size": len(shingles)}
    n_shared = np.count_nonzero(log_freqs)
    n_prefix = n_shared - threshold.least_overlap(len(shingles)) + 1
    if n_shared and n_prefix > 0:
        order = np.argsort(log_freqs, kind="stable")[-n_shared:]
        profile["shared"] = shingles[order].view(np.int64)
        profile["n_prefix"] = n_prefix
        key_log_freqs = log_freqs[order[[n_prefix - 1, (n_prefix - 1 + n_shared) // 2]]]
        profile["home_at"], profile["district_at"] = np.searchsorted(
            log_freqs[order], key_log_freqs
        )
    return profile
