"""Build the suffix array and longest common prefix (LCP) array for a shard."""

import numpy as np

from kithlex.llm.arrays import run_start_mask, sliding_uint64

# Two ranks and a position are packed into a single 64-bit sort key.
_BITS = 21
MAX_LENGTH = (1 << _BITS) - 1


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by their first `depth` bytes and then by position.

    Uses Larsson-Sadakane prefix doubling. Suffixes with the same prefix so far form a group and
    share a rank. Each round sorts only the groups with multiple suffixes, keyed on the rank of the
    suffix after that prefix, which doubles the sorted prefix length.
    """
    n = len(text)
    if n > MAX_LENGTH:
        raise ValueError(f"a shard holds at most {MAX_LENGTH} bytes")
    order = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.int32)
    slots = suffixes = np.arange(n)
    prefix_length = min(5, depth)
    prefixes = (sliding_uint64(text, ">") >> (64 - 8 * prefix_length)).view(np.int64)
    keys = prefixes << 3 | np.minimum(n - suffixes, prefix_length)
    while len(slots):
        packed = keys << _BITS | suffixes
        packed.view(np.uint64).sort()
        order[slots] = suffixes = packed & MAX_LENGTH
        if prefix_length == depth:
            break
        is_group_start = run_start_mask(packed >> _BITS)
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(is_group_start * slots) + 1
        )
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        step = min(prefix_length, depth - prefix_length)
        keys = group_ranks[is_tied] << _BITS | ranks.take(suffixes + step, mode="clip")
        prefix_length += step
    return order


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix in `order` and its predecessor, capped at `limit`.

    As in Kasai's algorithm, suffixes are processed in text order: when a suffix and its
    predecessor both advance past the same byte, their LCP shrinks by exactly one. Bytes are
    compared only once per such chain, at its end.
    """
    n = len(text)
    previous = np.full(n, n)
    previous[order[1:]] = order[:-1]
    is_chained = (np.diff(previous, append=-1) == 1) & (
        text == text.take(previous, mode="clip")
    )
    chain_ends = np.flatnonzero(~is_chained)
    match_stops = chain_ends + _count_matching_bytes(
        text, chain_ends, previous[chain_ends], limit
    )
    lcp_by_position = np.repeat(
        match_stops, np.diff(chain_ends, prepend=-1)
    ) - np.arange(n)
    return np.minimum(lcp_by_position[order], limit)


def _count_matching_bytes(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = sliding_uint64(text)
    max_lengths = np.minimum(len(text) - np.maximum(left, right), limit)
    lengths = np.zeros(len(left), np.int64)
    pending, offset = np.flatnonzero(max_lengths), 0
    while len(pending):
        diff_bits = words[left[pending] + offset] ^ words[right[pending] + offset]
        lengths[pending] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        pending = pending[(diff_bits == 0) & (max_lengths[pending] > offset)]
    return np.minimum(lengths, max_lengths)
