"""Speculative BPE encoding: propose tokens for each word, then verify them.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes. A cheap proposal can therefore be verified without running any merges.
"""

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from kithlex.llm.arrays import Ragged, spans
from kithlex.llm.bpe.vocabulary import Vocabulary
from kithlex.llm.word_cache import ID_TYPE

_NO_MERGE = np.iinfo(np.int64).max


class WordEncoder:
    """Encodes words using lookup tables built from a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, merged = vocabulary.merges.T
        ranks = np.arange(len(merged))
        self._size = len(vocabulary.tokens)
        self._byte_ids = vocabulary.byte_ids
        self._pairs = pd.Index(left * self._size + right)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._merged = merged.tolist()
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        max_child_rank = np.maximum(self._rank[left], self._rank[right])
        if (self._rank[merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError("each merge must make a new token out of earlier ones")
        self._build_trie(vocabulary)

    def _build_trie(self, vocabulary: Vocabulary) -> None:
        """Build a trie of the tokens that encode their own bytes. All others are unreachable."""
        left, right, _ = vocabulary.merges.T
        is_compatible = self.compatible(left, right, before=np.arange(len(left)))
        reachable_ids = set(self._byte_ids.tolist())
        for left_id, right_id, merged_id in vocabulary.merges[is_compatible].tolist():
            if left_id in reachable_ids and right_id in reachable_ids:
                reachable_ids.add(merged_id)
        edges: dict[int, int] = {}
        token_by_node = {}
        for token_id in reachable_ids:
            node = 0
            for byte in vocabulary.tokens[token_id]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            token_by_node[node] = token_id
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids of each word. Words must be non-empty."""
        slots = self.propose(words)
        token_starts = np.flatnonzero(slots >= 0)
        tokens = slots[token_starts]
        word_indices = words.owners()[token_starts]
        pairs = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        failed = np.zeros(len(words), bool)
        failed[
            word_indices[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = True

        lengths = words.lengths[failed]
        positions = spans(words.offsets[:-1][failed], lengths)
        fallback_words = Ragged.from_lengths(
            self._byte_ids[words.values[positions]], lengths
        )
        for word in fallback_words:
            word[:] = self.merge(word.tolist())
        slots[positions] = fallback_words.values
        return Ragged(slots.astype(ID_TYPE), words.offsets).where(slots >= 0)

    def propose(self, words: Ragged) -> np.ndarray:
        """Tokenize by greedy longest match. Return the token id starting at each byte, or -1."""
        slots = np.full(len(words.values), -1)
        starts = words.offsets[:-1]
        stops = words.offsets[1:]
        while len(starts) > 64:
            slots[starts], lengths = self._longest_tokens(words.values, starts, stops)
            unfinished = starts + lengths < stops
            starts = (starts + lengths)[unfinished]
            stops = stops[unfinished]
        # The remaining words may be very long, so match at all of their byte positions at once.
        for start, stop in zip(starts.tolist(), stops.tolist()):
            positions = np.arange(start, stop)
            tokens, lengths = self._longest_tokens(
                words.values, positions, np.full_like(positions, stop)
            )
            offset = 0
            while offset < len(positions):
                slots[start + offset] = tokens[offset]
                offset += lengths[offset]
        return slots

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths, nodes = np.zeros((3, len(starts)), np.int64)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            nodes = (
                self._edges.get_indexer(nodes << 8 | data[starts[active] + depth]) + 1
            )
            depth += 1
            node_tokens = self._token_at[nodes]
            matched = active[node_tokens >= 0]
            tokens[matched], lengths[matched] = node_tokens[node_tokens >= 0], depth
            still_active = (nodes > 0) & (starts[active] + depth < stops[active])
            active = active[still_active]
            nodes = nodes[still_active]
        return tokens, lengths

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `before` crosses its boundary.

        Both tokens' merges are undone in reverse rank order. At each step, the two tokens at the
        boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < before)
            is_compatible[pending[has_conflict]] = False
            still_pending = ~has_conflict & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pending = pending[still_pending]
            left = left[still_pending]
            right = right[still_pending]
            undo_left = self._rank[left] > self._rank[right]
            # When ranks tie, the leftmost merge is applied first.
            before = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, slots: list[int]) -> list[int]:
        """Run exact BPE in place on a word's byte ids. Slots freed by a merge are set to -1."""
        end = len(slots)
        vocab_size = self._size
        get_rank = self._rank_of_pair.get
        next_positions = list(range(1, end + 1))
        prev_positions = list(range(-1, end))
        heap = [
            (rank, pos)
            for pos in range(end - 1)
            if (rank := get_rank(slots[pos] * vocab_size + slots[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_positions[pos]
            if (
                right_pos == end
                or get_rank(slots[pos] * vocab_size + slots[right_pos]) != rank
            ):
                continue
            token = slots[pos] = self._merged[rank]
            slots[right_pos] = -1
            prev_pos = prev_positions[pos]
            next_pos = next_positions[right_pos]
            next_positions[pos], prev_positions[next_pos] = next_pos, pos
            if (
                prev_pos >= 0
                and (rank := get_rank(slots[prev_pos] * vocab_size + token)) is not None
            ):
                heappush(heap, (rank, prev_pos))
            if (
                next_pos < end
                and (rank := get_rank(token * vocab_size + slots[next_pos])) is not None
            ):
                heappush(heap, (rank, pos))
        return slots
