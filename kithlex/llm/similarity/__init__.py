"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. `sets` counts shingles and keeps the sets with enough shared shingles to have a possible match.
2. `tiles` partitions the sets into bounded-size blocks and pairs blocks that may contain a match.
3. `occurrence` probes one block's inverted index with each set from the other block.
4. `cliques` skips comparisons between near duplicates that an overlap bound proves to match.
5. `join` groups the matching pairs into clusters of near duplicates.
"""

from kithlex.llm.similarity.join import keep_one_of_each_group, near_duplicates

__all__ = ["keep_one_of_each_group", "near_duplicates"]
