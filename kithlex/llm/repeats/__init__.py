"""Remove every long substring that occurs more than once in a corpus, using suffix arrays.

1. `sieve` filters out text spans that are provably unique.
2. `shards` partitions the remaining spans into shards, sorts each shard's suffixes, and finds
   duplicates from the longest common prefixes of adjacent suffixes.
3. `merging` finds cross-shard duplicates by merging the shards' sorted windows.
"""

from kithlex.llm.repeats.removal import remove_repeats, repeated_spans, strip_repeats

__all__ = ["remove_repeats", "repeated_spans", "strip_repeats"]
