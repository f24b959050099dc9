"""Exact top-k maximum inner product search, using one ball tree per vector shard."""

from kithlex.llm.search.waves import quantise, top_k

__all__ = ["quantise", "top_k"]
