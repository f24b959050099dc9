"""Byte-level BPE encoding and decoding, using speculative tokenization with verification."""

from kithlex.llm.bpe.columns import decode, encode, round_trip

__all__ = ["decode", "encode", "round_trip"]
