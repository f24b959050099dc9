"""Parse the tokens and merges of a byte-level BPE tokenizer file."""

import json
from dataclasses import dataclass

import numpy as np

# Tokenizer files map these bytes to the same code points, and the rest to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """`tokens` maps ids to bytes; `merges` holds (left, right, merged) id rows in rank order."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def parse(cls, content: str) -> "Vocabulary":
        """Parse JSON saved by the tokenizers library. Raise `ValueError` for unsupported models."""
        config = json.loads(content)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
        }
        if not char_to_byte.keys() <= vocab.keys():
            raise ValueError("the vocabulary lacks a token for some byte")

        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in special_ids.items()}
        for token_text, token_id in vocab.items():
            if token_id not in id_to_token:
                id_to_token[token_id] = bytes(map(char_to_byte.__getitem__, token_text))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            np.array(merges, np.int64).reshape(-1, 3),
            special_ids,
        )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
