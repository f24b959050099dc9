"""Pre-tokenization: split texts into the words within which byte-level BPE merges apply.

A word is a contraction, a run of letters, of digits or of other symbols with at most one leading
space, or a run of whitespace. Word boundaries are computed for a whole batch at once.
"""

import re
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from kithlex.llm.arrays import Ragged, run_start_mask, runs

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _DIGIT, _SIGN, _BLANK = range(4)


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a character using the tokenizers library's Unicode version rather than Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _BLANK


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. The input must be valid UTF-8."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    utf32_bytes = (
        data[non_ascii].tobytes().decode().encode(f"utf-32-{sys.byteorder[0]}e")
    )
    code_points, inverse = np.unique(
        np.frombuffer(utf32_bytes, np.uint32), return_inverse=True
    )
    code_point_classes = np.array(
        [_classify_code_point(cp) for cp in code_points.tolist()], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_point_classes[inverse], runs(data[non_ascii] >= 0xC0)[1]
    )
    return classes


def word_starts(texts: Ragged, special_tokens: Sequence[bytes]) -> np.ndarray:
    """Return a mask of the bytes that start a word. Each special token is a separate word."""
    data = texts.values
    special_spans = _find_special_token_spans(texts, special_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[texts.offsets] = True
    hard_boundaries[np.array(special_spans, np.int64)] = True

    classes = _classify_bytes(data)
    starts = np.append(run_start_mask(classes), True) | hard_boundaries
    _split_trailing_whitespace(data, classes, hard_boundaries, starts)
    _attach_contractions(data, hard_boundaries, starts)
    for start, stop in special_spans:
        starts[start + 1 : stop] = False
    return starts[:-1]


def _find_special_token_spans(
    texts: Ragged, tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    content = texts.values.tobytes()
    present_tokens = sorted(
        (token for token in tokens if token in content), key=len, reverse=True
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
    return [
        match.span()
        for span in text_spans
        for match in pattern.finditer(content, *span)
    ]


def _split_trailing_whitespace(
    data: np.ndarray,
    classes: np.ndarray,
    hard_boundaries: np.ndarray,
    starts: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. A space is attached to that word."""
    is_whitespace = classes == _BLANK
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    starts[1:-1] &= ~(is_run_end & (data[:-1] == 0x20))
    starts[:-2] |= is_run_end & (data[:-1] < 0x80)
    non_ascii = np.flatnonzero(is_run_end & (data[:-1] >= 0x80))
    while (is_continuation := data[non_ascii] < 0xC0).any():
        non_ascii -= is_continuation
    starts[non_ascii] = True


def _attach_contractions(
    data: np.ndarray, hard_boundaries: np.ndarray, starts: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == 0x27) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
