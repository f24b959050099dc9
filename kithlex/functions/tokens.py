"""Line splitting and word tokenization."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter characters, for use inside a regex character class.
ASCII_WHITESPACE = r" \t\n\r\f"

# U+0009 to U+000D, U+001C to U+0020, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000. Java matches the named property six times faster than that list.
UNICODE_WHITESPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Letters, combining marks and decimal digits.
WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"

LINE_END = r"\r\n|\r|\n"


class Tokenizer(StrEnum):
    """A tokenization strategy. Only `FOLDED` normalizes its tokens.

    SPACE: split a line on every space, keeping empty tokens.
    SPACE_LF: split a whole file on every space and LF, keeping empty tokens except a trailing one.
    ASCII_WS: runs of characters other than space, tab, LF, CR and form feed.
    UNICODE_WS: runs of characters other than Unicode whitespace.
    FOLDED: runs of letters, marks and digits, lowercased.
    """

    SPACE = "space"
    SPACE_LF = "space_lf"
    ASCII_WS = "ascii_ws"
    UNICODE_WS = "unicode_ws"
    FOLDED = "folded"


def _extract_runs(text: Column | str, char_class: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{char_class}]+"), 0)


def _split_terminated(text: Column | str, delimiters: str, terminator: str) -> Column:
    """Split text on the terminator, keeping an unterminated final segment only if non-empty."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^{delimiters}]*)(?:{terminator}|\z)"), 1
    )


def split_lines(text: Column | str) -> Column:
    """Split text into lines without terminators. A trailing terminator adds no empty line."""
    return _split_terminated(text, r"\r\n", LINE_END)


def split_words(text: Column | str, tokenizer: Tokenizer | str) -> Column:
    """Tokenize text into words, preserving their order. Returns null for null input."""
    match Tokenizer(tokenizer):
        case Tokenizer.SPACE:
            return F.split(text, " ")
        case Tokenizer.SPACE_LF:
            return _split_terminated(text, r" \n", r"[ \n]")
        case Tokenizer.ASCII_WS:
            return _extract_runs(text, f"^{ASCII_WHITESPACE}")
        case Tokenizer.UNICODE_WS:
            return _extract_runs(text, f"^{UNICODE_WHITESPACE}")
        case Tokenizer.FOLDED:
            return F.transform(_extract_runs(text, WORD_CHARACTERS), F.lower)
