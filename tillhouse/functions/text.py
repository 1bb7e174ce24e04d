"""Text cleaning expressions. Case conversion is limited to A-Z, and Unicode normalisation is never applied."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab through carriage return, space, no-break space and ideographic space.
WHITESPACE = "\t\n\x0b\x0c\r \u00a0\u3000"
LINE_BREAKS = "\r\n"

_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
_HALF_WIDTH = "".join(map(chr, range(0x21, 0x7F)))


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A-Z, so that character offsets are preserved."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_width_and_case(text: Column | str) -> Column:
    """Convert full-width characters to ASCII, then lowercase A-Z."""
    return F.translate(
        text,
        _FULL_WIDTH + string.ascii_uppercase,
        _HALF_WIDTH.lower() + string.ascii_lowercase,
    )


def split_on_chars(text: Column | str, separators: str) -> Column:
    """Split on any character in `separators`, dropping empty strings."""
    separator_pattern = (
        "[" + "".join(f"\\x{{{ord(character):x}}}" for character in separators) + "]+"
    )
    return F.array_remove(F.split(text, separator_pattern), "")


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, used in place of long text when comparing or shuffling rows."""
    return F.unhex(F.sha2(text, 256))
