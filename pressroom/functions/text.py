"""Column expressions for text: cleaning, splitting and character classes.

All helpers return built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space of any script at either end.
AROUND = r"(?U)^\s+|\s+$"


def stripped(text: Column) -> Column:
    """``text`` without surrounding white space, tabs and full-width spaces included."""
    return F.regexp_replace(text, AROUND, "")

# Emoji blocks flagged by profile_characters: U+1F300 to U+1FAFF and U+2600 to U+27BF.
EMOJI_PATTERN = "[\\x{1F300}-\\x{1FAFF}\\x{2600}-\\x{27BF}]"


def space_tokens(text: Column) -> Column:
    """Pieces between single space characters, empty pieces dropped."""
    return F.filter(F.split(text, " "), lambda t: t != "")


def whitespace_words(text: Column) -> Column:
    """Pieces between runs of any Unicode white space, empty pieces dropped."""
    return F.filter(F.split(text, "[\\s\\p{Z}\\u0085]+"), lambda t: t != "")


def han_tokens(text: Column) -> Column:
    """Space-separated tokens made only of Han characters, in order with repeats."""
    return F.filter(space_tokens(text), lambda t: t.rlike("^\\p{IsHan}+$"))


def has_emoji(text: Column) -> Column:
    return text.rlike(EMOJI_PATTERN)


def clean_text(text: Column, strip_digits: bool = True) -> Column:
    """Remove punctuation (and decimal digits), collapse white space, trim the ends."""
    pattern = "[\\p{P}\\p{Nd}]" if strip_digits else "\\p{P}"
    no_punct = F.regexp_replace(text, pattern, "")
    collapsed = F.regexp_replace(no_punct, "[\\s\\p{Z}\\u0085]+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def md5_slices(text: Column) -> dict[str, Column]:
    """MD5 hex digest (32 lower-case digits) and its 8, 16 and 24 digit upper-case slices.

    The slices are the zero-based ranges [4,12), [8,24) and [5,29) of the digest.
    """
    digest = F.md5(text)
    return {
        "md5": digest,
        "md5_8": F.upper(F.substring(digest, 5, 8)),
        "md5_16": F.upper(F.substring(digest, 9, 16)),
        "md5_24": F.upper(F.substring(digest, 6, 24)),
    }


def hex_bucket(text: Column, buckets: int, digits: int = 8) -> Column:
    """Bucket number from the first ``digits`` hex digits of the MD5 of ``text``."""
    return F.pmod(F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("long"), F.lit(buckets))
