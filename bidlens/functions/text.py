"""Normalize whitespace, placeholders and digits in scraped text.

Each function references its argument once, so nesting them never duplicates subexpressions.
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName

# Unicode whitespace. Spark's built-in `trim` only removes U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\s\x1c-\x1f\x85\p{Z}]"
# Any whitespace run except a single space. Visible ASCII fails fast on the first, cheapest check.
_IRREGULAR_SPACE_PATTERN = f"[^!-~](?<={SPACE_PATTERN})(?:{SPACE_PATTERN}++|(?<! ))"

# The portal's placeholders for missing values, in lowercase.
PLACEHOLDERS = ("-", "n/a", "na", "nil", "none", "null")

_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_NON_ASCII_DIGIT_VALUES = "".join(
    str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS
)


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim."""
    return F.trim(F.regexp_replace(F.lower(text), _IRREGULAR_SPACE_PATTERN, " "))


def placeholder_to_null(normalized_text: ColumnOrName) -> Column:
    """Replace empty strings and placeholders with null. Expects trimmed, lowercase text."""
    alternation = "|".join(map(re.escape, PLACEHOLDERS))
    return F.nullif(
        F.regexp_replace(normalized_text, rf"\A(?:{alternation})\z", ""), F.lit("")
    )


def tidy(text: ColumnOrName) -> Column:
    """Normalize free text for comparison, replacing blanks and placeholders with null."""
    return placeholder_to_null(fold(text))


def normalize_digits(text: ColumnOrName, dropping: str = "") -> Column:
    """Convert Unicode decimal digits to ASCII and remove the characters in `dropping`."""
    return F.translate(text, _NON_ASCII_DIGITS + dropping, _NON_ASCII_DIGIT_VALUES)


def cast_or_null(text: ColumnOrName, data_type: str) -> Column:
    """Null out empty strings before `try_cast`, since each failed cast costs Spark an exception."""
    return F.nullif(text, F.lit("")).try_cast(data_type)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def contains_any(text: ColumnOrName, substrings: tuple[str, ...]) -> Column:
    """Check whether the text contains any of the literal `substrings` (case-sensitive)."""
    return F.rlike(text, F.lit("|".join(map(re.escape, substrings))))
