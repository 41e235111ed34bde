"""Vendor name normalization."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName
from bidlens.functions.text import fold, placeholder_to_null

# Legal form abbreviations and their expansions.
ABBREVIATIONS = {
    "pvt": "private",
    "ltd": "limited",
    "corp": "corporation",
    "inc": "incorporated",
    "co": "company",
}
# Legal suffixes and the honorific prefix that `name_core` strips.
LEGAL_FORMS = (
    "private",
    "limited",
    "privatelimited",
    "pvt",
    "corporation",
    "incorporated",
    "company",
)
HONORIFIC_PREFIX = "m/s"
# Placeholder for a null vendor name.
MISSING_NAME = "none"

# Java lookbehind only steps by full code points if the pattern contains one above U+FFFF.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"


def normalize_name(
    name: ColumnOrName, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Normalize case and whitespace, expand whole-word abbreviations and remove periods.

    'Zorvik PVT. Ltd.' becomes 'zorvik private limited'. Periods are removed last, so 'P.V.T'
    becomes 'pvt'.
    """
    initials = "".join(sorted({re.escape(abbr[0]) for abbr in abbreviations}))
    alternation = "|".join(map(re.escape, abbreviations))
    word_pattern = (
        f"(?=[{initials}])(?<!{_WORD_CHARACTER})(?:{alternation})(?!{_WORD_CHARACTER})"
    )
    # A single regex pass delimits matches with newlines, which normalized text cannot contain.
    result = fold(F.coalesce(name, F.lit(MISSING_NAME)))
    if abbreviations:
        result = F.regexp_replace(result, word_pattern, "\n$0\n")
    for abbr, expansion in abbreviations.items():
        result = F.replace(result, F.lit(f"\n{abbr}\n"), F.lit(expansion))
    return F.replace(result, F.lit("."))


def vendor_identity(name: ColumnOrName) -> Column:
    """Return the trimmed, normalized name as a key, or null if it is empty or a placeholder."""
    return placeholder_to_null(F.trim(normalize_name(name)))


def name_core(vendor: ColumnOrName) -> Column:
    """Strip the honorific and legal suffixes from a normalized name, keeping at least one word."""
    single_spaced = F.trim(F.regexp_replace(vendor, " +", " "))
    unprefixed = F.regexp_replace(single_spaced, rf"\A{HONORIFIC_PREFIX} ", "")
    return F.regexp_replace(
        unprefixed, rf"(?: (?:{'|'.join(LEGAL_FORMS)})(?= |\z))++\z", ""
    )
