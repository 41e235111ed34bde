"""Parse price strings with rupee signs, lakh or international grouping, words or placeholders."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName
from bidlens.functions.text import SPACE_PATTERN, normalize_digits

# Characters removed before parsing: the rupee sign, the no-break space and the grouping comma.
PRICE_FORMATTING_CHARS = "₹\u00a0,"

_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_FULL_NUMBER_PATTERN = rf"\A{SPACE_PATTERN}*+[+-]?(?:{_DECIMAL_PATTERN}|inf|infinity|nan){SPACE_PATTERN}*+\z"
_FIRST_NUMBER_PATTERN = r"\d+\.?\d*"


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price string as a double. Never returns null or raises.

    A fully numeric string keeps its sign and exponent ('-500', '1e5', 'nan').
    Otherwise, returns the first unsigned number ('Rs. 2,480', '(500)'), or 0 if there is none.
    """
    normalized = normalize_digits(text, dropping=PRICE_FORMATTING_CHARS)
    number = F.regexp_extract(
        normalized, f"(?i){_FULL_NUMBER_PATTERN}|{_FIRST_NUMBER_PATTERN}", 0
    )
    cleaned = F.regexp_replace(number, f"(?i){SPACE_PATTERN}|_|[+-](?=nan)", "")
    return F.coalesce(cleaned.try_cast("double"), F.lit(0.0))


def positive(number: ColumnOrName) -> Column:
    """Return the number if positive, else null. NaN, which Spark sorts highest, becomes null."""
    return F.nullif(F.greatest(F.nanvl(number, F.lit(0.0)), F.lit(0.0)), F.lit(0.0))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a price or quantity, returning null unless it is finite and positive."""
    return F.nullif(positive(parse_price(text)), F.lit(math.inf))
