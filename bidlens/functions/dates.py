"""Date parsing and truncation, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidlens.functions.columns import ColumnOrName
from bidlens.functions.text import SPACE_PATTERN, cast_or_null

MICROS_PER_SECOND = 1_000_000

_YEAR_PATTERN = r"(?:19|20)\d\d"
_DATE_PATTERN = rf"\A{SPACE_PATTERN}*+(\d\d-\d\d-{_YEAR_PATTERN}|\d\d/\d\d/{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d)"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a leading dd-MM-yyyy, dd/MM/yyyy or yyyy-MM-dd date in the years 1900 to 2099.

    Returns null for unparseable text and invalid dates. Any time component is ignored.
    """
    date_str = F.regexp_extract(text, _DATE_PATTERN, 1)
    iso_date_str = F.regexp_replace(
        date_str, r"\A(\d\d)[-/](\d\d)[-/](\d{4})", "$3-$2-$1"
    )
    return cast_or_null(iso_date_str, "date")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_days), "month")
