"""Day-first date parsing and month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}\z"


def parse_day_first(text: Column) -> Column:
    """Parse a strict ``dd.MM.yyyy`` date; return null for other formats and invalid dates.

    The text is reordered to ISO format and cast, so the result does not depend on the session's
    parser policy or time zone.
    """
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(text.rlike(_DAY_FIRST_PATTERN), iso_date.try_cast("date"))


def month_key(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date.cast("string").substr(1, 7)


def month_index(date: Column, first_year: int) -> Column:
    """Return the date's 0-based month index, counted from January of `first_year`."""
    return (F.year(date) - first_year) * 12 + F.month(date) - 1
