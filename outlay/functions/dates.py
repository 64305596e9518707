"""Date parsing for typed-in and exported ledger dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four ASCII digits, '-' or '/', one or two digits, the same separator, one or
# two digits, at the very start of the text; anything after it is ignored.
ENTRY_DATE = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})"

# A whole field holding yyyy-mm-dd or yyyy/mm/dd.
ISO_DATE = r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})$"


def _parts_to_date(text: Column, pattern: str) -> Column:
    year = F.regexp_extract(text, pattern, 1)
    month = F.lpad(F.regexp_extract(text, pattern, 3), 2, "0")
    day = F.lpad(F.regexp_extract(text, pattern, 4), 2, "0")
    iso = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(pattern), iso.try_cast("date"))


def entry_date(text: Column | str) -> Column:
    """The date at the start of a typed-in date text, NULL when it is not a real date."""
    text = F.col(text) if isinstance(text, str) else text
    return _parts_to_date(text, ENTRY_DATE)


def iso_date_or_null(text: Column | str) -> Column:
    """A whole-field ``yyyy-mm-dd`` or ``yyyy/mm/dd`` date, NULL otherwise."""
    text = F.col(text) if isinstance(text, str) else text
    return _parts_to_date(text, ISO_DATE)
