"""Date expressions over the text date columns of the complaint export.

A date is valid only as exactly ``MM/dd/yyyy``: two-digit month and day, a
four-digit year (``0000`` to ``9999``, proleptic Gregorian), a real calendar
day, nothing around it. ``3/4/2019``, ``06/15/19``, `` 07/04/2016`` and
``02/30/2019`` are invalid; ``01/02/1015`` is valid.

Validity is decided with a shape check and integer arithmetic on the three
fields instead of a formatter-based parse: the result is the same, it never
raises (in ANSI mode or not), and it compiles into generated code, which
matters because every raw row is checked in several jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.presets import DATE_FORMAT

# Exactly two-digit month and day and a four-digit year, nothing around them.
# ``\z`` is the very end; ``$`` would also match before a final line break.
_STRICT_MDY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(c: Column) -> tuple[Column, Column, Column]:
    """Month, day and year of ``MM/dd/yyyy`` text (NULL where not digits)."""
    return (F.substring(c, 1, 2).try_cast("int"), F.substring(c, 4, 2).try_cast("int"),
            F.substring(c, 7, 4).try_cast("int"))


def is_valid_date(c: str | Column) -> Column:
    """True when the text is a real date written exactly as ``MM/dd/yyyy``; NULL text is not."""
    c = _col(c)
    m, d, y = _fields(c)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    valid = c.rlike(_STRICT_MDY) & m.between(1, 12) & (d >= 1) & (d <= days)
    return F.coalesce(valid, F.lit(False))


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Parse ``MM/dd/yyyy`` text to a date; NULL for anything else. Never raises.

    Other formats are parsed with Spark's formatter (``try_to_date``).
    """
    c = _col(c)
    if fmt != DATE_FORMAT:
        return F.try_to_date(c, fmt)
    m, d, y = _fields(c)
    return F.when(is_valid_date(c), F.make_date(y, m, d))


def is_invalid_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """True when the text is NULL or does not parse as a real date."""
    if fmt != DATE_FORMAT:
        return parse_date(c, fmt).isNull()
    return ~is_valid_date(c)


def report_year(c: str | Column = "RPT_DT", fmt: str = DATE_FORMAT) -> Column:
    """Calendar year of a date column, as an int; NULL when it does not parse."""
    if fmt != DATE_FORMAT:
        return F.year(parse_date(c, fmt)).cast("int")
    c = _col(c)
    return F.when(is_valid_date(c), _fields(c)[2])
