"""Strict parsing of exported text.

Exports carry numbers and date-times as text, with junk mixed in (``tbd``, ``12,50``,
``R$ 10.00``, ``NaN``, ``31/12/2022 08:15``, ``2022-02-30 10:00:00``).  A value either
has an accepted shape and parses, or becomes null.  Spark's own casts are more lenient
(they accept ``NaN``, ``Infinity``, a bare year, a ``d`` suffix), so each parser checks
the shape first and only then uses ``try_cast``, which never throws under ANSI mode.
"""

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

from emporia.functions.text import strip

# Decimal text with a dot, optional sign and exponent: 4.0, 10, 1e3, -1, .5, 5.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# ISO date, optionally followed by a space or T, a time and a fraction of a second.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Money is summed as a decimal so that totals do not depend on partitioning.  Amounts have up to
# 20 digits before the point and 10 after it.
MONEY_TYPE = DecimalType(30, 10)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number_text(col: Column | str) -> Column:
    """True when the stripped text has the shape of a plain decimal number."""
    return strip(_col(col)).rlike(NUMBER_PATTERN)


def is_timestamp_text(col: Column | str) -> Column:
    """True when the stripped text has the shape of an ISO date or date-time."""
    return strip(_col(col)).rlike(TIMESTAMP_PATTERN)


def parse_number(col: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number, or too large for a double, becomes null."""
    s = strip(_col(col))
    number = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_timestamp(col: Column | str) -> Column:
    """ISO date-time (space or ``T``, optional fraction) or bare date to a zone-less
    timestamp; calendar-invalid or differently shaped text becomes null."""
    s = strip(_col(col))
    return F.when(s.rlike(TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else becomes null."""
    s = strip(_col(col))
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def money(col: Column | str) -> Column:
    """A parsed (double) amount as an exact decimal, ready to be summed; null if it is out of range."""
    return _col(col).try_cast(MONEY_TYPE)


def repeated(amount: Column | str, times: Column | str) -> Column:
    """An exact amount counted ``times`` over, with all ten decimals.  Multiplied as they are, a decimal sum and a row
    count would leave six.  An amount that counts more than once must have at most 21 digits before the point, and
    count fewer than a million times; beyond that the query fails rather than round."""
    amount, times = _col(amount), _col(times)
    return F.when(times == 1, amount).otherwise(amount.cast(DecimalType(31, 10)) * times.cast(DecimalType(6, 0)))
