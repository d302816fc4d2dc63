"""Column expressions that turn landed text into typed values.

Every parser is a plain Spark expression (no Python on the row path), so it
stays inside whole-stage code generation and behaves the same whether ANSI
mode is on or off: a value that does not match the accepted shape becomes
NULL instead of raising.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for "missing" in the raw extracts, besides SQL NULL.
MISSING_TEXT = "NULL"
# Replacement for missing text in cleaned tables.
UNKNOWN_TEXT = "UNK"
# Date that stands for "unknown" after cleaning.
UNKNOWN_DATE = _dt.date(2999, 12, 31)
# End of an open type-2 version.
OPEN_END = _dt.datetime(9999, 12, 31)

# An optional minus sign, digits, and optionally a point followed by digits.
INTEGER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Decimal text with an optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Exactly two-digit day, two-digit month and four-digit year, with every digit written as 0.
DAY_FIRST_DATE_SHAPE = "00-00-0000"

# Three-letter month abbreviations in calendar order (January is 1).
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# Flag spellings accepted as true and as false, compared trimmed and lower-cased.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True for SQL NULL or the exact text ``NULL``."""
    c = _col(c)
    return c.isNull() | (c == F.lit(MISSING_TEXT))


def text_or_unknown(c: Column | str) -> Column:
    """SQL NULL and the exact text ``NULL`` become ``UNK``; other text is kept as is."""
    c = _col(c)
    return F.when(is_missing_text(c), F.lit(UNKNOWN_TEXT)).otherwise(c)


def parse_int(c: Column | str, dtype: str = "int") -> Column:
    """Whole part of integer-like text as a 32-bit int (or another whole-number type), else NULL.

    Surrounding spaces are ignored; ``12.7`` gives 12 and ``-3.9`` gives -3.
    Exponents, signs other than a leading minus, inner spaces and values
    outside the type's range give NULL.
    """
    t = F.trim(_col(c).cast("string"))
    # Nearly all values are plain numbers, which read back as the same text.
    plain = t.try_cast(dtype)
    # For the rest, one match both validates the text and captures its whole part; a
    # non-matching value yields empty text, which casts to NULL.
    whole = F.regexp_extract(t, r"^(-?[0-9]+)(\.[0-9]+)?\z", 1)
    return F.coalesce(F.when(plain.cast("string") == t, plain), whole.try_cast(dtype))


def parse_float(c: Column | str) -> Column:
    """Decimal text (optional sign and exponent) as a 32-bit float, else NULL.

    Values beyond the range of a 32-bit float are NULL, not infinite.
    """
    t = F.trim(_col(c).cast("string"))
    value = t.try_cast("float")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def parse_bool(c: Column | str) -> Column:
    """Common flag spellings to boolean; anything else stays NULL."""
    t = F.lower(F.trim(_col(c).cast("string")))
    return (F.when(t.isin(*TRUE_WORDS), F.lit(True))
            .when(t.isin(*FALSE_WORDS), F.lit(False)))


def parse_day_first_date(c: Column | str) -> Column:
    """Exact ``dd-MM-yyyy`` text naming a real day as a date, else NULL."""
    t = _col(c).cast("string")
    year_first = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return F.when(F.translate(t, "123456789", "000000000") == DAY_FIRST_DATE_SHAPE, year_first.try_cast("date"))


def parse_month_label(c: Column | str) -> Column:
    """First day of the month named by a planner's label such as ``Jan-23``.

    Characters 1-3 name the month (any case) and characters 5-6 are a
    two-digit year in 2000-2099. ``JAN 23`` parses; ``Jan-2023`` reads year
    20 and ``Sept-23`` fails.
    """
    t = _col(c).cast("string")
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    month_number = F.create_map(*pairs)[F.lower(F.substring(t, 1, 3))]
    year_text = F.substring(t, 5, 2)
    return F.when(
        month_number.isNotNull() & year_text.rlike(r"^[0-9]{2}$"),
        F.make_date(F.lit(2000) + year_text.cast("int"), month_number, F.lit(1)),
    )


def date_lit(d: _dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def timestamp_lit(ts: _dt.datetime | None) -> Column:
    """A wall-clock instant literal, independent of the session time zone."""
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def format_date(c: Column | str) -> Column:
    """A date rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def first_of_month(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def first_of_quarter(c: Column | str) -> Column:
    return F.trunc(_col(c), "quarter")


def age_in_days(created: Column | str, updated: Column | str) -> Column:
    """Whole 24-hour days from ``created`` to ``updated``, rounded down.

    Negative when ``updated`` is earlier; 0.0 when either side is NULL.
    Elapsed time is counted in microseconds, so 23:00 to 01:00 the next day
    is 0 days, not 1.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(created), _col(updated))
    days = F.floor(micros / F.lit(86_400_000_000))
    return F.coalesce(days.cast("double"), F.lit(0.0))


def next_run_time(c: Column | str) -> Column:
    """The next scheduled run: one day after the given instant."""
    return _col(c) + F.expr("INTERVAL 1 DAY")


def join_values(*cols: Column | str) -> Column:
    """Values joined by a comma and a space, NULLs skipped."""
    return F.concat_ws(", ", *[_col(c) for c in cols])
