"""Date expressions: the forms' free-text dates, spreadsheet serials, fiscal years, headings.

All are built-in Column expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of spreadsheet serial dates: serial 45000 is 2023-03-15.
SERIAL_EPOCH = "1899-12-30"
# Serials of the first and last day a date can hold: 0001-01-01 and 9999-12-31.
SERIAL_MIN, SERIAL_MAX = -693593, 2958465

# English month names and their three-letter forms, as written in the forms.
MONTHS = {
    "january": 1, "february": 2, "march": 3, "april": 4, "may": 5, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "jun": 6, "jul": 7, "aug": 8,
    "sep": 9, "oct": 10, "nov": 11, "dec": 12,
}

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
MONTH_DAY_YEAR = r"^([A-Za-z]+)\.?\s+(\d{1,2})\s+(\d{4})$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove outer white space of any kind (``trim`` only strips spaces)."""
    return F.regexp_replace(_as_col(c), r"^\s+|\s+$", "")


def serial_to_date(number) -> Column:
    """Spreadsheet serial (a double) to a date, flooring fractions; negative ones count back from day 0.

    What lies outside the years 1 to 9999 is NULL.
    """
    n = F.floor(_as_col(number))
    return F.when(n.between(SERIAL_MIN, SERIAL_MAX), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n.cast("int")))


def parse_form_date(text) -> Column:
    """Read a form's date text.

    Outer white space is ignored.  ``yyyy-MM-dd``; a number as a spreadsheet
    serial; or an English month name (or its first three letters), an
    optional dot, the day and the year, like ``Jan. 12 2025``.  Anything else
    is NULL.
    """
    t = strip_outer(text)
    month_map = F.expr(f"map({', '.join(f'{name!r}, {number}' for name, number in MONTHS.items())})")
    month = F.try_element_at(month_map, F.lower(F.regexp_extract(t, MONTH_DAY_YEAR, 1)))
    day = F.regexp_extract(t, MONTH_DAY_YEAR, 2)
    year = F.regexp_extract(t, MONTH_DAY_YEAR, 3)
    from_words = F.try_to_date(
        F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0")),
        "yyyy-MM-dd",
    )
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(NUMBER), serial_to_date(t.try_cast("double")))
        .when(t.rlike(MONTH_DAY_YEAR) & month.isNotNull(), from_words)
    )


def folder_date(path) -> Column:
    """The harvest folder date: the ``yyyy-mm-dd`` path segment after ``submissions/``."""
    seg = F.regexp_extract(_as_col(path), r"submissions/(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.nullif(seg, F.lit("")), "yyyy-MM-dd")


def fiscal_year(d, start_month: int = 4) -> Column:
    """Start year of the fiscal year holding date ``d`` (years start in ``start_month``)."""
    return F.year(F.add_months(_as_col(d), 1 - start_month))


def fiscal_label(start_year) -> Column:
    """``2023`` -> ``2023-24``."""
    y = _as_col(start_year)
    return F.concat(y.cast("string"), F.lit("-"), F.lpad(((y + 1) % 100).cast("string"), 2, "0"))


def heading(d) -> Column:
    """Meeting heading such as ``March 05, 2025``."""
    return F.date_format(_as_col(d), "MMMM dd, yyyy")


def epoch_day(d) -> Column:
    """Days since 1970-01-01, for ordering and range frames over dates."""
    return F.datediff(_as_col(d), F.lit("1970-01-01").cast("date"))


def shift_months(d, months: int) -> Column:
    """Shift a date by whole months, clamped to the end of a shorter month (2024-02-29 - 12 -> 2023-02-28)."""
    return F.add_months(_as_col(d), months)


def fractional_years(start, end) -> Column:
    """Calendar years from ``start`` to ``end``: whole years plus leftover days over that year's length.

    The leftover is counted from the last anniversary of ``start`` not after
    ``end`` to the next one, so 2020-02-29 to 2021-02-28 is 1 year (the
    anniversary clamps to Feb 28).  Negative when ``end`` is before ``start``.
    """
    a, b = _as_col(start), _as_col(end)

    def forward(x, y):
        whole = F.year(y) - F.year(x)
        whole = F.when(F.add_months(x, whole * 12) > y, whole - 1).otherwise(whole)
        last = F.add_months(x, whole * 12)
        nxt = F.add_months(x, (whole + 1) * 12)
        return whole + F.datediff(y, last) / F.datediff(nxt, last)

    return F.when(b >= a, forward(a, b)).otherwise(-forward(b, a))


def iso_text(d) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_as_col(d), "yyyy-MM-dd")
