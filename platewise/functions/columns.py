"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of valid landed values.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Two or more copies of one dotted number, e.g. 7.57.57.5 (three copies of 7.5).
REPEATED_DECIMAL = r"^([0-9]+\.[0-9]+)\1+$"
# A plain decimal once commas are dots and extra dots are gone.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# The four per-unit nutrients carried by meal lines and their line totals.
NUTRIENTS = ["calories", "lipids", "carbs", "protein"]
TOTALS = [f"total_{n}" for n in NUTRIENTS]

# English day names, Monday first (index 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """A real calendar day written exactly YYYY-MM-DD, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def strict_time(c: str | Column) -> Column:
    """HH:MM:SS with hour 00-23 and minute/second 00-59, kept as text, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(TIME_PATTERN), c)


def hour_of(time_text: str | Column) -> Column:
    """Hour 0-23 of a validated HH:MM:SS text."""
    return F.substring(col_of(time_text), 1, 2).cast("int")


def weekday_name(d: str | Column) -> Column:
    """Full English day name of a date."""
    return F.date_format(col_of(d), "EEEE")


def weekday_index(d: str | Column) -> Column:
    """0 for Monday .. 6 for Sunday."""
    return F.weekday(col_of(d))


def _first_dot_only(c: Column) -> Column:
    """Keeps the first '.' of a text and deletes the later ones."""
    pos = F.instr(c, ".")
    return F.when(
        pos > 0,
        F.concat(F.substring(c, F.lit(1), pos), F.regexp_replace(F.substr(c, pos + 1), r"\.", "")),
    ).otherwise(c)


def _read_plain(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def repeated_decimal_unit(c: str | Column) -> Column:
    """The repeated number of a text such as 7.57.57.5, as text; NULL when not a repetition."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(REPEATED_DECIMAL), F.regexp_extract(t, REPEATED_DECIMAL, 1))


def repeated_decimal_copies(c: str | Column) -> Column:
    """How many copies of the repeated number the text holds; NULL when not a repetition."""
    t = F.trim(col_of(c))
    unit = repeated_decimal_unit(c)
    return F.when(unit.isNotNull(), (F.length(t) / F.length(unit)).cast("int"))


def catalog_number(c: str | Column) -> Column:
    """Reads a catalog nutrient text as used for meal totals.

    Trimmed; NULL, empty or N/A is NULL; a leading '<' (a trace) is 0; a
    repeated dotted number is that number; otherwise ',' counts as '.', dots
    after the first are dropped and anything unreadable is NULL.
    """
    t = F.trim(col_of(c))
    dotted = _first_dot_only(F.translate(t, ",", "."))
    return (
        F.when(t.isNull() | (t == "") | (t == "N/A"), F.lit(None).cast("double"))
        .when(t.startswith("<"), F.lit(0.0))
        .when(t.rlike(REPEATED_DECIMAL), F.regexp_extract(t, REPEATED_DECIMAL, 1).cast("double"))
        .otherwise(_read_plain(dotted))
    )


def feature_number(c: str | Column) -> Column:
    """Reads a catalog nutrient text for the content model; anything unreadable is 0.

    Trimmed, every ',' becomes '.', dots after the first are deleted, so
    '7.57.57.5' reads 7.57575; NULL, empty, 'N/A' and '< 0,1' give 0.
    """
    t = F.trim(col_of(c))
    dotted = _first_dot_only(F.translate(t, ",", "."))
    return F.coalesce(_read_plain(dotted), F.lit(0.0))


def european_number(c: str | Column) -> Column:
    """A European-style number from a page ('2.880,4' is 2880.4); a text starting '<' is 0."""
    t = F.trim(col_of(c))
    number = F.regexp_extract(t, r"^[+-]?[0-9][0-9.]*(,[0-9]+)?", 0)
    plain = F.translate(F.regexp_replace(number, r"\.", ""), ",", ".")
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.startswith("<") | t.startswith("&lt;"), F.lit(0.0))
        .when(number != "", plain.try_cast("double"))
    )


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error or infinity)."""
    return F.try_divide(col_of(num), F.nullif(col_of(den), F.lit(0)))


def pct_change(value: str | Column, base: str | Column) -> Column:
    """(value - base) / base * 100, NULL when base is 0 or NULL."""
    return safe_ratio(col_of(value) - col_of(base), base) * 100.0


def round_half_away(c: str | Column, digits: int) -> Column:
    """Rounds halves away from zero (Spark's round is HALF_UP on the magnitude)."""
    return F.round(col_of(c), digits)
