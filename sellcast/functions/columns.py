"""Column expressions for cleaning raw source values.

Each function maps Column(s) to a Column, so it stays inside Catalyst and
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellcast.config import DEFAULT_WORD


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: Column | str) -> Column:
    """Trimmed, upper-cased text; accents are kept."""
    return F.upper(F.trim(col_of(c)))


def store_key(c: Column | str) -> Column:
    """Normal form of a store code: trimmed, one trailing '.0' removed."""
    return F.regexp_replace(F.trim(col_of(c).cast("string")), r"\.0$", "")


def is_all_digits(c: Column | str) -> Column:
    return col_of(c).rlike("^[0-9]+$")


def whole_number(c: Column | str) -> Column:
    """Trimmed text read as a whole number when it is all digits, else null.

    Leading zeros do not matter; numbers beyond bigint range become null.
    """
    t = F.trim(col_of(c))
    return F.when(is_all_digits(t), t.try_cast("bigint"))


def default_word(c: Column | str, word: str = DEFAULT_WORD) -> Column:
    """Trimmed upper-case text, or the default word when null or blank."""
    t = upper_trim(c)
    return F.when(t.isNull() | (t == ""), F.lit(word)).otherwise(t)


def parse_yyyymmdd(c: Column | str) -> Column:
    """Date from 'yyyyMMdd' text; anything that is not a real date is null."""
    t = F.trim(col_of(c))
    parsed = F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date")
    return F.when(t.rlike("^[0-9]{8}$"), parsed)


def local_date_of_iso(c: Column | str) -> Column:
    """Date written in an ISO-8601 text such as '2024-03-01T00:00:00-03:00'.

    The offset is ignored: the calendar date as written is returned.
    """
    return F.to_date(F.substring(col_of(c), 1, 10))


def municipality_from_calendar_id(c: Column | str) -> Column:
    """Municipality code of a 'BR' + digits calendar id, else null."""
    t = F.trim(col_of(c))
    body = F.substring(t, 3, 1 << 20)
    return F.when(t.startswith("BR") & body.rlike("^[0-9]+$"), body)


def month_label(c: Column | str) -> Column:
    """'yyyy-MM' text of a date."""
    return F.date_format(col_of(c), "yyyy-MM")


def smape_term(actual: Column | str, prediction: Column | str) -> Column:
    """200 |a - p| / (|a| + |p|), defined as 0 when both are 0."""
    a, p = col_of(actual), col_of(prediction)
    den = F.abs(a) + F.abs(p)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(200.0) * F.abs(a - p) / den)
