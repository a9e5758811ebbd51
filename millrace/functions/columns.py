"""Column expressions: bands, recodes, hashes, text parsing, JSON fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.session import to_date, to_utc


def ts_lit(value) -> Column:
    """A timestamp literal for ``value`` (aware datetimes are kept exact)."""
    return F.lit(to_utc(value)).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(to_date(value)).cast("date")


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """The label of the first rule whose test is true; ``default`` otherwise.

    A test that is NULL does not hold, so NULL inputs fall through to the
    default, as SQL ``CASE WHEN`` does.
    """
    expr = None
    for test, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def band_above(value: Column, bounds: Sequence[tuple[object, str]], default: str) -> Column:
    """Label by the first threshold that ``value`` exceeds (``>``)."""
    return first_match([(value > b, label) for b, label in bounds], default)


def band_below(value: Column, bounds: Sequence[tuple[object, str]], default: str) -> Column:
    """Label by the first threshold that ``value`` stays under (``<``)."""
    return first_match([(value < b, label) for b, label in bounds], default)


def recode(value: Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact values to labels, with a fallback for anything else or NULL."""
    return first_match([(value == k, v) for k, v in mapping.items()], default)


def mean(col: Column | str) -> Column:
    """Mean of the non-null values as a double; NULL when there are none.

    Decimals are summed exactly and divided once, so the result does not
    depend on how partial sums were split across tasks.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


def plain_number(col: Column) -> Column:
    """Integer column as plain decimal text."""
    return col.cast("string")


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.`` and the fraction of a second
    without trailing zeros; the dot is left out when the fraction is zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    whole = F.date_format(F.timestamp_seconds(F.floor(F.unix_micros(ts) / 1_000_000)), "yyyy-MM-dd HH:mm:ss")
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), fraction))


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# A plain signed decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_amount(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal value of number text, rounded half up to ``scale`` places.

    White space around the number is ignored.  Anything that is not a plain
    signed decimal (letters, thousands commas, exponents) or that does not
    fit ``DECIMAL(precision, scale)`` gives NULL.
    """
    clean = strip_space(text)
    return F.when(
        clean.rlike(PLAIN_DECIMAL), clean.try_cast(f"decimal({precision},{scale})")
    )


def json_text(doc: Column, path: str) -> Column:
    """Text at JSON ``path`` of ``doc``; NULL for NULL, invalid JSON or a missing path."""
    # As the only element of an array, a document with anything behind it is invalid.
    wrapped = F.concat(F.lit("["), doc, F.lit("]"))
    alone = F.get_json_object(wrapped, "$[1]").isNull()
    return F.when(alone, F.get_json_object(wrapped, path.replace("$", "$[0]", 1)))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def years_since(start: Column, today) -> Column:
    """Days from ``start`` to ``today`` divided by 365.25, as a double."""
    return F.datediff(date_lit(today), start) / F.lit(365.25)


def random_key() -> Column:
    """A random UUID text (36 lower-case hex characters with dashes)."""
    return F.expr("uuid()")


def geo_point(longitude: Column, latitude: Column) -> Column:
    """(longitude, latitude) as a struct; NULL if either is NULL."""
    return F.when(
        longitude.isNotNull() & latitude.isNotNull(),
        F.struct(longitude.alias("longitude"), latitude.alias("latitude")),
    )


def midnight_days_before(as_of, days: int) -> dt.datetime:
    """Midnight UTC ``days`` days before the date of ``as_of``."""
    day = to_date(as_of) - dt.timedelta(days=days)
    return to_utc(day)


def dec(text: str) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(text))
