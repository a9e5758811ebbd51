"""Column functions against plain Python versions."""

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from millrace.functions import columns
from millrace.functions.columns import parse_amount, utc_text

# Made-up amount texts covering the awkward cases.
AMOUNTS = [
    "12.34", "  14.45 ", "\t7.5\n", "2", "-35.31", "+3", ".5", "5.", "-0.005", "12.345", "12.344999",
    "99999999.994", "99999999.995", "-99999999.995", "100000000", "1,250.00", "N/A", "", "   ", ".", "-",
    "1e5", "1E-2", "0x1A", "١٢", "12 34", "--1", "0.00", "-0", None,
]


def python_parse(text):
    if text is None:
        return None
    clean = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", clean):
        return None
    try:
        value = Decimal(clean).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("100000000") else None


def test_parse_amount_matches_python(spark):
    df = spark.createDataFrame([(a,) for a in AMOUNTS], "amount string")
    got = [r[0] for r in df.select(parse_amount(F.col("amount"))).collect()]
    assert got == [python_parse(a) for a in AMOUNTS]


def test_utc_text_and_record_key(spark):
    utc = dt.timezone.utc
    times = [
        dt.datetime(2024, 10, 25, 1, 2, 3, tzinfo=utc),
        dt.datetime(2024, 10, 25, 1, 2, 3, 120000, tzinfo=utc),
        dt.datetime(2024, 10, 25, 1, 2, 3, 5, tzinfo=utc),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=utc),
    ]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r[0] for r in df.select(utc_text(F.col("t"))).collect()]
    want = []
    for t in times:
        text = t.strftime("%Y-%m-%d %H:%M:%S")
        if t.microsecond:
            text += "." + f"{t.microsecond:06d}".rstrip("0")
        want.append(text)
    assert got == want
    key = df.select(F.sha2(F.concat(F.lit("101"), F.lit("3"), utc_text(F.col("t"))), 256)).first()[0]
    assert key == hashlib.sha256(("1013" + want[0]).encode()).hexdigest()


def test_json_text_rejects_text_behind_the_document(spark):
    rows = spark.createDataFrame([('{"a":"x"} trailing',), ('{"a":"x"}, {"a":"y"}',), ('{"a":"x"}',), (None,)], "doc string")
    assert [r[0] for r in rows.select(columns.json_text(F.col("doc"), "$.a")).collect()] == [None, None, "x", None]
