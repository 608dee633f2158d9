"""Defensive parsers against plain-Python statements of the same rules."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from brokerledger.functions import parse
from brokerledger.operators import ingest

FIELD = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.- /_abX", max_size=14),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2210, 1, 1)).map(lambda d: d.strftime("%Y%m%d")),
)


def py_ymd(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y%m%d").date()
    except ValueError:
        return None


def py_single_run_date(s):
    if s is None:
        return None
    runs = re.findall(r"[0-9]+", s)
    return py_ymd(runs[0]) if len(runs) == 1 else None


def py_comma_decimal(s):
    if s is None or len(re.findall(r"[0-9,]+", s)) != 1:
        return None
    text = re.search(r"-?[0-9,]+", s).group(0).replace(",", ".")
    try:
        value = decimal.Decimal(text)
    except decimal.InvalidOperation:
        return None
    q = value.quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal(10) ** 15 else None


def py_position(code):
    if code is None:
        return None
    m = re.match(r"^([^_-]*)[_-](.*)$", code)
    if m:
        return m.group(1).rjust(4, "0")[:4] + "-" + m.group(2).rjust(4, "0")[:4]
    return "0000-0000" if len(code) > 4 else code.rjust(4, "0") + "-0000"


@settings(max_examples=25, deadline=None)
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse.ymd_date("s"), parse.single_run_date("s"), parse.comma_decimal("s"),
                     ingest.position_from_code(F.col("s"))).collect()
    for v, (ymd, run, dec, pos) in zip(values, rows):
        assert ymd == py_ymd(v), v
        assert run == py_single_run_date(v), v
        assert dec == py_comma_decimal(v), v
        assert pos == py_position(v), v
