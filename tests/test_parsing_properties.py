"""The text parsers agree with a plain-Python reading of the same rules on
generated text, odd characters included."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions.parsing import order_date_value, parse_double, parse_quantity

SPACE = " \t\n\r\f\v"
ALPHABET = "0123456789+-.eE aT:/\t\n  \u0085"


def ref_quantity(s):
    if s is None:
        return None
    t = s.strip(SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -(2**31) <= v < 2**31 else None


def ref_double(s):
    if s is None:
        return None
    t = s.strip(SPACE)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or t.lower() in (
        "nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"
    ):
        return float(t)
    return None


def ref_date(s):
    if s is None:
        return None
    t = s.strip(SPACE)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=300)
dates = st.lists(
    st.builds(
        lambda y, m, d, sep, tail: f"{y:04d}-{m}-{d}{sep}{tail}",
        st.integers(1, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "T", "\n", "  ", "x"]),
        st.sampled_from(["", "09:30", "9:30:00", "09:30:00.5", "25", " "]),
    ),
    min_size=1,
    max_size=300,
)


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("s", StringType())]))


@settings(max_examples=6, deadline=None)
@given(texts)
def test_quantity_and_price(spark, values):
    rows = _frame(spark, values).select("s", parse_quantity("s").alias("q"), parse_double("s").alias("p")).collect()
    for r in rows:
        assert r.q == ref_quantity(r.s), r.s
        want = ref_double(r.s)
        assert (r.p is None and want is None) or (math.isnan(r.p) and math.isnan(want)) or r.p == want, r.s


@settings(max_examples=6, deadline=None)
@given(dates)
def test_order_dates(spark, values):
    rows = _frame(spark, values).select("s", order_date_value("s").alias("d")).collect()
    for r in rows:
        assert r.d == ref_date(r.s), repr(r.s)
