"""The text casts agree with plain-Python statements of their rules on
generated text (signs, points, exponents, padding, junk)."""

from __future__ import annotations

import math
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearscore.functions import text

_WS = " \t\n\r\f\x0b"


def python_int(s: str | None) -> int | None:
    if s is None:
        return None
    t = s.strip(_WS)
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", t):
        return None
    v = int(Decimal(t))  # int() of a Decimal truncates toward zero
    return v if -(2**31) <= v <= 2**31 - 1 else None


def python_double(s: str | None) -> float | None:
    if s is None:
        return None
    t = s.strip(_WS)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


pieces = st.sampled_from(["", "+", "-", ".", "0", "5", "85", "2147483647", "2147483648", "9", "e", "E", "e-3",
                          "$", ",", " ", "\t", "n/a", "NaN", "1,2", "00", "99999999999"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join), st.text(max_size=8))


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=50, max_size=120))
def test_integer_cast_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.integer_text_to_int(F.col("v"))).collect()]
    assert got == [python_int(v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(texts, min_size=50, max_size=120))
def test_decimal_cast_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.decimal_text_to_double(F.col("v"))).collect()]
    want = [python_double(v) for v in values]
    for g, w, v in zip(got, want, values):
        assert (g is None and w is None) or (g is not None and w is not None and (g == w or math.isclose(g, w))), v


@settings(max_examples=6, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=50, max_size=120))
def test_plain_decimal_reads_back_as_the_same_double(spark, values):
    from nearscore.functions.geo import plain_decimal

    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, t in zip(values, [r[0] for r in df.select(plain_decimal(F.col("v"))).collect()]):
        assert re.fullmatch(r"-?[0-9]+[.][0-9]+", t), t
        assert float(t) == v and math.copysign(1.0, float(t)) == math.copysign(1.0, v)
