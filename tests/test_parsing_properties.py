"""The parsing rules against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellar.functions import parsing as P

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def int_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if -2**31 <= v < 2**31 else None


def date_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", s):
        return None
    d, m, y = int(s[0:2]), int(s[3:5]), int(s[6:10])
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def month_rule(s):
    if s is None:
        return None
    name, year = s[0:3].lower(), s[4:6]
    if name not in MONTHS or not re.fullmatch(r"[0-9]{2}", year):
        return None
    return dt.date(2000 + int(year), MONTHS.index(name) + 1, 1)


int_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-. e+x", max_size=12),
    st.integers(-2**33, 2**33).map(str),
    st.builds(lambda a, b, p, q: f"{' ' * p}{a}.{b}{' ' * q}",
              st.integers(-10**6, 10**6), st.integers(0, 999), st.integers(0, 2), st.integers(0, 2)),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda d, m, y, sep: f"{d:02d}{sep}{m:02d}{sep}{y}",
              st.integers(0, 32), st.integers(0, 13), st.integers(1990, 2030),
              st.sampled_from(["-", "/", "-"])),
    st.text(alphabet="0123456789- ", max_size=11),
)
month_text = st.one_of(
    st.none(),
    st.builds(lambda m, sep, y: f"{m}{sep}{y}",
              st.sampled_from(["Jan", "JAN", "feb", "Sept", "Dec", "Xyz", "ma"]),
              st.sampled_from(["-", " ", ""]), st.sampled_from(["23", "2023", "9", "ab", "07"])),
)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(values=st.lists(int_text, min_size=1, max_size=150))
def test_parse_int_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(P.parse_int("v")).collect()]
    assert got == [int_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=150))
def test_parse_date_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(P.parse_day_first_date("v")).collect()]
    assert got == [date_rule(v) for v in values]


@SETTINGS
@given(values=st.lists(month_text, min_size=1, max_size=150))
def test_month_label_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(P.parse_month_label("v")).collect()]
    assert got == [month_rule(v) for v in values]
