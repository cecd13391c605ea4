"""Property tests of the column helpers against plain Python."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.functions.expressions import english_label, parse_point, round2

FINITE = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(st.lists(FINITE, min_size=1, max_size=300))
def test_round2_matches_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [round(v, 2) for v in values]


NUMBER = st.one_of(st.integers(-180, 180).map(str),
                   st.tuples(st.integers(-180, 180), st.integers(0, 999999)).map(lambda t: f"{t[0]}.{t[1]}"))
SPACE = st.sampled_from(["", " ", "  "])
POINT = st.tuples(SPACE, NUMBER, SPACE, NUMBER, SPACE).map(lambda t: f"({t[0]}{t[1]}{t[2]},{t[2]}{t[3]}{t[4]})")
JUNK = st.text(alphabet="()0123456789.,- ;x", max_size=12)


def python_point(text):
    m = re.fullmatch(r"\(\s*([+-]?\d+(?:\.\d+)?)\s*,\s*([+-]?\d+(?:\.\d+)?)\s*\)", text or "")
    return (float(m.group(1)), float(m.group(2))) if m else (None, None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(POINT, JUNK), min_size=1, max_size=200))
def test_point_parsing_matches_a_python_parser(spark, texts):
    lon, lat = parse_point("x")
    got = [tuple(r) for r in spark.createDataFrame([(t,) for t in texts], "x string").select(lon, lat).collect()]
    assert got == [python_point(t) for t in texts]


LABEL = st.dictionaries(st.sampled_from(["en", "ru", "de"]), st.text(max_size=10), max_size=3)


@settings(max_examples=8, deadline=None)
@given(st.lists(LABEL, min_size=1, max_size=100))
def test_english_label_reads_the_en_key(spark, labels):
    texts = [json.dumps(d, ensure_ascii=False) for d in labels]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(english_label("x")).collect()]
    assert got == [d.get("en") for d in labels]
