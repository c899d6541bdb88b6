"""Property checks against plain-Python versions, on inputs generated by hypothesis."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barlens.functions import plain_code
from barlens.operators.stats import exact_median

GROUPS = st.dictionaries(
    keys=st.sampled_from(["a", "b", "c", "d"]),
    values=st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=300),
    min_size=1,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=GROUPS)
def test_exact_median_matches_the_definition(spark, groups):
    rows = [(g, float(v) / 4) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {g: statistics.median([float(v) / 4 for v in values]) for g, values in groups.items()}
    assert got == want


CODES = st.text(alphabet=st.sampled_from(list("0123456789abSHsz. -\t６８") + ["　"]), max_size=14)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st.lists(CODES, min_size=1, max_size=20))
def test_plain_code_keeps_the_first_six_ascii_digits(spark, codes):
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(plain_code("c")).collect()]
    want = ["".join(ch for ch in c if "0" <= ch <= "9")[:6] or None for c in codes]
    assert got == want
