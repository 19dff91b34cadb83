"""Property tests: the Spark expressions agree with the row-at-a-time rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowetl.functions import numbers, text
from tests import rules

ALPHABET = st.sampled_from(list(",,,ab7 +-.eE\r\n\0\"x") + ["ก", "😀"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=150, max_size=150))
def test_split_matches_rule(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    got = [r[0] for r in df.select(text.split_fields(text.scrub_newlines(F.col("v")))).collect()]
    assert got == [rules.split(rules.scrub(p)) for p in payloads]


NUMBERISH = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.text(alphabet=st.sampled_from(list("0123456789+- .eEfxXpP\0")), max_size=8),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "nan", "inf", "0x1p3", "1.0E-1", "", "n/a"]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(NUMBERISH, min_size=200, max_size=200))
def test_numbers_match_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(
        numbers.long_or_zero(F.col("v")), numbers.narrow_to_int(numbers.long_or_zero(F.col("v"))),
        numbers.float_or_zero(F.col("v")),
    ).collect()
    for t, (lv, iv, fv) in zip(texts, got):
        assert lv == rules.long_or_zero(t), t
        assert iv == rules.narrow(rules.long_or_zero(t)), t
        want = rules.float_or_zero(t)
        assert (fv != fv and want != want) or fv == want, t
