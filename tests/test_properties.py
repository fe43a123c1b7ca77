"""Properties over generated rows: rule counts add up, history intervals are contiguous."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martflow.operators.history import scd2_history
from martflow.operators.quality import expect_metrics

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=30))
def test_passed_plus_failed_is_row_count(spark, quantities):
    df = spark.createDataFrame([(q,) for q in quantities], "quantity int")
    rows = expect_metrics(df, "t", {"valid_quantity": "quantity > 0"}).collect()
    assert rows[0].passed + rows[0].failed == len(quantities)
    assert rows[0].passed == sum(1 for q in quantities if q is not None and q > 0)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(["a", "b", None])),
                min_size=1, max_size=25))
def test_history_intervals_are_contiguous(spark, rows):
    base = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    data = [(k, base + datetime.timedelta(days=d), v) for k, d, v in rows]
    df = spark.createDataFrame(data, "k int, seq timestamp, v string")
    hist = scd2_history(df, ["k"], "seq", ["v"]).collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.k, []).append((r["__START_AT"], r["__END_AT"], r.v))
    assert set(by_key) == {k for k, _, _ in rows}
    for versions in by_key.values():
        versions.sort(key=lambda x: x[0])
        assert sum(1 for v in versions if v[1] is None) == 1
        assert versions[-1][1] is None
        for (s1, e1, v1), (s2, _, v2) in zip(versions, versions[1:]):
            assert e1 == s2
            assert v1 != v2
