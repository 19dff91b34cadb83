"""Shapes of the physical plans: the parse path stays JVM-side and shuffle-free."""

from flowetl.layout import FLOW
from flowetl.operators import parse as P
from flowetl.plans import feed
from flowetl.sources.messages import read_messages


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_has_no_python_and_no_exchange(spark, small):
    msgs = read_messages(spark, small, "mobile-flows")
    plan = executed(P.parse_lenient(msgs, FLOW))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_strict_parse_splits_once(spark, small):
    msgs = read_messages(spark, small, "mobile-flows")
    df = P.parse_strict(msgs, FLOW)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("split(") == 1


def test_scan_reads_only_needed_columns_and_pushes_topic(spark, small):
    df = feed.daily_load_counts(spark, small)
    plan = executed(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,mobile-flows)]" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_top_k_limits_groups_before_the_shuffle(spark, small):
    from flowetl.plans import reports

    plan = executed(reports.hot_key_report(spark, small))
    assert plan.count("WindowGroupLimit") >= 2


def test_aggregates_are_partial_before_exchange(spark, small):
    from flowetl.plans import reports

    plan = executed(reports.daily_volume_by_site(spark, small))
    assert "SortAggregate" not in plan
    assert plan.count("HashAggregate") >= 4


def test_whole_messages_are_dealt_before_copies_are_looked_for(spark, small):
    from flowetl.sources.messages import distinct_payloads

    msgs = read_messages(spark, small, "mobile-flows").select("topic", "partition", "offset", "value")
    df = distinct_payloads(msgs.union(msgs))
    assert df.count() == msgs.distinct().count()
    final = executed(df).split("Initial Plan")[0]
    assert final.count(" Exchange ") == 1 and "HashAggregate" not in final.split(" Exchange ")[1]
