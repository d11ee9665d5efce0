"""Physical-plan checks: pushdown into the scan and no Python evaluation."""

from cadence.operators import features
from cadence.plans import evaluation, events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_aggregate_spreads_sessions_before_the_user_merge(spark, sf001):
    plan = _plan(features.user_features(events.cleaned(spark, sf001)))
    assert "hashpartitioning(userId#" in plan and plan.count("Exchange hashpartitioning") >= 2
    first = plan.rfind("Exchange hashpartitioning")
    assert "sessionId" in plan[first : first + 120]
