"""Physical plans stay in the JVM, prune columns, push filters and avoid cartesian products."""

import pytest

from careops.operators import admission
from careops.plans import jobs
from careops.session import materialize


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["billing_per_doctor", "appointment_details", "bill_ledger", "overlapping_appointments",
           "prescriptions_per_medication", "monthly_revenue", "unbilled_appointments", "check_rules",
           "room_utilization", "accounts_receivable", "upcoming_agenda"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["delete_patients", "delete_appointments", "delete_bills", "delete_medications", "delete_rooms"])
def test_deletes_count_only_requested_rows(spark, data_dir, name):
    """Each stored table is cut down to the requested keys before its rows are grouped."""
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scans = [i for i, line in enumerate(plan) if "Relation" in line and "path#" not in line]
    assert scans
    for i in scans:
        above, at = [], depth(plan[i])
        for line in reversed(plan[:i]):
            if depth(line) < at:
                above.append(line.lstrip(" :+-"))
                at = depth(line)
        steps = [s for s in above if s.startswith(("Aggregate", "Join"))]
        assert steps[0].startswith("Join"), above


def test_date_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(billing_date), GreaterThanOrEqual(billing_date" in plan


def test_columns_are_pruned(spark, data_dir):
    plan = _plan(jobs.billing_per_doctor(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<appt_id:bigint,doctor_id:bigint>" in plan
    assert "reason" not in plan


@pytest.mark.parametrize("name", ["admit_strict", "admit_open_ended"])
def test_admission_has_no_python(spark, data_dir, name, monkeypatch):
    plans = []
    monkeypatch.setattr(admission, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
    plans.append(_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")))
    assert len(plans) > 3 and any("aggregate(" in p for p in plans)
    for plan in plans:
        assert not any(step in plan for step in ("Python", "InArrow", "InPandas", "CartesianProduct"))


@pytest.mark.parametrize("name", [n for n in REPORTS if n != "upcoming_agenda"])
def test_no_single_partition_stage(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan


def test_ranking_gathers_only_range_totals(spark, data_dir):
    plan = _plan(jobs.doctor_billing_rank(spark, f"{data_dir}/sf0.001"))
    # The only single-partition step sums the row counts of at most a few dozen value ranges.
    assert plan.count("SinglePartition") <= 1
