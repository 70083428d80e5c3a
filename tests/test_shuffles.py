"""How large tables are dealt over tasks, and when they stay where they are."""

import re

from careops.operators import quality
from careops.operators.changes import Delta
from careops.plans import saved_changes
from careops.schema import spec
from careops.sources.tables import Tables


def test_bills_are_dealt_over_all_shuffle_partitions(spark):
    bills = spark.range(100).selectExpr("id AS bill_id", "id AS appt_id").unionByName(spark.range(100).selectExpr("id AS bill_id", "id AS appt_id"))
    found = Tables.of(spark, billing=bills).distinct("billing", "appt_id")
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.count() == 100


def test_keys_into_visits_are_checked_over_all_shuffle_partitions(spark):
    bills = spark.range(100).selectExpr("id AS bill_id", "id AS appt_id")
    found = quality.check_foreign_keys(Tables.of(spark, billing=bills, appointment=spark.range(99).selectExpr("id AS appt_id")), "billing")
    dealt = f"hashpartitioning(appt_id#{{}}L, {spark.conf.get('spark.sql.shuffle.partitions')}), REPARTITION_BY_NUM"
    assert re.sub("#[0-9]+L", "#{}L", found._jdf.queryExecution().executedPlan().toString()).count(dealt) == 2
    assert [tuple(r) for r in found.collect()] == [("billing", "99", "fk:appt_id->appointment")]


def test_removing_few_rows_does_not_shuffle_the_table(spark):
    many = spark.range(10**6)
    gone = many.join(many, "id").where("id < 5").withColumnRenamed("id", "appt_id")
    links = spark.range(10**6).selectExpr("id AS appt_id", "id AS room_id").select(*spec("appointment_room").column_names)
    left = saved_changes._settled("appointment_room", Delta("appt_id", gone), links).apply("appointment_room", links)
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert left.count() == 10**6 - 5
