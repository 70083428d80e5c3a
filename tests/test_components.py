"""Connected components of graphs whose answer is known."""

import importlib

from pyspark.sql import functions as F

from careops.functions.components import components


def test_long_chain_is_one_component(spark):
    """Scrambled numbers along a chain: its ends are 20,000 links apart."""
    links = spark.range(20_000).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    found = components(links)
    least = links.agg(F.least(F.min("a"), F.min("b"))).first()[0]
    assert found.groupBy("component").count().collect() == [(least, 20_001)]


def test_each_node_gets_the_least_of_its_component(spark):
    rings = [(i, i + 10 if i + 10 < 300 else i % 10) for i in range(300)]
    star = [(1000, -i) for i in range(1, 50)]
    found = dict(components(spark.createDataFrame([*rings, *star, (7000, 7000)], "a long, b long")).collect())
    assert found == {i: i % 10 for i in range(300)} | {-i: -49 for i in range(1, 50)} | {1000: -49}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nodes_are_not_broadcast(spark, monkeypatch):
    """Small files may hold millions of nodes, which would meet in the driver's memory."""
    module, plans = importlib.import_module("careops.functions.components"), []
    stored = module.stored

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(module, "stored", noted)
    components(spark.range(100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))).count()
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("Broadcast" in p for p in plans)
