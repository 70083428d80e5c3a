"""URL filters, quality grades and text search over small made-up rows."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.util import PythonEvalType

from careops.llm import quality, url_filters

day = lambda n: dt.datetime(2025, 1, n)


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    entries = spark.createDataFrame([
        ("ads", "example.com", day(5), True), ("ads", "example.com", day(10), False), ("ads", "Example.com", day(5), True),
        ("spam", "host.org/a", day(3), True), ("spam", None, day(1), True)], "list string, rule string, listed_at timestamp_ntz, active boolean")
    captures = spark.createDataFrame([
        (1, "http://www.example.com/x?q=1", day(4)), (2, "http://www.example.com:80/x", day(5)), (3, "https://example.com", day(10)),
        (4, "http://host.org/a/b#c", day(9)), (5, "http://host.org/ab", day(9)), (6, None, day(9)), (7, "http://notexample.com/", day(6)),
        (2, "http://www.example.com:80/x", day(5)), (None, "http://u@EXAMPLE.com./", None)], "page_id long, url string, fetched_at timestamp_ntz")
    got = url_filters.filter_urls(captures, entries).collect()
    assert len(got) == 9
    assert {r["id"] for r in got if not r["allowed"]} == {2, 4}
    assert url_filters.filter_urls(captures, entries.where("false")).where("allowed").count() == 9


def test_urls_of_many_folders(spark):
    """Made-up URLs with tens of thousands of folders or host labels still meet their rules."""
    entries = spark.createDataFrame([("ads", "host.org/a/a", day(1), True), ("spam", "b.c", day(1), True)],
                                    "list string, rule string, listed_at timestamp_ntz, active boolean")
    captures = spark.createDataFrame([(1, "http://host.org" + "/a" * 40_000, day(2)), (2, "http://" + "b." * 40_000 + "c/x", day(2)),
                                      (3, "http://host.org/b" + "/a" * 40_000, day(2))], "page_id long, url string, fetched_at timestamp_ntz")
    got = {r["id"]: [h["rule"] for h in r["hits"]] for r in url_filters.filter_urls(captures, entries).collect()}
    assert got == {1: ["host.org/a/a"], 2: ["b.c"], 3: []}


def test_urls_equal_a_plain_reading(spark):
    """Random rules switched on and off against every capture, one by one."""
    rnd = random.Random(4)
    name = lambda: ".".join(rnd.choice("ab") for _ in range(rnd.randint(1, 3)))
    path = lambda: "".join("/" + rnd.choice("xy") for _ in range(rnd.randint(0, 3)))
    entries = list({(x, r, t): (x, r, day(t), on) for x, r, t, on in (
        (rnd.choice(["ads", "spam"]), name() + path(), rnd.randint(1, 9), rnd.random() < 0.6) for _ in range(60))}.values())
    captures = [(i, name(), path(), day(rnd.randint(1, 9))) for i in range(300)]

    def hits(host, path, at):
        for x, rule in sorted({(x, r) for x, r, _, _ in entries}):
            rule_host, _, rule_path = rule.partition("/")
            under = f"{path}/".startswith(f"/{rule_path}/") and host == rule_host if rule_path else path is not None and f".{host}".endswith(f".{rule_host}")
            log = [(t, on) for y, r, t, on in entries if (y, r) == (x, rule) and t <= at]
            if under and log and max(log)[1]:
                yield x, rule

    got = url_filters.filter_urls(spark.createDataFrame([(i, f"http://{h}{p}?q", t) for i, h, p, t in captures], "page_id long, url string, fetched_at timestamp_ntz"),
                                  spark.createDataFrame(entries, "list string, rule string, listed_at timestamp_ntz, active boolean"))
    assert {r["id"]: [(h["list"], h["rule"]) for h in r["hits"]] for r in got.collect()} == {i: list(hits(h, p, t)) for i, h, p, t in captures}


def test_grades_on_held_out_documents(spark):
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(600):  # made-up texts: one bad word marks grade 0, symbols mark grade 1
        words = [word() for _ in range(30)]
        if i % 3 == 0:
            words[rnd.randrange(30)] = "awful"
        if i % 3 == 1:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), i % 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.learn_grades(docs, docs.where("doc_id < 400").select("doc_id", "grade"), top=2)
    held = quality.grade_documents(docs.where("doc_id >= 400"), model).collect()
    right = sum((r["top_probability"] >= 0.5) == (r["grade"] == 2) for r in held)
    assert right >= 0.95 * len(held)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert quality.grade_documents(odd, model).count() == 2
    unrated = quality.learn_grades(docs, docs.where("false").select("doc_id", "grade"), top=2)
    assert quality.select_good(docs, unrated, least=0.2).columns == docs.columns


def test_texts_are_graded_as_arrow_arrays(spark):
    """Python strings of a whole batch would double a worker's memory."""
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    found = quality.grade_documents(docs, quality.fit([], np.zeros(0, np.int64), top=2))
    assert f", {PythonEvalType.SQL_SCALAR_ARROW_UDF}" in found._jdf.queryExecution().executedPlan().toString()
    assert [r["expected_grade"] for r in found.collect()] == [1.0, 1.0]
