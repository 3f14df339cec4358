"""Column profiles."""

from __future__ import annotations

from loanlens.plans.quality import column_profile


def test_profile_counts_each_column_by_itself(spark):
    rows = [(1, 0.0, "a", [1]), (1, -0.0, "A", [1]), (None, float("nan"), "a ", None), (2, None, None, [2, 3])]
    found = column_profile(spark.createDataFrame(rows, "`n.o` int, x double, t string, l array<int>"), "rows")
    assert [tuple(r) for r in found.collect()] == [("rows", "n.o", 4, 1, 2), ("rows", "x", 4, 2, 1), ("rows", "t", 4, 1, 3), ("rows", "l", 4, 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan


def test_profile_of_an_empty_table(spark):
    assert [tuple(r) for r in column_profile(spark.createDataFrame([], "a int, b string"), "none").collect()] == [("none", "a", 0, 0, 0), ("none", "b", 0, 0, 0)]
