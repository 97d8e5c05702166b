"""The A/B significance report: arm counts against DuckDB, scores and p values against Python's erfc."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.functions.expressions import two_proportion_z, two_sided_normal_p
from shoplens.plans import experiments
from tests.conftest import duck_for, tables_dir


def _expected_p(x1, n1, x2, n2):
    pooled = (x1 + x2) / (n1 + n2)
    se = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = (x2 / n2 - x1 / n1) / se
    return z, math.erfc(abs(z) / math.sqrt(2))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_scores_and_p_values(spark, folder):
    path = tables_dir(folder)
    got = {r["test"]: r.asDict() for r in experiments.ab_test_significance(spark, path).collect()}
    counts = {(t, a): (s, c) for t, a, s, c in duck_for(path).execute(experiments.AB_TEST_ARM_COUNTS).fetchall()}
    assert set(got) == {"landing", "billing"}
    for test, row in got.items():
        for side in ("control", "variant"):
            sessions, converted = counts.get((test, row[side]), (0, 0))
            assert row[f"{side}_sessions"] == sessions
            assert row[f"{side}_converted"] == converted
        z, p = _expected_p(row["control_converted"], row["control_sessions"], row["variant_converted"], row["variant_sessions"])
        assert row["z_score"] == pytest.approx(z, rel=1e-12)
        assert row["p_value"] == pytest.approx(p, abs=2e-7)


def test_normal_tail_and_degenerate_groups(spark):
    # Made-up arm counts: equal rates, a clear effect, a huge effect, an empty arm and no variance.
    rows = [(10, 100, 10, 100), (5, 200, 30, 200), (0, 5000, 2500, 5000), (3, 0, 4, 10), (0, 50, 0, 60)]
    df = spark.createDataFrame(rows, "x1 long, n1 long, x2 long, n2 long")
    out = df.select(two_proportion_z("x1", "n1", "x2", "n2").alias("z")).select("z", two_sided_normal_p("z").alias("p"))
    got = out.collect()
    for (x1, n1, x2, n2), r in zip(rows, got):
        if n1 == 0 or x1 + x2 in (0, n1 + n2):
            assert r["z"] is None and r["p"] is None
            continue
        z, p = _expected_p(x1, n1, x2, n2)
        assert r["z"] == pytest.approx(z, rel=1e-12)
        assert r["p"] == pytest.approx(p, abs=2e-7)
    zs = spark.range(0, 81).select((F.col("id") / 10.0).alias("z"))
    for r in zs.select("z", two_sided_normal_p("z").alias("p")).collect():
        assert r["p"] == pytest.approx(math.erfc(r["z"] / math.sqrt(2)), abs=2e-7)
