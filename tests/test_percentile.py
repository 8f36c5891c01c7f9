import numpy as np
import pytest

from claimflow.operators.percentile import exact_percentiles

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("values", [
    [3.0], [1.0, 2.0], [5.0] * 40 + [1.0], [-1e12, 0.0, 0.01, 0.02, 1e12],
    np.random.default_rng(1).normal(0, 100, 3000).round(2).tolist(), (np.random.default_rng(2).pareto(0.5, 2001) * 10).tolist()])
def test_percentiles_equal_sorted_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 3, "v double").repartition(5)
    assert exact_percentiles(df, "v", FRACTIONS) == pytest.approx(np.percentile(values, [100 * f for f in FRACTIONS]).tolist(), rel=1e-12)


def test_no_values(spark):
    assert exact_percentiles(spark.createDataFrame([(None,)], "v double"), "v", FRACTIONS) is None
