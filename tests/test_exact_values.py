"""Values that rounding, padding or republishing could spoil."""

import os
from fractions import Fraction

import pytest

from ringscope.operators.reports import community_summary, ring_summary, top_communities
from ringscope.plans.risk_reports import seller_risk_master

SCORES = [32.35, 10.01, 54.69, None, 0.07, 61.11, 5.55]


@pytest.fixture
def risk(spark):
    rows = [(i, "n", s, "LOW", 7, 1, 0, s and s / 100) for i, s in enumerate(SCORES)]
    return spark.createDataFrame(rows, "node_id long, seller_name string, risk_score double, risk_level string, "
                                       "louvain_community long, wcc_entity long, fraud_flag long, return_rate double")


def test_means_keep_all_digits(risk):
    known = [Fraction(str(s)) for s in SCORES if s is not None]
    mean = float(sum(known) / len(known))
    assert community_summary(risk).first().avg_risk == pytest.approx(mean, abs=1e-12)
    assert top_communities(risk).first().avg_risk == pytest.approx(mean, abs=1e-12)
    assert ring_summary(risk).first().avg_return == pytest.approx(mean / 100, abs=1e-12)


def test_risk_table_is_replaced(spark, data_root, tmp_path):
    out = str(tmp_path / "risk")
    first = seller_risk_master(spark, os.path.join(data_root, "sf0.001"), out)
    second = seller_risk_master(spark, os.path.join(data_root, "sf0.001"), out)
    assert first.count() == second.count() > 0
    assert set(first.inputFiles()).isdisjoint(second.inputFiles())
