"""Risk-model invariants: split sizes, scaling laws, class weights, and the fitted forest."""

import datetime as dt

import pytest

from stormgauge.operators import ml
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


def test_classification_report_zero_ratios(spark):
    pairs = spark.createDataFrame([("BAIXO", "ALTO"), ("BAIXO", "BAIXO"), ("ALTO", "BAIXO")], "label string, prediction string")
    rep = {r["label"]: r for r in ml.classification_report(pairs).collect()}
    assert rep["ALTO"]["precision"] == 0.0 and rep["ALTO"]["f1"] == 0.0
    assert rep["BAIXO"]["precision"] == pytest.approx(0.5) and rep["accuracy"]["support"] == 3
