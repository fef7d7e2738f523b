"""The panel audits pass on a real panel and fail on panels damaged for them."""

import pytest
from pyspark.sql import functions as F

from stationflow.operators import evaluate, quality
from stationflow.plans import panels
from stationflow.sources.tables import read_rides


@pytest.fixture(scope="module")
def panel(spark, small_root):
    built = panels.hourly_panel(panels.hourly_trips(read_rides(spark, small_root)))
    one = built.select("station").distinct().orderBy("station").limit(2)
    return built.join(one, "station", "left_semi").cache()


def _checks(df):
    return {r["check"]: r["passed"] for r in quality.validate_training_dataset(df).collect()}


def test_real_panel_passes_all(panel):
    checks = _checks(panel)
    assert checks["all_checks_passed"], checks


def test_damaged_lag_fails_its_check(panel):
    cut = panel.agg(F.max("datetime_hour")).first()[0]
    damaged = panel.withColumn("lag_2h", F.when(F.col("datetime_hour") == cut, F.col("lag_2h") + 1)
                                         .otherwise(F.col("lag_2h")))
    checks = _checks(damaged)
    assert not checks["lag_2h_exact"] and checks["lag_1h_exact"] and not checks["all_checks_passed"]


def test_missing_hour_breaks_continuity(panel):
    hour = panel.orderBy("datetime_hour").select("datetime_hour").limit(100).collect()[-1][0]
    checks = _checks(panel.filter(F.col("datetime_hour") != hour))
    assert not checks["hourly_continuity"]


def test_repeated_key_is_found(panel):
    checks = _checks(panel.unionByName(panel.limit(1)))
    assert not checks["no_key_duplicates"]


def test_wrong_weekend_flag_is_found(panel):
    checks = _checks(panel.withColumn("is_weekend", 1 - F.col("is_weekend")))
    assert not checks["is_weekend_consistent"]


def test_leaky_panel_fails_the_gate(panel):
    leaky = panel.withColumn("lag_24h", F.col("net_demand"))
    report = quality.leakage_report(leaky)
    with pytest.raises(ValueError):
        quality.assert_no_leakage(report)
    assert not _checks(leaky)["not_perfect_lag24_leakage"]


def test_a_gap_of_ninety_minutes_is_found(panel):
    last = panel.agg(F.max("datetime_hour")).first()[0]
    late = F.col("datetime_hour") + F.expr("INTERVAL 30 MINUTES")
    damaged = panel.withColumn("datetime_hour", F.when(F.col("datetime_hour") == last, late).otherwise(F.col("datetime_hour")))
    assert not _checks(damaged)["all_checks_passed"]


def test_histogram_bins_hold_their_lower_edge(spark):
    for span in (46, 62, 66, 70, 92):
        whole = spark.range(span + 1).select(F.col("id").cast("double").alias("y_true"), F.lit(0.0).alias("y_pred"))
        got = [r["count"] for r in evaluate.residual_histogram(whole).orderBy("bin").collect()]
        assert got == [sum(min(r * 60 // span, 59) == b for r in range(span + 1)) for b in range(60)]
