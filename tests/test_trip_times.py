"""Trip times are read from their texts once, however many conditions use them."""

from stationflow.jobs import common


def test_each_time_is_parsed_once(spark, small_root):
    plan = common.hourly_trips(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("FileScan")[0].count("try_cast(translate(trim(started_at") == 1
