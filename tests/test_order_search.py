"""Order searches on a made-up panel."""

import datetime as dt

from stationflow.jobs import common, models
from stationflow.operators.split import EXOG4


def test_an_order_search_stores_the_rows_of_chosen_stations_only(spark, monkeypatch, tmp_path):
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(24 * 30)]
    rows = [(name, h, h.date(), float((h.hour + k) % 5), *[float(h.hour % (k + 2)) for k in range(4)]) for k, name in enumerate("abc") for h in hours]
    panel = spark.createDataFrame(rows, f"station string, datetime_hour timestamp_ntz, date date, net_demand double, {', '.join(f'{c} double' for c in EXOG4)}")
    ranked = spark.createDataFrame([("b", 1), ("c", 2), ("a", 3)], "station string, rank int")
    monkeypatch.setattr(common, "hourly_panel", lambda *_: panel)
    monkeypatch.setattr("stationflow.jobs.stations.station_selection_top_activity", lambda spark, root, k: ranked.filter(f"rank <= {k}"))
    monkeypatch.setattr(models, "model_dir", lambda *_: str(tmp_path))
    got = models._order_search(spark, "made-up", "search", EXOG4, [((0, 0, 0), (0, 0, 0, 24)), ((1, 0, 0), (0, 0, 0, 24))], 1, 2, 24).collect()
    assert [(r.trial, r.stations_ok) for r in sorted(got)] == [(1, 1), (2, 1)]
    stations = lambda name: {r.station for r in spark.read.parquet(f"{tmp_path}/{name}").select("station").distinct().collect()}
    assert stations("rows") == stations("refit/forecast_rows") == {"b", "c"}
