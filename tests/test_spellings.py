import datetime as dt

from stationflow.operators.flows import net_flow
from stationflow.operators.spellings import merge_spellings, station_spellings


def test_spellings_of_a_station_are_counted_together(spark):
    # made-up names: different case, spaces and composition, then a real difference
    names = ["Café St", "Café St", "cafe\u0301  st", "\u00a0CAFÉ ST ", "Cafe St", None, "B", "b"]
    hour = dt.datetime(2024, 1, 1, 5)
    trips = spark.createDataFrame([(n, "Dock", hour, hour) for n in names], "start_station_name string, end_station_name string, started_at timestamp_ntz, ended_at timestamp_ntz")
    found = station_spellings(trips)
    got = {r["name"]: (r.station, r.trip_ends) for r in found.collect()}
    assert got == {"Café St": ("Café St", 2), "cafe\u0301  st": ("Café St", 1), "\u00a0CAFÉ ST ": ("Café St", 1),
                   "Cafe St": ("Cafe St", 1), "B": ("B", 1), "b": ("B", 1), "Dock": ("Dock", 8)}
    merged = {r.station: (r.outflow, r.inflow, r.net_demand) for r in merge_spellings(net_flow(trips), found).collect()}
    assert merged == {"Café St": (4, 0, -4), "Cafe St": (1, 0, -1), "B": (2, 0, -2), "Dock": (0, 8, 8)}
    assert station_spellings(trips.limit(0)).count() == 0
