import pytest

from stationflow.sources.csv_files import LOADED_COLUMNS, concat_tables, read_trip_files


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_columns_bind_by_name_and_text_stays_as_written(spark, tmp_path):
    # made up for the test: quotes, line breaks, spaces, missing values and files with other columns
    _write(tmp_path / "202401-trips_1.csv", 'ride_id,start_station_name,start_lat,end_station_id,member_casual\n'
           'A1,"Dock ""A"", north",40.5,77,member\nA2, spaced ,NA,78,N/A\nA3,"two\nlines",,79,NULL\nA4,"a\r\nb\\",1e-3,80,casual\n')
    _write(tmp_path / "2025 trips+2.CSV", '﻿member_casual,ride_id,extra,end_lng,ride_id\r\ncasual,B1,x,-73.25,no\r\nmember,B2,y,west,no\r\n')
    _write(tmp_path / "below" / "header_only.csv", "ride_id,start_lat\n")
    _write(tmp_path / "below" / "empty.csv", "")
    _write(tmp_path / "notes.txt", "ride_id\nnot a trip\n")
    got = read_trip_files(spark, str(tmp_path))
    assert got.columns == [*LOADED_COLUMNS, "source_file"]
    assert dict(got.dtypes)["end_lng"] == "double"
    rows = {r.ride_id: r for r in got.collect()}
    assert set(rows) == {"A1", "A2", "A3", "A4", "B1", "B2"}
    assert [(rows[i].start_station_name, rows[i].start_lat, rows[i].member_casual) for i in ("A1", "A2", "A3", "A4")] == [
        ('Dock "A", north', 40.5, "member"), (" spaced ", None, None), ("two\nlines", None, None), ("a\r\nb\\", 0.001, "casual")]
    assert (rows["B1"].member_casual, rows["B1"].end_lng, rows["B1"].start_station_name) == ("casual", -73.25, None)
    assert (rows["B2"].member_casual, rows["B2"].end_lng) == ("member", None)
    assert {r.source_file for r in rows.values()} == {"202401-trips_1.csv", "2025 trips+2.CSV"}


def test_a_folder_without_csv_files_is_an_error(spark, tmp_path):
    _write(tmp_path / "notes.txt", "nothing")
    with pytest.raises(FileNotFoundError):
        read_trip_files(spark, str(tmp_path))


def test_tables_with_other_columns_are_joined_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, a string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, n int")
    assert sorted(map(tuple, concat_tables(a, b).select("n", "a", "b").collect()), key=str) == [(1, "x", None), (2, None, "y"), (2, None, "y")]
