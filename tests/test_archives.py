"""Archive reading against a plain Python reader, and exactly-once ingest."""

import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stationflow.sources import ingest
from stationflow.sources.archives import zipped_trip_rows
from stationflow.sources.ingest import ingest_archives, read_ingested
from stationflow.sources.tables import COORD_COLUMNS, TRIP_COLUMNS, read_ride_archives

NULLS = {"", "NA", "NULL", "N/A"}


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def python_rows(path):
    table = pq.read_table(path, columns=["archive_name", "content"]).to_pylist()
    out = []
    for rec in table:
        with zipfile.ZipFile(io.BytesIO(rec["content"])) as zf:
            for name in zf.namelist():
                if "/" in name or not name.lower().endswith(".csv"):
                    continue
                text = zf.read(name).decode("utf-8")
                for row in csv.DictReader(io.StringIO(text, newline="")):
                    vals = []
                    for c in TRIP_COLUMNS:
                        v = row.get(c)
                        v = None if v is None or v in NULLS else v
                        vals.append(_number(v) if c in COORD_COLUMNS else v)
                    out.append(tuple(vals) + (name, rec["archive_name"]))
    return out


@pytest.fixture(scope="module")
def mid_root(small_root):
    return os.path.join(os.path.dirname(small_root), "sf0.01")


def test_rows_match_python_reader(spark, mid_root):
    got = zipped_trip_rows(read_ride_archives(spark, mid_root)).collect()
    want = python_rows(os.path.join(mid_root, "ride_archives.parquet"))
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_ingest_survives_stop_and_rerun(spark, mid_root, tmp_path):
    archives = read_ride_archives(spark, mid_root)
    table, ledger = str(tmp_path / "trips"), str(tmp_path / "ledger")
    assert ingest_archives(archives, table, ledger, per_commit=1, max_archives=1) == 1
    assert ingest_archives(archives, table, ledger, per_commit=1) == archives.count() - 1
    assert ingest_archives(archives, table, ledger) == 0
    got = Counter(tuple(r) for r in read_ingested(spark, table).collect())
    want = Counter(tuple(r) for r in zipped_trip_rows(archives).collect())
    assert got == want


def test_no_csv_member_is_an_error(spark, tmp_path):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("__MACOSX/._a.csv", "junk")
        zf.writestr("readme.txt", "not a trip file")
    df = spark.createDataFrame([("x.zip", buf.getvalue())], "archive_name string, content binary")
    with pytest.raises(ValueError):
        zipped_trip_rows(df)


def test_uneven_lines_and_empty_members_are_kept_out_of_the_way(spark):
    # made up for the test: a line that stops early, one with a field too many, and an empty member
    header, full = ",".join(TRIP_COLUMNS), ",".join(f"v{i}" if c not in COORD_COLUMNS else "1.5" for i, c in enumerate(TRIP_COLUMNS))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as zf:
        zf.writestr("202401-tripdata_1.csv", "\n".join([header, full, "short,classic_bike", full + ",more"]) + "\n")
        zf.writestr("202401-tripdata_2.csv", "")
    table = spark.createDataFrame([("a.zip", bytearray(packed.getvalue()))], "archive_name string, content binary")
    rows = zipped_trip_rows(table).collect()
    assert len(rows) == 3
    short = next(r for r in rows if r["ride_id"] == "short")
    assert short["rideable_type"] == "classic_bike" and short["started_at"] is None


def test_many_archives_are_loaded_in_few_commits(spark, tmp_path, monkeypatch):
    """Small archives made up by the test; one has no rows."""
    def packed(i):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as zf:
            zf.writestr("trips.csv", "ride_id\n" + (f"r{i}\n" if i else ""))
        return bytearray(data.getvalue())

    archives = spark.createDataFrame([(f"a{i}.zip", packed(i), dt.datetime(2024, 1 + i % 12, 1)) for i in range(41)],
                                     "archive_name string, content binary, delivered_at timestamp_ntz")
    commits = []
    monkeypatch.setattr(ingest, "zipped_trip_rows", lambda chosen, **kw: commits.append(1) or zipped_trip_rows(chosen, **kw))
    table, ledger = str(tmp_path / "trips"), str(tmp_path / "ledger")
    assert ingest_archives(archives, table, ledger) == 41
    assert len(commits) == ingest.COMMITS
    assert sorted(r.ride_id for r in read_ingested(spark, table).collect()) == sorted(f"r{i}" for i in range(1, 41))
    assert ingest_archives(archives, table, ledger) == 0
