"""Streaming jobs equal their batch statements, across a stop and restart."""

import os

import pyarrow.parquet as pq

from oracle import assert_same
from stationflow.jobs import streams
from stationflow.streaming import flows as stream_flows


def _split_rides(root, folder, parts=5):
    table = pq.read_table(os.path.join(root, "rides.parquet"))
    # Shuffle line order so files do not follow delivery order.
    table = table.take(list(range(table.num_rows))[::-1])
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def test_streams_survive_restart(spark, small_root, tmp_path):
    incoming, staged = tmp_path / "incoming", tmp_path / "staged"
    incoming.mkdir()
    staged.mkdir()
    paths = _split_rides(small_root, str(staged))
    summary, log = str(tmp_path / "summary"), str(tmp_path / "log")
    ck1, ck2 = str(tmp_path / "ck1"), str(tmp_path / "ck2")
    for first, last in ((0, 2), (2, 5)):
        for p in paths[first:last]:
            os.rename(p, incoming / os.path.basename(p))
        lines = stream_flows.ride_stream(spark, str(incoming), files_per_batch=1)
        stream_flows.stream_cleaning_summary(lines, summary, ck1)
        lines = stream_flows.ride_stream(spark, str(incoming), files_per_batch=1)
        stream_flows.stream_station_hour_flow(lines, log, ck2)
    assert_same(spark.read.parquet(summary), small_root, streams.STREAMING_CLEANING_SUMMARY_SQL)
    assert_same(stream_flows.read_station_hour_flow(spark, log), small_root,
                streams.STATION_HOUR_FLOW_UNREMOVED_SQL)
    # Running again with nothing new changes nothing.
    lines = stream_flows.ride_stream(spark, str(incoming), files_per_batch=1)
    stream_flows.stream_cleaning_summary(lines, summary, ck1)
    assert_same(spark.read.parquet(summary), small_root, streams.STREAMING_CLEANING_SUMMARY_SQL)
