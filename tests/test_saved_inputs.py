"""Saved JSON inputs read from files, and the streaming jobs on a small
invented stream."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fieldhouse.operators.feeds import flatten_event_feed, hit_locations
from fieldhouse.schemas import RAW_MATCHES
from fieldhouse.streaming import jobs
from fieldhouse.streaming.sinks import read_keyed


def _rows(n, day):
    t = dt.datetime(2030, 3, day, 10)
    # Invented match rows: team i plays red and wins when i is even.
    return [
        (f"2030aa_qm{i}", f"frc{i}", "frc100", "frc101", "frc200", "frc201", "frc202", 10 if i % 2 == 0 else 1, 5, t)
        for i in range(n)
    ]


def test_streams_restart_without_loss(spark, tmp_path):
    schema = RAW_MATCHES + ", posted_at timestamp"
    source, ckpt, sink = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "wins")
    raw_sink, raw_ckpt = str(tmp_path / "raw"), str(tmp_path / "raw_ckpt")
    batches = [_rows(4, 1), _rows(6, 2), _rows(2, 1)]  # the last batch arrives late
    for b in batches:
        spark.createDataFrame(b, schema).write.mode("append").parquet(source)
        jobs.win_counts(spark, source, sink, ckpt)
        jobs.ingest_matches(spark, source, raw_sink, raw_ckpt)
    got = {r.team: (r.plays, r.wins) for r in read_keyed(spark, sink).collect()}
    assert got["frc100"] == (12, 6) and got["frc202"] == (12, 6)
    assert got["frc0"] == (3, 3) and got["frc1"] == (3, 0) and got["frc5"] == (1, 0)
    assert spark.read.parquet(raw_sink).count() == 12
    assert spark.read.parquet(raw_sink).where(F.col("matchid") == "2030aa_qm0").count() == 3
