"""Stored tables: keyed tables that grow, and layouts for lookups by any key."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from fieldhouse.operators import quality as Q
from fieldhouse.plans import travel
from fieldhouse.schemas import RAW_MATCHES
from fieldhouse.sources import keyed
from fieldhouse.streaming.sinks import read_keyed, upsert_by_key

MATCHES = RAW_MATCHES + ", posted_at timestamp"


def results(spark, keys, score):
    """Made-up match results."""
    rows = [(f"m{i}", *[f"frc{t}" for t in range(6)], score, 1, dt.datetime(2017, 3, 1, score)) for i in keys]
    return spark.createDataFrame(rows, MATCHES)


def test_an_empty_first_batch_is_harmless(spark, tmp_path):
    table = str(tmp_path / "current")
    for _ in range(2):
        Q.merge_results(results(spark, [1], 1).limit(0), table)
        assert Q.read_results(spark, table).collect() == []
    Q.merge_results(results(spark, [1], 1), table)
    Q.merge_results(results(spark, [1], 1).limit(0), table)
    assert [r.matchid for r in Q.read_results(spark, table).collect()] == ["m1"]


def test_null_keys_are_replaced(spark, tmp_path):
    table, schema = str(tmp_path / "counts"), "year string, event string, n long"
    upsert_by_key(spark.createDataFrame([("2017", None, 1), (None, None, 5), ("2017", "aa", 2)], schema), table, ["year", "event"])
    upsert_by_key(spark.createDataFrame([("2017", None, 3), (None, None, 6)], schema), table, ["year", "event"])
    assert_same_rows(read_keyed(spark, table).collect(), [("2017", None, 3), (None, None, 6), ("2017", "aa", 2)])


def test_buckets_divide_as_the_table_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 20)
    table = tmp_path / "current"
    expected = {}
    for first, last, score in ((0, 30, 1), (0, 150, 2), (150, 152, 3), (100, 400, 4), (7, 8, 5)):
        Q.merge_results(results(spark, range(first, last), score), str(table), buckets=2)
        expected.update({f"m{i}": score for i in range(first, last)})
        got = [(r.matchid, r.redscore) for r in Q.read_results(spark, str(table)).collect()]
        assert sorted(got) == sorted(expected.items())
    sizes = {r.bucket: r["count"] for r in keyed.read_buckets(spark, str(table)).groupBy("bucket").count().collect()}
    assert len(sizes) > 16 and max(sizes.values()) <= 40
    # Divided buckets keep no copy of their rows.
    stored = sum(pq.read_metadata(f).num_rows for f in table.glob("bucket=*/*.parquet"))
    assert stored < len(expected) + 2 * len(sizes)
    before = {p: p.stat().st_mtime_ns for p in table.glob("bucket=*/*.parquet")}
    Q.merge_results(results(spark, [7], 6), str(table), buckets=2)
    after = {p: p.stat().st_mtime_ns for p in table.glob("bucket=*/*.parquet")}
    assert len(before.items() - after.items()) == 1


def files_read(path, column, value):
    """Files whose statistics admit ``value``, and all files with rows."""
    admitted = total = 0
    for f in path.glob("**/*.parquet"):
        meta = pq.read_metadata(f)
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        stats = [s for s in stats if s is not None and s.has_min_max]
        total += 1
        admitted += any(s.min <= value <= s.max for s in stats)
    return admitted, total


@pytest.mark.parametrize("job,key", [(travel.build_team_airport_table, "team_number_yearly"), (travel.build_event_airport_table, "event_code")])
def test_airport_tables_skip_files_for_every_key(spark, data_root, tmp_path, monkeypatch, job, key):
    spark.conf.set("spark.sql.shuffle.partitions", "27")
    try:
        stored = job(spark, f"{data_root}/sf0.001", str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    row = stored.where("geodistance IS NOT NULL").orderBy("geodistance").offset(50).first()
    for column in (key, "airport", "geodistance"):
        admitted, total = files_read(tmp_path, column, row[column])
        assert total >= 20 and 0 < admitted <= 0.6 * total, (column, admitted, total)
