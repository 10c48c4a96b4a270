import datetime as dt

import duckdb
import pytest

from compare import assert_matches_sql, assert_same_rows
from fieldhouse.operators import quality as Q
from fieldhouse.plans import quality as QP
from fieldhouse.schemas import RAW_MATCHES
from fieldhouse.sources import keyed

CASES = [
    (QP.match_quarantine, QP.MATCH_QUARANTINE_SQL),
    (QP.conflicting_match_results, QP.CONFLICTING_MATCH_RESULTS_SQL),
    (QP.match_result_upsert, QP.MATCH_RESULT_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), tables, sql)


def test_upsert_order_and_replay(spark, tables, tmp_path):
    raw = spark.read.parquet(f"{tables}/match_rows.parquet")
    a, b = raw.randomSplit([0.5, 0.5], seed=3)
    one = str(tmp_path / "one")
    Q.merge_results(b, one)
    Q.merge_results(a, one)
    Q.merge_results(b, one)
    two = str(tmp_path / "two")
    Q.merge_results(raw, two)
    assert_same_rows(Q.read_results(spark, one).collect(), Q.read_results(spark, two).collect())


def _result(key, score):
    return (key, *[f"frc{i}" for i in range(1, 7)], score, 1, dt.datetime(2017, 3, 1, 0, score))


def test_merge_leaves_other_buckets_and_survives_a_stop(spark, tmp_path, monkeypatch):
    table = tmp_path / "current"
    schema = "matchid string, red1 string, red2 string, red3 string, blue1 string, blue2 string, blue3 string, redscore int, bluescore int, posted_at timestamp"
    Q.merge_results(spark.createDataFrame([_result(f"m{i}", 1) for i in range(40)], schema), str(table), buckets=4)
    before = {p: p.stat().st_mtime_ns for p in table.glob("bucket=*/*.parquet")}
    change = spark.createDataFrame([_result("m7", 2)], schema)

    def stop(spark, pending, target, bucket):
        """The old bucket is gone and the new one is not there yet."""
        (touched,) = {r.bucket for r in spark.read.parquet(pending).select("bucket").distinct().collect()}
        (table / f"bucket={touched}").rename(tmp_path / "gone")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(keyed, "_publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            Q.merge_results(change, str(table), buckets=4)
    Q.merge_results(change, str(table), buckets=4)
    got = {r.matchid: r.redscore for r in Q.read_results(spark, str(table)).collect()}
    assert got == {f"m{i}": 2 if i == 7 else 1 for i in range(40)}
    after = {p: p.stat().st_mtime_ns for p in table.glob("bucket=*/*.parquet")}
    assert len(before.items() & after.items()) == 3


def test_teams_per_event_estimates(spark, tables):
    got = {(r.year, r.event): (r.teams, r.rows) for r in QP.approx_teams_per_event(spark, tables).collect()}
    from fieldhouse.plans.league import PARSED_MATCHES_CTE

    exact = duckdb.connect()
    exact.execute(f"CREATE VIEW match_rows AS SELECT * FROM read_parquet('{tables}/match_rows.parquet')")
    rows = exact.execute(
        f"""WITH {PARSED_MATCHES_CTE},
        s AS (SELECT year, event, unnest([red1, red2, red3, blue1, blue2, blue3]) AS t FROM parsed)
        SELECT p.year, p.event, (SELECT count(DISTINCT t) FROM s WHERE s.year = p.year AND s.event = p.event),
               count(*) FROM parsed p GROUP BY p.year, p.event"""
    ).fetchall()
    assert len(rows) == len(got)
    for year, event, teams, n in rows:
        est, rows_ = got[(year, event)]
        assert rows_ == n
        if teams < 100:
            assert est == teams
        else:
            assert abs(est - teams) <= 0.05 * teams


def test_quarantine_reasons(spark, tmp_path):
    # Invented match rows, one per check.
    t = dt.datetime(2030, 1, 1)
    rows = [
        ("2030aa_qm1", "frc1", "frc2", "frc3", "frc4", "frc5", "frc6", 1, 2, t),
        ("junk", "frc1", "frc2", "frc3", "frc4", "frc5", "frc6", 1, 2, t),
        ("2030aa_qm2", "frc1", None, "frc3", "frc4", "frc5", "frc6", 1, 2, t),
        ("2030aa_qm3", "frc1", "frc2B", "frc3", "frc4", "frc5", "FRC6", 1, 2, t),
        ("2030aa_qm4", "frc1", "frc2", "frc3 ", "frc4", "frc5", "frc6", None, 2, t),
        ("2030aa_qm5", "frc1", "frc2", "frc3", "frc4", "frc5", "frc6", None, 2, t),
        ("2030aa_qm6", "frc1", "frc2", "frc3", "frc4", "frc5", "frc6", -1, -1, t),
    ]
    df = spark.createDataFrame(rows, RAW_MATCHES + ", posted_at timestamp")
    clean, bad = Q.write_checked_matches(df, str(tmp_path / "m"))
    assert sorted((r.matchid, r.reason) for r in bad.collect()) == [
        ("2030aa_qm2", "missing_slot"),
        ("2030aa_qm3", "bad_slot"),
        ("2030aa_qm4", "bad_slot"),
        ("2030aa_qm5", "missing_score"),
        ("junk", "bad_key"),
    ]
    assert sorted(r.matchid for r in clean.collect()) == ["2030aa_qm1", "2030aa_qm6"]
