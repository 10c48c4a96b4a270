"""CSV readers: fixed schemas, strict conversion, text kept as written."""

import os

import pytest

from fieldhouse.schemas import ROUTES, column_names
from fieldhouse.sources import csv_files as CSV


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_match_tree_reads_only_match_files(spark, tmp_path):
    root = tmp_path / "tree"
    _write(str(root / "2030" / "aa" / "2030aa_matches.csv"), "2030aa_qm1,frc1,frc2,,frc4,frc5,frc6,10,5\n")
    _write(str(root / "2030" / "bb" / "deep" / "2030bb_matches.csv"), " 2030bb_qm1 ,frc1 ,\"\",frc3,frc4,frc5,frc6,1,2\n")
    _write(str(root / "2030" / "2030_teams.csv"), "team,name\n1,decoy\n")
    _write(str(root / "notes.txt"), "nothing\n")
    rows = sorted(CSV.read_matches(spark, str(root)).collect(), key=lambda r: r.matchid)
    assert [r.matchid for r in rows] == [" 2030bb_qm1 ", "2030aa_qm1"]
    assert rows[0].red1 == "frc1 " and rows[0].red2 == "" and rows[1].red3 is None
    assert rows[1].redscore == 10


def test_bad_score_fails_the_job(spark, tmp_path):
    root = tmp_path / "bad"
    _write(str(root / "x_matches.csv"), "2030aa_qm1,frc1,frc2,frc3,frc4,frc5,frc6,ten,5\n")
    with pytest.raises(Exception):
        CSV.read_matches(spark, str(root)).collect()


def test_quoted_text_and_leading_zeros(spark, tmp_path):
    header = ",".join(column_names(CSV.RAW_TEAMS))
    # An invented team row: commas, doubled quotes and a line break in text.
    row = '1,"Acme, ""Robotics""\nClub",Nick ,Town,ST,01234,2017,251,2010,,USA,US,FRC,FRC,"A, B",1.5,-2.25\n'
    path = str(tmp_path / "teams.csv")
    _write(path, header + "\n" + row)
    r = CSV.read_teams(spark, path).first()
    assert r.team_name_calc == 'Acme, "Robotics"\nClub'
    assert r.team_nickname == "Nick " and r.team_postalcode == "01234"
    assert r.team_web_url is None and r.lat == 1.5 and r.profile_year == 2017


def test_bad_year_fails(spark, tmp_path):
    header = ",".join(column_names(CSV.RAW_TEAMS))
    path = str(tmp_path / "teams.csv")
    _write(path, header + "\n1,n,n,c,s,1,year,251,2010,,USA,US,FRC,FRC,p,1,2\n")
    with pytest.raises(Exception):
        CSV.read_teams(spark, path).collect()


def test_route_with_empty_field_fails(spark, tmp_path):
    header = ",".join(column_names(ROUTES))
    good = "T,2017,1,30000,30001,A,B,100.5,10,12.56,AA,0.5,13,BB,0.2,11"
    path = str(tmp_path / "routes.csv")
    _write(path, header + "\n" + good + "\n")
    r = CSV.read_routes(spark, path).first()
    assert str(r.fare) == "12.5600000000"
    _write(path, header + "\n" + good + "\n" + good.replace(",AA,", ",,") + "\n")
    with pytest.raises(Exception):
        CSV.read_routes(spark, path).collect()


def test_boolean_spellings(spark, tmp_path):
    names = column_names(CSV.AIRPORTS)
    path = str(tmp_path / "airports.csv")
    rows = []
    for i, (closed, latest) in enumerate([("t", "f"), ("0", "1"), ("", "true")]):
        vals = [""] * len(names)
        vals[0] = str(i)
        vals[names.index("airport_is_closed")] = closed
        vals[names.index("airport_is_latest")] = latest
        rows.append(",".join(vals))
    _write(path, ",".join(names) + "\n" + "\n".join(rows) + "\n")
    got = sorted((r.airport_seq_id, r.airport_is_closed, r.airport_is_latest) for r in CSV.read_airports(spark, path).collect())
    assert got == [("0", True, False), ("1", False, True), ("2", None, True)]
    assert "x" not in CSV.read_airports(spark, path).columns
    _write(path, ",".join(names) + "\n" + rows[0].replace(",t,", ",maybe,") + "\n")
    with pytest.raises(Exception):
        CSV.read_airports(spark, path).collect()


def test_export_keeps_spaces_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a ", None, ""), (" b", "x,y", "q\"")], "k string, v string, w string")
    out = str(tmp_path / "out")
    CSV.export_csv(df, ["k", "v", "w", "missing"], out, header_names={"v": "v.dot"})
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "k,v.dot,w,missing"
    assert 'a ,,"",' in text and ' b,"x,y","q""",' in text
