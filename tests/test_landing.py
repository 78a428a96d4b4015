"""The report from raw files, and the numbering of their lines."""

from __future__ import annotations

import pytest

from builders import event, product
from paxdemand import cli
from paxdemand.plans.landing import report_from_landing_files
from paxdemand.sources.tables import read_event_json_lines

# Two made-up airports as the raw CSV has them; the code AAA comes twice and its last row wins.
AIRPORTS = '''9,"Old ""Port""",A,Elsewhere,AAA,\\N,1.0,2.0,3,1,E,Europe/Paris,airport,User
1,Port,A,Netherlands,AAA,\\N,1.0,2.0,3,1,E,Europe/Amsterdam,airport,User
2,Port,B,Hungary,BBB,\\N,1.0,2.0,3,1,E,Europe/Budapest,airport,User
'''


@pytest.fixture
def raw(tmp_path):
    there = product("2019-05-01T10:00:00Z", origin="AAA", dest="BBB")
    back = product("2019-05-09T10:00:00Z", origin="BBB", dest="AAA")
    away = event(products=[back])
    landing = tmp_path / "landing" / "2019" / "01"
    landing.mkdir(parents=True)
    (landing / "a.json").write_text(f"{event(products=[there, back])}\n\nHEARTBEAT\n")
    (landing / "b.json").write_text(f"{away}\n")
    (tmp_path / "airports.csv").write_text(AIRPORTS)
    return tmp_path


def test_report_and_its_tables(spark, raw):
    report = report_from_landing_files(spark, str(raw / "landing"), str(raw / "airports.csv"), str(raw / "out"))
    assert [tuple(r)[:4] for r in report.collect()] == [("Hungary", "Summer", "WEDNESDAY", 1)]
    lines = spark.read.parquet(str(raw / "out" / "feed_lines"))
    assert {r["value"] for r in lines.where("outcome = 'rejected'").collect()} == {"", "HEARTBEAT"}
    eligible = lines.where("outcome = 'eligible'").collect()
    assert [[f["origin"] for f in r["flights"]] for r in eligible] == [["AAA", "BBB"]]


def test_command_line_prints_the_report(spark, raw, capsys):
    paths = ["--bookings", str(raw / "landing"), "--airports", str(raw / "airports.csv"), "--tables", str(raw / "out")]
    assert cli.main(["report_from_landing_files", *paths]) == 0
    assert "Hungary" in capsys.readouterr().out


@pytest.mark.parametrize("wrong", [{"start": "2019-1-01"}, {"end": "2019-02-30"}, {"end": "soon"}, {"bookings_path": " "}])
def test_malformed_arguments(spark, wrong):
    given = {"bookings_path": "a", "airports_path": "b", "tables_dir": "c"} | wrong
    with pytest.raises(ValueError):
        report_from_landing_files(spark, **given)


def test_lines_are_numbered_by_file_and_position(spark, tmp_path):
    """Also where a file is read in several splits."""
    for name, n in (("b", 700), ("a", 300)):
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    try:
        rows = read_event_json_lines(spark, str(tmp_path), numbered=True).orderBy("line_id").collect()
        quick = read_event_json_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["value"] for r in rows] == [f"a{i}" for i in range(300)] + [f"b{i}" for i in range(700)]
    assert [r["line_id"] for r in rows] == list(range(1, 1001))
    assert len({r["line_id"] for r in quick}) == 1000
    assert {(r["file_name"], r["value"]) for r in quick} == {(r["file_name"], r["value"]) for r in rows}


def test_report_from_raw_files_reads_the_text_once(spark, raw, capsys):
    read_event_json_lines(spark, str(raw / "landing")).explain(mode="simple")
    plan = capsys.readouterr().out
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan
