"""Line inboxes and the streaming salary inbox: each file once, restarts harmless, bad files quarantined."""

from __future__ import annotations

from tidewater.sources.inbox import read_line_inbox
from tidewater.streaming.salary_inbox import read_salaries, start_salary_inbox

HEADER = "Position,Name + ID,Name,ID,Roster Position,Salary,Game Info,TeamAbbrev,AvgPointsPerGame"


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_read_line_inbox_numbers_lines(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _write(inbox / "Salaries_20241017.csv", [HEADER, 'TE,Iulo Caltho (10028),Iulo Caltho,10028,TE/FLEX,"7,500",X@Y,WYF,8.25'])
    rows = sorted((r.line_no, r.line) for r in read_line_inbox(spark, str(inbox)).collect())
    assert rows[:2] == [(1, HEADER), (2, 'TE,Iulo Caltho (10028),Iulo Caltho,10028,TE/FLEX,"7,500",X@Y,WYF,8.25')]


def test_stream_takes_each_file_once(spark, tmp_path):
    inbox, folder = tmp_path / "inbox", str(tmp_path / "state")
    inbox.mkdir()
    _write(inbox / "Salaries_20241017.csv", [HEADER, "QB,Ann Bee (5),Ann Bee,5,QB,100,A@B,AAA,1.5"])
    _write(inbox / "Broken-2024-10-18.csv", ["position,salary", "QB,100"])  # no player column: quarantined
    start_salary_inbox(spark, str(inbox), folder).awaitTermination()
    first = read_salaries(spark, folder).collect()
    assert [(r.player_id, float(r.salary)) for r in first] == [(5, 100.0)]
    _write(inbox / "Salaries-2024-10-24.csv", [HEADER, "QB,Ann Bee (5),Ann Bee,5,QB,200,A@B,AAA,1.5"])
    start_salary_inbox(spark, str(inbox), folder).awaitTermination()
    start_salary_inbox(spark, str(inbox), folder).awaitTermination()  # a restart with nothing new
    rows = sorted((str(r.slate_date), r.player_id, float(r.salary)) for r in read_salaries(spark, folder).collect())
    assert rows == [("2024-10-17", 5, 100.0), ("2024-10-24", 5, 200.0)]
    quarantined = [r.source_file for r in spark.read.parquet(f"{folder}/quarantine").collect()]
    assert len(quarantined) == 1 and quarantined[0].endswith("Broken-2024-10-18.csv")
