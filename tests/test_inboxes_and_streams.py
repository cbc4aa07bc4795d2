"""Document inbox validity, play upserts by modification time, and the weather stream across a restart."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from tidewater.plans import football, mail, weather
from tidewater.sources.tables import read_table
from tidewater.streaming import weather_ingest


def test_document_inbox_validity(spark, tmp_path):
    inbox = tmp_path / "uploads"
    inbox.mkdir()
    (inbox / "letter.pdf").write_bytes(b"%PDF-1.7 small letter")
    (inbox / "note.txt").write_bytes(b"plain text, not a PDF")
    (inbox / "huge.pdf").write_bytes(b"%PDF-1.7 " + b"x" * 100)
    rows = {r.minio_key.rsplit("/", 1)[-1]: r for r in mail.read_document_inbox(spark, str(inbox), max_bytes=64).collect()}
    assert rows["letter.pdf"].valid and rows["letter.pdf"].file_hash == hashlib.sha256(b"%PDF-1.7 small letter").hexdigest()
    assert not rows["note.txt"].valid
    assert not rows["huge.pdf"].valid and rows["huge.pdf"].file_hash is None and rows["huge.pdf"].file_size_bytes == 109


def test_uploads_are_taken_in_once(spark, tmp_path):
    inbox, folder = tmp_path / "uploads", str(tmp_path / "documents")
    inbox.mkdir()

    def upload(name, content, at):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (at, at))

    def run():
        rows = mail.take_in_uploads(spark, str(inbox), folder, max_bytes=64).collect()
        return {r.minio_key.rsplit("/", 1)[-1]: (r.id, r.extraction_status, r.duplicate_of) for r in rows}

    upload("note.pdf", b"named as a PDF only", 1_700_000_000)
    upload("b.pdf", b"%PDF-1.7 letter", 1_700_000_100)
    upload("a.pdf", b"%PDF-1.7 letter", 1_700_000_200)
    upload("huge.pdf", b"%PDF-1.7 " + b"x" * 100, 1_700_000_300)
    first = {"note.pdf": (1, "rejected", None), "b.pdf": (2, "pending", None), "a.pdf": (3, "duplicate", 2), "huge.pdf": (4, "rejected", None)}
    assert run() == first == run()
    upload("c.pdf", b"%PDF-1.7 bill", 1_600_000_000)
    assert run() == first | {"c.pdf": (5, "pending", None)}
    log = spark.read.parquet(f"{folder}/log").collect()
    assert sorted((r.document_id, r.status) for r in log) == [(1, "rejected"), (2, "admitted"), (3, "duplicate"), (4, "rejected"), (5, "admitted")]


def test_play_upsert_keeps_newer_modification(spark):
    cols = "play_id long, modified timestamp, text string"
    current = spark.createDataFrame([(1, dt.datetime(2024, 11, 3, 18, 5), "new"), (2, dt.datetime(2024, 11, 3), "b")], cols)
    batch = spark.createDataFrame([(1, dt.datetime(2024, 11, 3, 18, 1), "stale"), (3, dt.datetime(2024, 11, 4), "c")], cols)
    got = {r.play_id: r.text for r in football.upsert_plays(current, batch).collect()}
    assert got == {1: "new", 2: "b", 3: "c"}


def test_weather_stream_survives_restart(spark, tiny_dir, tmp_path):
    messages = read_table(spark, tiny_dir, "weather_messages")
    inbox, folder = tmp_path / "messages", str(tmp_path / "state")
    cut = F.lit("2025-02-15").cast("timestamp")
    messages.filter(F.col("timestamp") < cut).write.parquet(str(inbox / "a"))
    first = weather_ingest.ingest_topic(spark, weather_ingest.message_stream(spark, str(inbox / "a")).filter(
        F.col("topic") == weather.TOPIC_OBSERVATIONS), "observations", folder)
    first.awaitTermination()
    # a second run over a folder that now also holds the later messages, with the same checkpoint
    messages.filter(F.col("timestamp") >= cut).write.parquet(str(inbox / "a"), mode="append")
    again = weather_ingest.ingest_topic(spark, weather_ingest.message_stream(spark, str(inbox / "a")).filter(
        F.col("topic") == weather.TOPIC_OBSERVATIONS), "observations", folder)
    again.awaitTermination()
    kept = weather_ingest.read_current(spark, folder, "observations")
    batch = weather.current_observations(messages)
    assert kept.exceptAll(batch).count() == 0 and batch.exceptAll(kept).count() == 0
