"""Streaming file ingest on a stage folder written by the test."""

from __future__ import annotations

import gzip
import json
import os
import time

from embertrail.streaming.file_ingest import FileIngest, ingest_status


def land(stage, name, body, mtime):
    path = os.path.join(stage, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(body)
    os.utime(path, (mtime, mtime))


def records(tag, n):
    return json.dumps([{"user_login": f"{tag}_{i}", "user_event": "login", "ip_address": "1.2.3.4"} for i in range(n)]).encode()


def test_pause_resume_and_live_status(spark, work):
    stage = os.path.join(work, "stage")
    base = 1_735_700_000
    land(stage, "feed/a.json", records("a", 3), base)
    land(stage, "feed/b.json.gz", gzip.compress(records("b", 2)), base + 60)
    land(stage, "feed/bad.json", b'[{"x":1,"x":2}]', base + 120)
    ingest = FileIngest(spark, stage, f"{work}/typed", f"{work}/rejects", f"{work}/ckpt", max_files_per_trigger=1)
    query = ingest.start(available_now=False, processing_time="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            status = ingest.status().first()
            if status.files_ingested + status.files_rejected == 3:
                break
            time.sleep(1)
        assert status.state == "running"
        assert (status.files_landed, status.files_ingested, status.files_rejected, status.files_queued) == (3, 2, 1, 0)
        assert "bad.json" in status.last_error
    finally:
        ingest.pause()
    assert not query.isActive
    land(stage, "feed/c.json", records("c", 4), base + 180)
    paused = ingest_status(spark, stage, ingest.typed_path, ingest.rejects_path, ingest.query).first()
    assert (paused.state, paused.files_queued) == ("paused", 1)
    ingest.run_available()
    logins = sorted(r.user_login for r in ingest.typed_rows().collect())
    assert logins == ["a_0", "a_1", "a_2", "b_0", "b_1", "c_0", "c_1", "c_2", "c_3"]
    positions = sorted((r.log_file_name, r.log_file_row_id) for r in ingest.typed_rows().collect())
    assert positions[:3] == [("feed/a.json", 1), ("feed/a.json", 2), ("feed/a.json", 3)]


def test_failed_stream_is_reported(spark, work):
    stage = os.path.join(work, "stage")
    land(stage, "feed/a.json", records("a", 2), 1_735_700_000)

    def broken_merge(rows, batch_id):
        raise ValueError("merge target unavailable")

    ingest = FileIngest(spark, stage, f"{work}/typed", f"{work}/rejects", f"{work}/ckpt", after_batch=broken_merge)
    try:
        ingest.run_available()
    except Exception:
        pass
    status = ingest.status().first()
    assert status.state == "failed"
    assert "merge target unavailable" in status.last_error
