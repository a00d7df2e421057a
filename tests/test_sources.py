"""Scratch folders and line ends of consent files."""


from __future__ import annotations

from cadastro.sources.json_lines import read_consent_files
from cadastro.sources.sinks import new_folder, shared_dir


def test_only_a_line_feed_ends_a_consent_line(spark, scratch):
    """A carriage return between fields is white space inside one object; the line is invented."""
    with open(f"{scratch}/day.jsonl", "wb") as file:
        file.write(b'{"v_id_cli": "1",\r "b_sms": true}\r\n{"v_id_cli": "2"}\n')
    rows = read_consent_files(spark, f"{scratch}/day.jsonl").collect()
    assert [(r.v_id_cli, r.b_sms) for r in rows] == [("1", "true"), ("2", None)]


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert base == named.rstrip("/")
    first, second = new_folder(spark, "report"), new_folder(spark, "report")
    assert first != second
    assert first.startswith(base + "/report-") and second.startswith(base + "/report-")
