"""Decoding of landed lines: strict objects, quarantine reasons and the permissive reading."""

from __future__ import annotations

import pytest

from tidyfeed.plans import landed_lines
from tidyfeed.sources.tables import read_lines

# Made-up landed lines for the test, covering each kind of defect.
CASES = [
    ('{"id": "r1", "source": "web", "text": "ok", "created_at": "x", "rating": 5}', "object", 5, []),
    ('{"id":"r1","rating":5.0}', "object", None, ["rating"]),
    ('{"id":"r1","rating":"5"}', "object", None, ["rating"]),
    ('{"id":"r1","rating":true}', "object", None, ["rating"]),
    ('{"id":7,"rating":3}', "object", 3, ["id"]),
    ('{"id":"r1","rating":1,"rating":4}', "object", 4, []),
    ('{"id":"r1"} trailing', "invalid_json", None, None),
    ("{oops", "invalid_json", None, None),
    ("[1, 2, 3]", "not_object", None, None),
    ("null", "not_object", None, None),
    ("   ", "blank", None, None),
    ("", "blank", None, None),
    ('{"id":"r1","rating":NaN}', "invalid_json", None, None),
]


def test_each_line_is_decoded_once(spark, small_dir):
    for query in (landed_lines.jsonl_quarantine, landed_lines.jsonl_ingest_with_quarantine, landed_lines.jsonl_field_types):
        plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_strict_run_fails_without_output_and_succeeds_over_clean_lines(spark, small_dir, tmp_path):
    lines = read_lines(spark, small_dir)
    with pytest.raises(landed_lines.MalformedLineError):
        landed_lines.run_validate_first_lines(lines, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    written = landed_lines.run_validate_first_lines(landed_lines.object_lines(lines), str(tmp_path / "out"))
    rows = landed_lines.curate_validate_first_jsonl(spark, small_dir)
    assert rows.columns[0] == "line_id" and rows.count() > 0
    assert sorted(r.line_id for r in rows.collect()) == sorted(r.line_id for r in spark.read.json(written.accepted).collect())


def test_file_audit_adds_up(spark, small_dir):
    audit = landed_lines.jsonl_file_audit(spark, small_dir).collect()
    total = spark.read.parquet(f"{small_dir}/review_lines.parquet").count()
    assert sum(r.lines for r in audit) == total
    assert all(r.objects + r.quarantined == r.lines for r in audit)


def test_field_states_add_up(spark, small_dir):
    objects = landed_lines.jsonl_ingest_with_quarantine(spark, small_dir).count()
    for r in landed_lines.jsonl_field_types(spark, small_dir).collect():
        assert r.typed + r.nulls + r.missing + r.mistyped == objects


def test_landed_lines_job_writes_outputs(spark, small_dir, tmp_path):
    # Made-up landed lines for the test: one accepted, one rejected with an unknown key.
    lines = spark.createDataFrame(
        [
            (1, "landing/a.jsonl", 1, '{"id":"r1","source":"web","text":"The food was great here","rating":5}'),
            (2, "landing/a.jsonl", 2, '{"id":"r2", "text":"tiny", "rating":9, "device":{"os":"x"}}'),
        ],
        "line_id bigint, file_name string, line_no int, line string",
    )
    table_dir = tmp_path / "tables"
    lines.write.parquet(str(table_dir / "review_lines.parquet"))
    out = landed_lines.curate_landed_lines_job(spark, str(table_dir), str(tmp_path / "out"))
    accepted = spark.read.json(out.accepted).collect()
    assert [r.line_id for r in accepted] == [1]
    rejected = [r.value for r in spark.read.text(out.rejected).collect()]
    assert rejected == ['{"id":"r2", "text":"tiny", "rating":9, "device":{"os":"x"},"reject_reasons":["invalid_rating","invalid_length","non_english"]}']
    metrics = spark.read.json(out.metrics).first()
    assert (metrics.raw_count, metrics.accepted_count) == (2, 1)


def test_quarantine_by_landing_day_adds_up(spark, small_dir):
    per_day = landed_lines.quarantine_by_landing_day(spark, small_dir).collect()
    quarantined = landed_lines.jsonl_quarantine(spark, small_dir).collect()
    assert sum(r.lines for r in per_day) == len(quarantined)
    want = {}
    for q in quarantined:
        day = q.file_name.split("dt=")[1][:10]
        want[(day, q.reason)] = want.get((day, q.reason), 0) + 1
    assert {(str(r.landing_day), r.reason): r.lines for r in per_day} == want


def test_dedup_first_lines_job_matches_query(spark, small_dir, tmp_path):
    out = landed_lines.curate_dedup_first_lines_job(spark, small_dir, str(tmp_path / "out"))
    written = sorted(spark.read.parquet(out.accepted).collect())
    assert written == sorted(landed_lines.curate_dedup_first_jsonl(spark, small_dir).collect())
