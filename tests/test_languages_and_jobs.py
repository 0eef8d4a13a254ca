"""Stored language models, and the audit of a run's outputs."""

from __future__ import annotations

import pytest

from tidyfeed.plans import jobs, languages


def test_the_first_run_stores_the_model_that_later_runs_load(spark, small_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    first = sorted(languages.train_language_classifier(spark, small_dir, model_dir).collect())
    written = (tmp_path / "model" / "metadata").stat().st_mtime_ns
    assert sorted(languages.train_language_classifier(spark, small_dir, model_dir).collect()) == first
    assert (tmp_path / "model" / "metadata").stat().st_mtime_ns == written


def test_an_audit_names_every_missing_output(spark, small_dir, tmp_path):
    with pytest.raises(jobs.MissingOutputError, match="accepted, metrics"):
        jobs.audit_run(spark, str(tmp_path / "nothing"))
    found = {r.output: (r.present, r.row_count) for r in jobs.audit_outputs(spark, small_dir).collect()}
    assert all(present for present, _ in found.values()) and found["metrics"] == (True, 1)
