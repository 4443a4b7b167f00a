"""Tests for running the text jobs from the command line."""

from __future__ import annotations

from wardline import cli
from wardline.jobs import discover_jobs
from wardline.llm import queries

JOBS = discover_jobs([queries])


def test_help_lists_a_job_for_each_operator():
    help_text = cli.build_parser(JOBS).format_help()
    assert sum(name in help_text for name in JOBS) == 10


def test_packing_fails_without_tokenizer_dir(spark, sample, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    assert cli.main(["packed_pieces", sample], JOBS) == 1
    assert "Set TOKENIZER_DIR" in caplog.text
