"""The command line runner."""

from __future__ import annotations

from spreadlab.__main__ import jobs, main


def test_jobs_listed():
    names = jobs()
    assert "topic_corpus_submissions" in names and "misinfo_discovery" in names
    assert main(["list"]) == 0
