"""Check that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

import inkmill
from inkmill import cli

REPO_ROOT = Path(__file__).resolve().parents[1]
README = (REPO_ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_mentions_every_job():
    assert [
        job for job in cli.JOBS if job.__name__.replace("_", "-") not in README
    ] == []


def test_first_readme_examples_run(spark, monkeypatch, capsys):
    monkeypatch.setattr(inkmill, "build_session", lambda master: spark)
    words_code, topics_code, phrases_code, *_ = re.findall(
        r"```python\n(.*?)```", README, re.DOTALL
    )
    exec(words_code + topics_code + phrases_code, {})
    stdout = capsys.readouterr().out
    assert "gamma" in stdout and "not good" in stdout
