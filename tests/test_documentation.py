from __future__ import annotations

from pathlib import Path

from sluiceway import cli


def test_job_list_is_up_to_date(capsys):
    """Check that JOBS.md matches the CLI output. Regenerate with: python -m sluiceway jobs > JOBS.md"""
    cli.main(["jobs"])
    assert capsys.readouterr().out == (Path(__file__).parents[1] / "JOBS.md").read_text(
        "utf-8"
    )
