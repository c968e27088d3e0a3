"""Test that every job has a docstring summary and is listed in the README."""

from pathlib import Path

from parcelvoice import catalog
from parcelvoice.schema import TABLES


def test_every_job_has_one_line_docstring_summary():
    assert [
        name
        for name, job in catalog.get_jobs().items()
        if not catalog.get_docstring_summary(job).endswith(".")
    ] == []


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    unlisted_jobs = {name for name in catalog.get_jobs() if f"`{name}`" not in readme}
    assert (
        unlisted_jobs == {f"core_{table.name}" for table in TABLES}
        and "`core_<table>`" in readme
    )
