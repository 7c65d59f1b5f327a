"""DuckDB statements that state what a job returns, for checking the Spark jobs.

Each ``<job>.sql`` file in this folder is one SELECT over the delivered tables
(``credit_records``, ``score_requests``, ``model_predictions``, ``tuning_grid``)
registered as views under those names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The statement for job ``name``, or None when the job has none."""
    f = resources.files("riskloom.plans").joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def all_reference_sql() -> dict:
    out = {}
    for f in resources.files("riskloom.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
