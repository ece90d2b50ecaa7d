"""Reference SQL for DuckDB that states what the deterministic jobs return.

The SQL is kept beside the jobs: ``runlens/plans/sql`` for batch jobs and
``runlens/streaming/sql`` for streaming ones. ``run_model_ctes.sql`` holds the model's
common table expressions and ``<job>.sql`` the final query of each job. It runs over
the raw input tables registered as views under their own names, and the test suite
compares every job with it.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("runlens.plans", "runlens.streaming")


def _folders():
    return [resources.files(p).joinpath("sql") for p in PACKAGES]


def _read(name: str) -> str:
    for folder in _folders():
        path = folder.joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = [p.name[:-4] for folder in _folders() for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "run_model_ctes")


def sql_for(name: str, tail: str | None = None) -> str:
    """Complete DuckDB statement for one job: the model CTEs followed by its query."""
    ctes = "\n".join(line for line in _read("run_model_ctes").splitlines() if not line.startswith("--"))
    tail = (tail if tail is not None else _read(name)).strip()
    joiner = "" if tail.startswith(",") else "\n"
    return f"WITH {ctes}{joiner}{tail}"
