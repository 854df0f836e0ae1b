"""DuckDB SQL stating the exact result of the jobs that SQL can express.

Each ``sql/<job>.sql`` file reads the input tables as views named after them
and returns the job's rows; the test suite compares every job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("topiclens.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
