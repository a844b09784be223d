"""DuckDB-dialect SQL that states what some jobs return.

Each file is named after the job it describes and reads the delivered tables
as views named ``stays``, ``hospitals``, ``severity_lines`` and
``code_catalog``.  The test-suite runs them with DuckDB and compares results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
