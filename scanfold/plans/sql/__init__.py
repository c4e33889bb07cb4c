"""SQL restatements of some jobs, for DuckDB over the landed tables registered as views.

Each file states, in plain SQL, what the job of the same name returns; the tests run both and
compare the results as bags of rows.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
