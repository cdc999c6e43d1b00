"""Reference SQL (DuckDB dialect) stating what jobs return.

Each ``<job>.sql`` file sits beside the module that implements the job
(``plans/``, ``operators/`` or ``sources/``) and runs over the landed tables
registered as views under their own names.  The tests compare every job
that has one with its SQL.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("parcelyard.plans", "parcelyard.operators", "parcelyard.sources")


def load_oracle_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


ORACLE_SQL: dict[str, str] = load_oracle_sql()
