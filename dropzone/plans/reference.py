"""Reference SQL of the reports, as plain SQL over the raw tables.

Each ``<report>.sql`` file beside the plan modules states in standard SQL
(DuckDB dialect) what a report returns, reading tables under their own
names.  They document the semantics independently of the DataFrame plans
and let tests compare the two on the same data.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
