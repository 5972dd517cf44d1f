"""Reference SQL for the analyses, as DuckDB statements over views named like the tables.

Each statement lives beside its operator as ``newswire/operators/sql/<query>.sql``
and states the same result independently of the DataFrame plan.  Tests run
both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("newswire.operators").joinpath("sql")
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
