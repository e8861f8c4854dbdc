"""Reference SQL for the queries, in plain join-then-group form.

Each ``sql/<query>.sql`` file beside a module states what that query
returns, over the tables registered as views under their own names (DuckDB
dialect). They serve as independent checks of the Spark plans, which
pre-aggregate facts and rank in blocks.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.glob("*/sql/*.sql"))}
