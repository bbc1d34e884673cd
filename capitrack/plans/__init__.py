"""Domain jobs as DataFrame plans: history, harvest, statuses, tracker, quality, reports, funding.

Some queries come with a ``<name>.sql`` file beside this module: the same
result stated in plain SQL over the tables (registered as views under their
names), used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """SQL statements of the queries that have one, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
