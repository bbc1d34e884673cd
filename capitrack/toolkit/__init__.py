"""General operators put to work on the stored tables, one job each (see ``jobs``).

Some jobs come with a ``<name>.sql`` file beside this module stating the
same result in plain SQL over the tables, used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """SQL statements of the jobs that have one, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
