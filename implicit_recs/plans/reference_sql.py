"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside the plan modules computes the job's result
over the raw tables registered as views under their table names.  The SQL
is written the naive way (all pairs, all attempts, literal joins), so it
checks the distributed rewrites independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
