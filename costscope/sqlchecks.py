"""SQL statements of what queries return, kept beside the queries' code.

Next to the modules lie ``<query>.sql`` files: plain SQL over the input
tables (registered as views under their own names) that states the result
of the query of that name, evaluated at the default clock of
``costscope.jobs``.  They are independent formulations used to test the
Spark jobs, for example with DuckDB; the jobs never run them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Map of query name to its SQL statement."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text()
    return out
