"""Reference SQL: what each query returns, stated in plain SQL.

One ``sql/<query>.sql`` file per query whose result SQL can state.  The
statements read the tables as views named after them (for example with
DuckDB) and serve as an independent statement of each result; tests compare
the Spark jobs with them.  A file may name another query's statement as
``{{other_query}}``, which is inlined as a subquery.  Streaming queries end
in the same result as a batch query, so they share its statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Streaming query -> the batch query whose result it ends in.
STREAM_RESULTS = {
}

_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text().strip() for p in sorted(SQL_DIR.glob("*.sql"))}


def reference_sql() -> dict[str, str]:
    """Query name -> a complete SQL statement."""
    raw = _raw()

    def expand(name: str, seen: tuple[str, ...] = ()) -> str:
        if name in seen:
            raise ValueError(f"circular reference through {name}")
        return _REF.sub(lambda m: "(" + expand(m.group(1), (*seen, name)) + ")", raw[name])

    out = {name: expand(name) for name in raw}
    for stream, batch in STREAM_RESULTS.items():
        out[stream] = out[batch]
    return out
