"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file is a single query over the register's tables,
registered as views under their table names.  They are an independent
statement of the rules, used by the tests to check the Spark jobs.  Shared
parts are written once - intake and the derived register in
``sql/_register.sql``, lake file parsing in ``sql/_lake.sql`` - and prefixed
to the queries whose first line is ``-- uses: register`` or ``-- uses: lake``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    shared = {name: (SQL_DIR / f"_{name}.sql").read_text() for name in ("register", "lake")}
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        body = p.read_text()
        first, _, rest = body.partition("\n")
        if first.startswith("-- uses: "):
            body = shared[first[len("-- uses: "):].strip()].rstrip() + ",\n" + rest
        out[p.stem] = body
    return out
