"""Running the DuckDB reference SQL over a folder of raw extracts."""

from __future__ import annotations

import duckdb

from starmart import reference_sql
from starmart.specs import ENTITIES, OTHER_ENTITIES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in [*ENTITIES, *OTHER_ENTITIES]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def reference_rows(con: duckdb.DuckDBPyConnection, name: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(reference_sql.query_sql(name)).fetchall()]


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    na = sorted((tuple(_norm(v) for v in r) for r in a), key=_sort_key)
    nb = sorted((tuple(_norm(v) for v in r) for r in b), key=_sort_key)
    return na == nb
