"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb

FILM_TABLES = (
    "title_basics",
    "title_ratings",
    "title_principals",
    "name_basics",
    "title_akas",
    "rating_snapshots",
)


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FILM_TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str, scratch: str, digits: int = 6) -> None:
    """Assert that a Spark result equals a DuckDB statement as a multiset.

    The Spark result is written to Parquet and both sides are compared inside
    DuckDB with ``EXCEPT ALL``; doubles are rounded to ``digits`` places."""
    path = f"{scratch}/got-{abs(hash(sql))}"
    df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_desc = con.execute("DESCRIBE want").fetchall()
    want_cols = [r[0] for r in want_desc]
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"

    def shaped(view: str) -> str:
        parts = []
        for name, typ, *_ in con.execute(f"DESCRIBE {view}").fetchall():
            q = f'"{name}"'
            if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL"):
                parts.append(f"round(CAST({q} AS DOUBLE), {digits}) AS {q}")
            elif typ.startswith("TIMESTAMP"):
                parts.append(f"CAST({q} AS TIMESTAMP) AS {q}")
            elif typ in ("INTEGER", "BIGINT", "HUGEINT", "SMALLINT", "TINYINT"):
                parts.append(f"CAST({q} AS BIGINT) AS {q}")
            else:
                parts.append(q)
        return f"SELECT {', '.join(parts)} FROM {view}"

    missing = con.execute(f"SELECT count(*) FROM ({shaped('want')} EXCEPT ALL {shaped('got')})").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM ({shaped('got')} EXCEPT ALL {shaped('want')})").fetchall()[0][0]
    if missing or extra:
        sample = con.execute(f"{shaped('want')} EXCEPT ALL {shaped('got')} LIMIT 3").fetchall()
        sample_extra = con.execute(f"{shaped('got')} EXCEPT ALL {shaped('want')} LIMIT 3").fetchall()
        raise AssertionError(f"{missing} missing rows, e.g. {sample}; {extra} extra rows, e.g. {sample_extra}")
