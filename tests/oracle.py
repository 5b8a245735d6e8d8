"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "purchases", "menu", "members", "order_lines", "deliveries", "couriers",
    "dish_names", "dish_recipes", "dish_prices", "toppings", "subscriptions", "plans",
]

# Spark simple type names and the DuckDB names they must come back as.
SPARK_TO_DUCKDB = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
    "array<int>": "INTEGER[]",
}


def duckdb_result(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same(df, root: str, sql: str, check_order: bool = False) -> None:
    """Same columns, types and multiset of rows (order too when ``check_order``)."""
    cols, types, expected = duckdb_result(root, sql)
    assert df.columns == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    for name, st, dt in zip(cols, spark_types, types):
        want = SPARK_TO_DUCKDB.get(st, st.upper().replace("DECIMAL", "DECIMAL"))
        assert want == dt, f"column {name}: spark {st} vs duckdb {dt}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if not check_order:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert g == e, (g, e)
