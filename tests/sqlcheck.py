"""Compare a job's rows with its reference SQL run by DuckDB over the same tables."""

import math

import duckdb

TABLES = ["access_log", "topic_records", "ratings", "titles", "people", "purchases", "readings",
          "book_lines", "hero_links", "hero_names", "regression_points", "svm_samples"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def canonical(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def assert_matches(df, folder, sql):
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = canonical(tuple(r) for r in df.collect())
    want = canonical(expected)
    assert len(got) == len(want)
    assert got == want
