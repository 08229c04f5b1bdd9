import collections
import datetime
import glob
import os

import duckdb


def normalise(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(rows):
    return collections.Counter(tuple(normalise(x) for x in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns)
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def rows(spark, schema: str, data):
    return spark.createDataFrame(data, schema)
