import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def rows_of(df):
    return Counter(norm(tuple(r)) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return Counter(norm(r) for r in rel.fetchall()), list(rel.columns)
