"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import duckdb
import pandas as pd

TABLES = ["line_records", "vote_records", "transaction_records", "balance_state",
          "profile_records", "purchase_records", "consumer_offsets", "colour_updates"]


def run_sql(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is None:
                s = s.dt.tz_localize("UTC")
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            if any(isinstance(v, dt.date) and not isinstance(v, dt.datetime) for v in out[c]):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
            else:
                out[c] = out[c].map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
    return out.sort_values(key, na_position="first").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str]) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalise(got, key), normalise(expected, key)
    for c in g.columns:
        gv, ev = g[c].tolist(), e[c].tolist()
        for i, (a, b) in enumerate(zip(gv, ev)):
            a_na = a is None or (not isinstance(a, (list, tuple, bytes)) and pd.isna(a))
            b_na = b is None or (not isinstance(b, (list, tuple, bytes)) and pd.isna(b))
            if a_na and b_na:
                continue
            assert not (a_na or b_na), (c, i, g.iloc[i].to_dict(), e.iloc[i].to_dict())
            if isinstance(a, float) or isinstance(b, float):
                assert abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b))), (c, i, a, b)
            else:
                assert a == b, (c, i, g.iloc[i].to_dict(), e.iloc[i].to_dict())
