"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

LANDED = ["fill_records", "fill_pages", "wallet_snapshots", "price_ticks", "ledger_grid",
          "ledger_columns", "events"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif out[c].dtype == object and len(out[c].dropna()) and hasattr(out[c].dropna().iloc[0], "isoformat") \
                and not isinstance(out[c].dropna().iloc[0], str):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def mismatches(spark_df: pd.DataFrame, sql_df: pd.DataFrame, key: list[str],
               rtol: float = 1e-9, atol: float = 1e-6) -> list[str]:
    """Describe every difference between the two frames, matched on ``key``."""
    a, b = _normalise(spark_df), _normalise(sql_df)
    problems = []
    if sorted(a.columns) != sorted(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for frame, name in ((a, "spark"), (b, "sql")):
        dup = frame.duplicated(key, keep=False).sum()
        if dup:
            problems.append(f"{name} repeats {dup} keys")
    merged = a.merge(b, on=key, how="outer", suffixes=("_s", "_q"), indicator=True)
    lonely = merged[merged["_merge"] != "both"]
    if len(lonely):
        problems.append(f"{len(lonely)} keys on one side only, e.g. {lonely.head(3)[key + ['_merge']].to_dict('records')}")
    both = merged[merged["_merge"] == "both"]
    for c in a.columns:
        if c in key:
            continue
        s, q = both[f"{c}_s"], both[f"{c}_q"]
        if pd.api.types.is_float_dtype(s) or pd.api.types.is_float_dtype(q):
            s, q = s.astype(float), q.astype(float)
            same = (s.isna() & q.isna()) | np.isclose(s, q, rtol=rtol, atol=atol)
        else:
            same = (s.isna() & q.isna()) | (s == q)
        bad = both[~same.fillna(False).astype(bool)]
        if len(bad):
            problems.append(f"{c}: {len(bad)} differ, e.g. "
                            f"{bad.head(3)[key + [f'{c}_s', f'{c}_q']].to_dict('records')}")
    return problems


def multiset_mismatches(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rtol: float = 1e-9,
                        atol: float = 1e-6) -> list[str]:
    """Compare two keyless frames as multisets of rows."""
    a, b = _normalise(spark_df), _normalise(sql_df)
    if sorted(a.columns) != sorted(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    cols = list(a.columns)
    b = b[cols]

    def ordered(frame: pd.DataFrame) -> pd.DataFrame:
        sort = frame.copy()
        for c in cols:
            if pd.api.types.is_float_dtype(sort[c]):
                sort[c] = sort[c].round(4)
        sort = sort.astype(str)
        return frame.loc[sort.sort_values(cols).index].reset_index(drop=True)

    a, b = ordered(a), ordered(b)
    problems = []
    for c in cols:
        s, q = a[c], b[c]
        if pd.api.types.is_float_dtype(s) or pd.api.types.is_float_dtype(q):
            same = (s.isna() & q.isna()) | np.isclose(s.astype(float), q.astype(float),
                                                      rtol=rtol, atol=atol)
        else:
            same = (s.isna() & q.isna()) | (s == q)
        bad = (~same.fillna(False).astype(bool)).sum()
        if bad:
            problems.append(f"{c}: {bad} rows differ")
    return problems
