"""Comparison of a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ledger_train", "ledger_test", "score_template", "draft_scores", "fold_scores", "stop_curves",
          "ledger_feed"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    exp = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for col in got.columns:
        g, e = got[col], exp[col]
        if pd.api.types.is_numeric_dtype(e) and not pd.api.types.is_bool_dtype(e):
            gv = pd.to_numeric(g, errors="coerce").astype(float).to_numpy()
            ev = pd.to_numeric(e, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(gv) & np.isnan(ev)
            close = np.isclose(gv, ev, rtol=rtol, atol=atol) | both_nan
            assert close.all(), f"{col}: {int((~close).sum())} differ, e.g. got {gv[~close][:3]} want {ev[~close][:3]}"
        else:
            gs = g.astype(object).where(g.notna(), None).tolist()
            es = e.astype(object).where(e.notna(), None).tolist()
            assert gs == es, f"{col} differs"
