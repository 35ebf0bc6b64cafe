"""Comparison helpers shared by the tests."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, np.ma.MaskedArray):
        return tuple(None if m else _norm_value(x) for x, m in zip(v.data, np.ma.getmaskarray(v)))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0, 0):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    keyed = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c]) and got[c].map(lambda v: not isinstance(v, (list, np.ndarray))).all()]
    g = sorted(rows_of(got), key=lambda r: tuple(str(r[got.columns.get_loc(c)]) for c in keyed))
    w = sorted(rows_of(want), key=lambda r: tuple(str(r[want.columns.get_loc(c)]) for c in keyed))
    for a, b in zip(g, w):
        assert close(a, b, rel), (a, b)
