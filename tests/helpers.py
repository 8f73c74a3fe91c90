import math

import pandas as pd


def _scalar(v, places=6):
    """Nullable integer columns arrive as floats from one side and as ints
    from the other: compare integral floats as ints."""
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, places)
    return v


def normalise(df: pd.DataFrame, places: int = 6) -> list[tuple]:
    """Rows as sorted tuples: floats rounded, NaN/NaT as None, time zones dropped."""
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None):
            df[c] = df[c].dt.tz_localize(None)
        df[c] = df[c].map(lambda v: tuple(v) if hasattr(v, "__len__")
                          and not isinstance(v, str) else v)
    df = df.astype(object).where(pd.notnull(df), None)
    rows = [tuple(_scalar(v, places) for v in r) for r in df.values.tolist()]
    return sorted(rows, key=repr)


def assert_same(spark_df, duck_df):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    assert normalise(got) == normalise(duck_df)
