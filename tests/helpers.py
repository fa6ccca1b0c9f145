"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, ordered=False, limit=5):
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:limit]
        extra = [r for r in actual if r not in expected][:limit]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nunexpected: {extra}"
        )
