"""General two-source join with the semantics of a data-frame merge.

* keys appear once in the output, first, followed by the left and then the right non-key columns;
* non-key columns present on both sides get the source suffixes (``_pg`` / ``_sqlite`` by default);
* by default null keys match each other (``<=>``), as a data-frame merge does;
  ``match_nulls=False`` gives SQL equality;
* ``how`` is inner, left, right, full (outer) or cross;
* ``on=None`` joins on every column name the two sides share.

Spark picks the physical join: with AQE a side that turns out small at run time is broadcast, and
skewed key partitions are split. Null-safe keys still plan as hash or sort-merge joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SUFFIXES = ("_pg", "_sqlite")

_HOW = {
    "inner": "inner",
    "left": "left",
    "right": "right",
    "outer": "full",
    "full": "full",
    "cross": "cross",
}


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | None = None,
    how: str = "inner",
    suffixes: tuple[str, str] = DEFAULT_SUFFIXES,
    match_nulls: bool = True,
) -> DataFrame:
    if how not in _HOW:
        raise ValueError(f"unsupported join type {how!r}; expected one of {sorted(_HOW)}")
    kind = _HOW[how]
    if kind == "cross":
        if on:
            raise ValueError("a cross join takes no key columns")
        return _with_suffixes(left, right, [], suffixes, cross=True)
    if on is None:
        keys = [c for c in left.columns if c in right.columns]
        if not keys:
            raise ValueError("no shared column to join on")
    else:
        keys = [on] if isinstance(on, str) else list(on)
    missing = [k for k in keys if k not in left.columns or k not in right.columns]
    if missing:
        raise ValueError(f"join keys missing on one side: {missing}")
    return _with_suffixes(left, right, keys, suffixes, kind=kind, match_nulls=match_nulls)


def _with_suffixes(left, right, keys, suffixes, kind="inner", match_nulls=True, cross=False):
    left_rest = [c for c in left.columns if c not in keys]
    right_rest = [c for c in right.columns if c not in keys]
    shared = set(left_rest) & set(right_rest)

    def out_name(c: str, side: int) -> str:
        return c + suffixes[side] if c in shared else c

    lhs = left.select(
        *[F.col(k).alias(f"_ll_lk{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(out_name(c, 0)) for c in left_rest],
    )
    rhs = right.select(
        *[F.col(k).alias(f"_ll_rk{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(out_name(c, 1)) for c in right_rest],
    )
    if cross:
        joined = lhs.crossJoin(rhs)
    else:
        cond = None
        for i in range(len(keys)):
            lk, rk = F.col(f"_ll_lk{i}"), F.col(f"_ll_rk{i}")
            term = lk.eqNullSafe(rk) if match_nulls else lk == rk
            cond = term if cond is None else cond & term
        joined = lhs.join(rhs, cond, kind)

    def key_out(i: int, k: str):
        lk, rk = F.col(f"_ll_lk{i}"), F.col(f"_ll_rk{i}")
        if kind == "right":
            return rk.alias(k)
        if kind == "full":
            return F.coalesce(lk, rk).alias(k)
        return lk.alias(k)

    return joined.select(
        *[key_out(i, k) for i, k in enumerate(keys)],
        *[out_name(c, 0) for c in left_rest],
        *[out_name(c, 1) for c in right_rest],
    )
