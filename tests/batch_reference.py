"""A sequential, single-process statement of the INSERT batch rules, used only by the tests to
check the distributed loader on small inputs."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})")


def parse_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(x) for x in m.groups()])
    except ValueError:
        return None


def amount_ok(text):
    t = text.strip(" ")
    return AMOUNT.fullmatch(t) is not None and len(t.lstrip("-").split(".")[0]) <= 16


def replay(inserts: pd.DataFrame, existing_ids, value_columns, time_column, money_columns, target):
    """Apply batches one by one in batch_id order; return (accepted rows, rejections)."""
    rows = inserts.drop_duplicates(["batch_id", "line_no"]).sort_values(["batch_id", "line_no"])
    taken = set(int(x) for x in existing_ids)
    accepted, rejected = [], []
    for batch_id, g in rows.groupby("batch_id", sort=True):
        given = list(g["given"].iloc[0])
        lines = list(g["line_no"])
        ids = [None if ("id" not in given or pd.isna(v)) else int(v) for v in g["id"]]
        reason = None
        null_lines = [ln for ln, i in zip(lines, ids) if i is None]
        counts = pd.Series([i for i in ids if i is not None]).value_counts()
        dup_lines = [ln for ln, i in zip(lines, ids) if i is not None and counts[i] > 1]
        taken_lines = [ln for ln, i in zip(lines, ids) if i is not None and i in taken]
        bad_amount_lines, bad_time_lines = [], []
        for _, r in g.iterrows():
            for c in money_columns:
                if c in given and r[c] is not None and not amount_ok(r[c]):
                    bad_amount_lines.append(r["line_no"])
            if time_column in given and r[time_column] is not None and parse_time(r[time_column]) is None:
                bad_time_lines.append(r["line_no"])
        for name, found in [
            ("null_id", null_lines),
            ("duplicate_in_batch", dup_lines),
            ("existing_id", taken_lines),
            ("bad_amount", bad_amount_lines),
            ("bad_timestamp", bad_time_lines),
        ]:
            if found:
                reason = (name, min(found))
                break
        if reason:
            rejected.append({"target": target, "batch_id": batch_id, "reason": reason[0],
                             "rows": len(g), "first_line": reason[1]})
            continue
        for (_, r), i in zip(g.iterrows(), ids):
            out = {"id": i}
            for c in value_columns:
                if c == time_column:
                    out[c] = parse_time(r[c]) if c in given and r[c] is not None else (
                        None if c in given else r["sent_at"].to_pydatetime())
                elif c in money_columns:
                    out[c] = float(r[c].strip(" ")) if c in given and r[c] is not None else None
                else:
                    out[c] = r[c] if c in given else None
            out["batch_id"] = batch_id
            out["defaulted"] = time_column not in given
            accepted.append(out)
            taken.add(i)
    return pd.DataFrame(accepted), pd.DataFrame(rejected)
