"""A plain-Python statement of the feature build, row by row, for comparison with the Spark plan.

It follows the written rules directly (dictionaries and loops over days), with
no shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def build(wo: pd.DataFrame, eq: pd.DataFrame, year=2023, end=dt.date(2024, 6, 30), n_min=2) -> pd.DataFrame:
    start = dt.date(year, 1, 1)
    tree = {}
    for r in eq.sort_values("row_id").itertuples():
        if r.code is None or (isinstance(r.code, float) and math.isnan(r.code)):
            continue
        if r.code not in tree:
            tree[r.code] = r

    def isnull(v):
        return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or pd.isna(v)

    orders = []
    for r in wo.itertuples():
        if isnull(r.declared_at) or isnull(r.component) or isnull(r.level) or int(r.level) not in (3, 4):
            continue
        d = r.declared_at.date()
        if d < start or d > end:
            continue
        machine = mdesc = None
        if int(r.level) == 3:
            if not isnull(r.parent_level) and int(r.parent_level) == 2 and not isnull(r.parent):
                machine = r.parent
                mdesc = tree[r.parent].description if r.parent in tree else ""
        else:
            if not isnull(r.parent) and r.parent in tree:
                gp = tree[r.parent].parent
                if not isnull(gp) and gp in tree and tree[gp].level == 2:
                    machine, mdesc = gp, tree[gp].description
        if machine is None:
            continue
        orders.append(dict(wo_id=r.wo_id, component=r.component, level=int(r.level), machine=machine,
                           machine_description=mdesc, declared=d,
                           ended=None if isnull(r.ended_at) else r.ended_at.date(), job_class=r.job_class))
    counts = {}
    for o in orders:
        counts[o["component"]] = counts.get(o["component"], 0) + 1
    elig = [o for o in orders if counts[o["component"]] >= n_min]
    comps = sorted({o["component"] for o in elig})
    first = {}
    for o in sorted(elig, key=lambda o: o["wo_id"]):
        f = first.setdefault(o["component"], {})
        for c in ("machine", "level"):
            if c not in f and not isnull(o[c]):
                f[c] = o[c]
    fails = {c: set() for c in comps}
    maints = {c: set() for c in comps}
    for o in elig:
        fails[o["component"]].add(o["declared"])
        if o["ended"] is not None:
            maints[o["component"]].add(o["ended"])
    panel_end = max(o["declared"] for o in elig)
    days = [start + dt.timedelta(days=i) for i in range((panel_end - start).days + 1)]
    machines = sorted({first[c]["machine"] for c in comps})
    rows = []
    for c in comps:
        fd = sorted(x for x in fails[c] if x <= panel_end)
        md = sorted(x for x in maints[c] if start <= x <= panel_end)
        fset, mset = set(fd), set(md)
        gaps, last_f_for_mtbf, mtbf = [], None, None
        flags = [(1 if d in fset else 0, 1 if d in mset else 0) for d in days]
        for i, d in enumerate(days):
            past_f = [x for x in fd if x <= d]
            past_m = [x for x in md if x <= d]
            lf = past_f[-1] if past_f else None
            lm = past_m[-1] if past_m else None
            in_repair = lf is not None and (lm is None or lm < lf)
            nxt = [x for x in fd if x > d]
            if in_repair:
                rul = 0
            elif nxt:
                rul = (nxt[0] - d).days
            else:
                rul = (panel_end - d).days
            trail = {}
            for n in (7, 30, 90):
                lo = max(0, i - n)
                trail[f"failures_{n}d"] = sum(f for f, _ in flags[lo:i])
                trail[f"maint_{n}d"] = sum(m for _, m in flags[lo:i])
            anchor = dt.date(year - 1, 12, 31)
            if d in fset:
                if last_f_for_mtbf is not None:
                    gaps.append((d - last_f_for_mtbf).days)
                    last3 = gaps[-3:]
                    mtbf = round(sum(last3) / len(last3), 1)
                last_f_for_mtbf = d
            dsf = (d - (lf or anchor)).days
            dsm = (d - (lm or anchor)).days
            m = d.month
            rows.append(dict(
                date=d, machine=first[c]["machine"], component=c,
                machine_num=machines.index(first[c]["machine"]) + 1, machine_level=2,
                component_num=comps.index(c) + 1, level=first[c]["level"],
                failure=flags[i][0], maintenance=flags[i][1], **trail,
                days_since_failure=dsf, days_since_maint=dsm,
                has_mtbf=0 if mtbf is None else 1, days_in_repair=(d - lf).days if in_repair else 0,
                rul=rul, mtbf=0.0 if mtbf is None else mtbf,
                month_sin=math.sin(2 * math.pi * m / 12), month_cos=math.cos(2 * math.pi * m / 12),
                wear_ratio=dsf / ((0.0 if mtbf is None else mtbf) + 1),
            ))
    return pd.DataFrame(rows)
