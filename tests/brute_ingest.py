"""A plain-Python reading of the raw dataset, written independently of the
Spark jobs, used to check them on small inputs."""

from __future__ import annotations

import datetime as dt
import re

import duckdb

TOKEN = re.compile(r"[^,\s]+")
DATE = re.compile(r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})$")
TIME = re.compile(r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$")


def rows(folder: str, table: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").fetchall()


def latest(files):
    best = {}
    versions = {}
    for path, content, modified in files:
        versions.setdefault(path, set()).add(modified)
        if path not in best or modified > best[path][1]:
            best[path] = (content, modified)
    return {p: (c, m, len(versions[p])) for p, (c, m) in best.items()}


def lines_of(content: str):
    body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
    return re.split(r"\r\n|\r|\n", body)


def parse_dt(d: str, t: str):
    md, mt = DATE.match(d or ""), TIME.match(t or "")
    if not md or not mt:
        return None
    try:
        return dt.datetime(*(int(x) for x in md.groups()), *(int(x) for x in mt.groups()))
    except ValueError:
        return None


def number(s):
    try:
        float(s)
        return True
    except (TypeError, ValueError):
        return False


def discover_users(folder):
    paths = {r[0] for r in rows(folder, "data_dirs")}
    out = set()
    for p in paths:
        m = re.match(r"^Data/([^/]+)$", p)
        if m and f"{p}/Trajectory" in paths:
            out.add(m.group(1))
    return out


def labeled_ids(folder):
    return {r[0].strip() for r in rows(folder, "labeled_ids") if r[0].strip()}


def label_files(folder):
    return latest(rows(folder, "label_files"))


def users(folder):
    listed = labeled_ids(folder)
    with_file = {m.group(1) for p in label_files(folder) if (m := re.match(r"^Data/([^/]+)/labels\.txt$", p))}
    return {u: (u in listed and u in with_file) for u in discover_users(folder)}


def labels(folder):
    out = {}
    for path, (content, _, _) in label_files(folder).items():
        m = re.match(r"^Data/([^/]+)/labels\.txt$", path)
        if not m:
            continue
        for line in lines_of(content)[1:]:
            t = TOKEN.findall(line)
            if len(t) < 5:
                continue
            stem = t[0].replace("/", "") + t[1].replace(":", "")
            out[(m.group(1), stem)] = (parse_dt(t[0], t[1]), parse_dt(t[2], t[3]), t[4].lower())
    return out


def trajectory_files(folder, max_points=2500):
    """path -> dict(user, name, status, reason, line_no, points, n_points, n_versions)"""
    out = {}
    for path, (content, _, n_versions) in latest(rows(folder, "plt_files")).items():
        lines = lines_of(content)
        pts = lines[6:]
        rec = {"n_points": len(pts), "n_versions": n_versions, "reason": None, "line_no": None, "points": None}
        m = re.match(r"^Data/([^/]+)/Trajectory/([^/]+)$", path)
        rec["user"], rec["name"] = (m.group(1), m.group(2)) if m else (None, None)
        if len(pts) > max_points:
            rec["status"] = "capped"
        else:
            toks = [TOKEN.findall(x) for x in pts]
            short = next((i + 1 for i, t in enumerate(toks) if len(t) < 7), None)
            bad = next(
                (i + 1 for i, t in enumerate(toks)
                 if not (all(number(t[j]) for j in (0, 1, 3, 4)) and parse_dt(t[5], t[6]) is not None)),
                None,
            ) if short is None else None
            if not pts:
                rec["reason"] = "no_points"
            elif short:
                rec["reason"], rec["line_no"] = "short_line", short
            elif bad:
                rec["reason"], rec["line_no"] = "bad_value", bad
            rec["status"] = "quarantined" if rec["reason"] else "accepted"
            if rec["status"] == "accepted":
                rec["points"] = [
                    (i + 1, float(t[0]), float(t[1]), int(round(float(t[3]))), float(t[4]), parse_dt(t[5], t[6]))
                    for i, t in enumerate(toks)
                ]
        out[path] = rec
    return out


def stem_of(name: str) -> str:
    i = name.rfind(".")
    return name[:i] if i > 0 else name


def activities(folder):
    us = users(folder)
    labs = labels(folder)
    out = {}
    for path, f in trajectory_files(folder).items():
        if f["status"] != "accepted" or f["user"] not in us:
            continue
        start, end = f["points"][0][5], f["points"][-1][5]
        lab = labs.get((f["user"], stem_of(f["name"])))
        mode = lab[2] if us[f["user"]] and lab and lab[1] == end else None
        out[(f["user"], f["name"])] = (mode, start, end)
    return out
