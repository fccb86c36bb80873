"""A plain-Python statement of the feed rules, used by the tests as a brute-force check.

It reads the landed rows with pandas and applies each rule document by
document with ``json.loads``; it is slow and only meant for small tables.
"""

from __future__ import annotations

import json
import os

import pandas as pd


def load_feed(tables_dir: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(tables_dir, "scoreboard_feed.parquet"))
    rows = df.to_dict("records")
    for r in rows:
        for k in ("fetched_at", "landed_at"):
            r[k] = pd.Timestamp(r[k]).tz_convert("UTC").tz_localize(None)
        for k in ("group_id", "http_status"):
            if pd.isna(r[k]):
                r[k] = None
        if isinstance(r["body"], float):
            r["body"] = None
    return rows


def _with_text(kind: type) -> type:
    """A number type that keeps its JSON text."""
    class Number(kind):
        def __new__(cls, text):
            number = super().__new__(cls, text)
            number.text = text
            return number
    return Number


def parse(body: str):
    return json.loads(body, parse_int=_with_text(int), parse_float=_with_text(float))


def _scalar_ok(v) -> bool:
    return v is None or (isinstance(v, (str, int, float)) and not isinstance(v, bool))


def _obj(v) -> bool:
    return v is None or isinstance(v, dict)


def _arr(v) -> bool:
    return v is None or (isinstance(v, list) and all(_obj(x) for x in v))


def _well_typed(doc: dict) -> bool:
    events = doc.get("events")
    if not _arr(events):
        return False
    for e in events or []:
        e = e or {}
        if not _scalar_ok(e.get("id")) or not _arr(e.get("competitions")):
            return False
        for c in e.get("competitions") or []:
            c = c or {}
            if not _arr(c.get("competitors")) or not _obj(c.get("status")):
                return False
            for p in c.get("competitors") or []:
                p = p or {}
                if not (_scalar_ok(p.get("homeAway")) and _scalar_ok(p.get("score")) and _obj(p.get("team"))):
                    return False
                if not _scalar_ok((p.get("team") or {}).get("id")):
                    return False
            st = c.get("status") or {}
            period = st.get("period")
            if period is not None and (not isinstance(period, int) or isinstance(period, bool)):
                return False
            if not _obj(st.get("type")):
                return False
            t = st.get("type") or {}
            if not (_scalar_ok(t.get("shortDetail")) and _scalar_ok(t.get("description"))):
                return False
    return True


def reason(body) -> str | None:
    if body is None:
        return "null_body"
    try:
        doc = parse(body)
    except ValueError:
        return "not_json"
    if not isinstance(doc, dict):
        return "not_object"
    return None if _well_typed(doc) else "wrong_type"


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return v.text


def board(doc: dict) -> list[dict]:
    """Scoreboard rows of a decodable document, in feed order."""
    out = []
    for ei, e in enumerate(doc.get("events") or []):
        e = e or {}
        for ci, c in enumerate(e.get("competitions") or []):
            c = c or {}
            home = (None, None)
            away = (None, None)
            for p in c.get("competitors") or []:
                p = p or {}
                pair = (_text((p.get("team") or {}).get("id")), _text(p.get("score")))
                if p.get("homeAway") == "home":
                    home = pair
                elif p.get("homeAway") == "away":
                    away = pair
            st = c.get("status") or {}
            t = st.get("type") or {}
            if "shortDetail" in t:
                status = t["shortDetail"]
            elif "description" in t:
                status = t["description"]
            else:
                status = ""
            out.append({"event_pos": ei, "competition_pos": ci, "game_id": _text(e.get("id")),
                        "home_team_id": home[0], "away_team_id": away[0], "home_score": home[1],
                        "away_score": away[1], "period": st.get("period"), "status": _text(status)})
    return out


def documents(rows: list[dict]) -> dict[int, dict]:
    """One entry per doc_id with its reason and decoded body."""
    out = {}
    for r in rows:
        if r["doc_id"] in out:
            continue
        d = dict(r)
        d["reason"] = reason(r["body"])
        d["doc"] = parse(r["body"]) if d["reason"] is None else None
        out[r["doc_id"]] = d
    return out


def latest_per_scope(docs: dict[int, dict], group_filter=None) -> dict[tuple, dict]:
    best = {}
    for d in docs.values():
        if d["reason"] is not None:
            continue
        if group_filter is not None and d["group_id"] != group_filter:
            continue
        scope = (d["sport"], d["group_id"])
        key = (d["fetched_at"], d["doc_id"])
        if scope not in best or key > (best[scope]["fetched_at"], best[scope]["doc_id"]):
            best[scope] = d
    return best


def late(docs: dict[int, dict]) -> dict[int, int]:
    """doc_id of each late document -> the newest document that superseded it."""
    good = [d for d in docs.values() if d["reason"] is None]
    out = {}
    for d in good:
        cands = [e for e in good if (e["sport"], e["group_id"]) == (d["sport"], d["group_id"])
                 and (e["fetched_at"], e["doc_id"]) > (d["fetched_at"], d["doc_id"])
                 and e["landed_at"] < d["landed_at"]]
        if cands:
            out[d["doc_id"]] = max(cands, key=lambda e: (e["fetched_at"], e["doc_id"]))["doc_id"]
    return out
