"""A plain-Python statement of the fundamentals rules, used to check the Spark jobs.

It loads the (small) test tables into memory and walks every document with
``json.loads``; nothing here is meant to scale.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
WS = " \t\r\n"
METRICS = {"shares_out": "EntityCommonStockSharesOutstanding",
           "eps_diluted": "EarningsPerShareDiluted", "revenue": "Revenues",
           "net_income": "NetIncomeLoss"}


def H(key: str) -> int:
    v = int(hashlib.md5(key.encode("utf-8")).hexdigest()[:16], 16)
    return v - 2**64 if v >= 2**63 else v


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v) if isinstance(v, int) else repr(v)
    return json.dumps(v, separators=(",", ":"))


def iso(v):
    try:
        return dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None
    except ValueError:
        return None


def to_int(v):
    try:
        return int(str(v))
    except (TypeError, ValueError):
        return None


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def documents(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "facts_documents"):
        j = json.loads(r["document"])
        out.append({"doc_id": r["doc_id"], "fetched_at": r["fetched_at"],
                    "cik": to_int(j.get("cik")), "entity_name": j.get("entityName"),
                    "facts": j.get("facts") or {}})
    return out


def flatten(docs: list[dict]) -> list[dict]:
    out = []
    for d in docs:
        for ns, concepts in d["facts"].items():
            for concept, body in concepts.items():
                for unit, arr in (body.get("units") or {}).items():
                    for pos, f in enumerate(arr):
                        if f.get("accn") is None or f.get("end") is None or f.get("val") is None:
                            continue
                        out.append({
                            "doc_id": d["doc_id"], "cik": d["cik"], "ns": ns, "concept": concept,
                            "unit": unit, "pos": pos, "accn": f["accn"],
                            "period_start": iso(f.get("start")), "period_end": iso(f.get("end")),
                            "val": text(f["val"]), "filed_date": iso(f.get("filed")),
                            "fy": to_int(f.get("fy")), "fp": f.get("fp"), "form": f.get("form"),
                            "frame": f.get("frame"), "start_text": f.get("start"),
                            "end_text": f.get("end")})
    return out


def latest(docs: list[dict]) -> list[dict]:
    best = {}
    for d in docs:
        k = d["cik"]
        if k not in best or (d["fetched_at"], d["doc_id"]) > (best[k]["fetched_at"], best[k]["doc_id"]):
            best[k] = d
    return list(best.values())


def with_ids(f: dict) -> dict:
    cid, uid = H(f"{f['ns']}:{f['concept']}"), H(f["unit"])
    key = f"{f['accn']}:{cid}:{uid}:{f['start_text'] or ''}:{f['end_text']}"
    return {**f, "concept_id": cid, "unit_id": uid, "fact_key": key, "fact_id": H(key)}


def first_by(facts: list[dict], key: str) -> dict:
    out = {}
    for f in facts:
        o = (f["ns"], f["concept"], f["unit"], f["pos"], f["cik"])
        if f[key] not in out or o < out[f[key]][0]:
            out[f[key]] = (o, f)
    return {k: v[1] for k, v in out.items()}


def numeric(facts: list[dict]) -> dict:
    return first_by([with_ids(f) for f in facts if DECIMAL.match(f["val"])], "fact_id")


def text_facts(facts: list[dict]) -> dict:
    return first_by([with_ids(f) for f in facts if not DECIMAL.match(f["val"])], "fact_id")


def filings(facts: list[dict]) -> dict:
    return first_by(facts, "accn")


def concepts(docs: list[dict]) -> dict:
    out = {}
    for d in sorted(docs, key=lambda d: (d["fetched_at"], d["doc_id"])):
        for ns, cs in d["facts"].items():
            for c, body in cs.items():
                out.setdefault((ns, c), (H(f"{ns}:{c}"), body.get("label"), body.get("description")))
    return out


def norm_cik(raw):
    digits = re.sub(r"[^0-9]", "", raw or "")
    if not digits:
        return None
    return digits if len(digits) >= 10 else digits.rjust(10, "0")


def valid_profiles(data_dir: str) -> list[dict]:
    out = []
    for r in rows(data_dir, "profile_responses"):
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            b = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(b, dict) or not isinstance(b.get("name"), str) or not b["name"]:
            continue
        out.append({**r, "ticker": r["ticker"].strip(WS).upper(), "industry": b.get("industry")})
    return out


def entities(data_dir: str, docs: list[dict]) -> dict:
    names = {d["cik"]: d["entity_name"] for d in latest(docs)}
    tickers = {}
    for r in rows(data_dir, "cik_map"):
        n = norm_cik(r["cik"])
        if n is None:
            continue
        t = r["ticker"].strip(WS).upper()
        c = int(n)
        if c not in tickers or t < tickers[c]:
            tickers[c] = t
    prof = {}
    for p in valid_profiles(data_dir):
        k = (p["fetched_at"], p["response_id"])
        if p["ticker"] not in prof or k > prof[p["ticker"]][0]:
            prof[p["ticker"]] = (k, p["industry"])
    out = {}
    for cik, name in names.items():
        t = tickers.get(cik)
        out[cik] = {"cik": cik, "ticker": t, "entity_name": name,
                    "industry": prof[t][1] if t in prof else None}
    return out


def long_rows(data_dir: str) -> list[dict]:
    docs = documents(data_dir)
    flat = flatten(latest(docs))
    fil, ent, con = filings(flat), entities(data_dir, docs), concepts(docs)
    by_id = {v[0]: k for k, v in con.items()}
    out = []
    for f in numeric(flat).values():
        g = fil.get(f["accn"])
        if g is None or g["form"] not in ("10-Q", "10-K"):
            continue
        e = ent.get(g["cik"])
        out.append({"cik": g["cik"], "ticker": e["ticker"] if e else None, "fy": g["fy"],
                    "fp": g["fp"], "period_end": g["period_end"],
                    "concept": by_id[f["concept_id"]][1], "value": float(f["val"])})
    return out


def mart(data_dir: str) -> list[dict]:
    groups = {}
    for r in long_rows(data_dir):
        k = (r["cik"], r["ticker"], r["fy"], r["fp"], r["period_end"])
        g = groups.setdefault(k, {m: None for m in METRICS})
        for m, name in METRICS.items():
            if r["concept"] == name and (g[m] is None or r["value"] > g[m]):
                g[m] = r["value"]
    return [dict(zip(["cik", "ticker", "fy", "fp", "period_end"], k), **v) for k, v in groups.items()]
