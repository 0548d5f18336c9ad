"""A plain-Python, row-at-a-time statement of the ingest rules, used only to check the Spark jobs.

It reads messages with Python's json module (which accepts NaN and Infinity and keeps the last of
repeated keys) and applies the routing, validation, defaults and document rules one message at a
time.  It is deliberately simple and slow; tests run it on small tables only.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MISSING = object()
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?"
                 r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\Z")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def parse(value):
    if value is None or len(value) == 0:
        return None
    try:
        s = bytes(value).decode("utf-8")
        o = json.loads(s)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def iso_seconds(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    secs = int((base - EPOCH).total_seconds())
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        secs -= sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    if frac and frac[0] >= "5":
        secs += 1
    return secs


def text(v, absent):
    if v is MISSING:
        return absent
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def holds(t):
    return t is not None and t != "" and t.lower() != "null"


def nonfinite(v):
    return isinstance(v, float) and not math.isfinite(v)


def get(d, *path):
    cur = d
    for k in path:
        if not isinstance(cur, dict) or k not in cur:
            return MISSING
        cur = cur[k]
    return cur


FAMILY_FIELDS = {
    "EM310": ("deviceName", "device_name", [("distance", ""), ("status", "")], ("distance", "status"), True),
    "EM500": ("deviceName", "device_name",
              [(f, None if f in ("co2", "temperature", "humidity", "pressure") else "")
               for m in ("co2", "temperature", "humidity", "pressure") for f in (m, f"{m}_status", f"{m}_message")],
              ("co2", "temperature", "humidity", "pressure"), False),
    "WS302": ("tenantName", "tenant_name", [("LAeq", None), ("LAI", None), ("LAImax", None), ("status", "")],
              ("LAeq", "LAI", "LAImax"), False),
}
ROUTE_KEYS = {"EM310": ("distance",), "EM500": ("co2", "temperature", "humidity", "pressure"),
              "WS302": ("LAeq", "LAI", "LAImax")}


def claims(o, fam):
    obj = o.get("object", MISSING)
    if isinstance(obj, dict) and any(k in obj for k in ROUTE_KEYS[fam]):
        return True
    if fam == "EM500":
        name = get(o, "deviceInfo", "deviceName")
        return isinstance(name, str) and name.upper().startswith("EMS-")
    return False


def reading(o, fam, now_secs):
    """(row dict, None) when stored, else (None, reason)."""
    key, ident_col, fields, required, require_all = FAMILY_FIELDS[fam]
    dev = o.get("deviceInfo", MISSING)
    if dev is not MISSING and not isinstance(dev, dict):
        return None, "deviceInfo"
    tags = get(o, "deviceInfo", "tags")
    if tags is not MISSING and not isinstance(tags, dict):
        return None, "tags"
    ident = get(o, "deviceInfo", key)
    if fam == "EM500" and ident is not MISSING and not isinstance(ident, str):
        return None, "deviceName"
    t = o.get("time", MISSING)
    if t is MISSING:
        secs = now_secs
    elif t is None:
        secs = None
    elif not isinstance(t, str) or iso_seconds(t) is None:
        return None, "time"
    else:
        secs = iso_seconds(t)
    raw = {ident_col: ident, "Address": get(o, "deviceInfo", "tags", "Address"),
           "Location": get(o, "deviceInfo", "tags", "Location")}
    for f, _ in fields:
        raw[f] = get(o, "object", f)
    checked = ("distance", "status") if fam == "EM310" else tuple(raw)
    if any(nonfinite(raw[c]) for c in checked):
        return None, "nonfinite"
    row = {"time": secs, ident_col: text(ident, ""), "Address": text(raw["Address"], ""),
           "Location": text(raw["Location"], "")}
    if fam == "EM500" and row[ident_col] is not None:
        row[ident_col] = row[ident_col].upper()
    for f, absent in fields:
        row[f] = text(raw[f], absent)
    tests = [holds(row[c]) for c in required]
    if not (all(tests) if require_all else any(tests)):
        return None, "value"
    return row, None


def _truthy(v):
    return v is not MISSING and bool(v)


def document(o, fam, now_iso, batch_id):
    key, ident_col, fields, required, _ = FAMILY_FIELDS[fam]
    t = o.get("time", MISSING)
    doc = {"family": fam, "time": now_iso if t is MISSING else t, "batch_id": batch_id}
    vals = {ident_col: get(o, "deviceInfo", key), "Address": get(o, "deviceInfo", "tags", "Address"),
            "Location": get(o, "deviceInfo", "tags", "Location")}
    for f, _ in fields:
        vals[f] = get(o, "object", f)
    if fam == "EM310":
        for c in (ident_col, "Address", "Location", "distance", "status"):
            if _truthy(vals[c]):
                doc[c] = vals[c]
    elif fam == "EM500":
        for c in (ident_col, "Address", "Location"):
            v = vals[c]
            if isinstance(v, str) and v != "":
                doc[c] = v.upper() if c == ident_col else v
        for c in required:
            if holds(text(vals[c], None)):
                doc[c] = vals[c]
    else:
        for c in (ident_col, "Address", "Location", "status"):
            v = vals[c]
            if v is not MISSING and v is not None and v != "":
                doc[c] = v
        for c in required:
            if holds(text(vals[c], None)):
                doc[c] = vals[c]
    return doc


def ingest(rows, now: dt.datetime, batch_id: int = 0):
    """rows: iterable of dicts with topic_partition, msg_offset, value.  Returns a dict of outputs."""
    now_secs = int(now.timestamp())
    now_iso = now.isoformat()
    out = {"readings": {f: {} for f in FAMILY_FIELDS}, "documents": {f: {} for f in FAMILY_FIELDS},
           "rejects": set(), "unrouted": {}, "claims": {f: set() for f in FAMILY_FIELDS}}
    for r in rows:
        pos = (r["topic_partition"], r["msg_offset"])
        o = parse(r["value"])
        if o is None:
            out["rejects"].add(pos + (None,))
            continue
        obj = o.get("object", MISSING)
        bad_obj = obj is not MISSING and not isinstance(obj, dict)
        if bad_obj:
            out["rejects"].add(pos + (None,))
        claimed = False
        for fam in FAMILY_FIELDS:
            if not claims(o, fam):
                continue
            claimed = True
            out["claims"][fam].add(pos)
            row, reason = reading(o, fam, now_secs)
            if row is None:
                out["rejects"].add(pos + (fam,))
            else:
                out["readings"][fam][pos] = row
                out["documents"][fam][pos] = document(o, fam, now_iso, batch_id)
        if not claimed and not bad_obj:
            t = o.get("time", MISSING)
            dev = o.get("deviceInfo", MISSING)

            def s(v):
                return v if isinstance(v, str) else None
            out["unrouted"][pos] = {
                "time": iso_seconds(t) if isinstance(t, str) else None,
                "device_name": s(get(o, "deviceInfo", "deviceName")) if isinstance(dev, dict) else None,
                "tenant_name": s(get(o, "deviceInfo", "tenantName")) if isinstance(dev, dict) else None,
                "Address": s(get(o, "deviceInfo", "tags", "Address")),
                "Location": s(get(o, "deviceInfo", "tags", "Location")),
                "data_json": None if obj is MISSING else obj,
            }
    return out
