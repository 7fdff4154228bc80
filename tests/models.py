"""Brute-force Python versions of the jobs, written straight from their definitions, row by row."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import re

INT_TEXT = re.compile(r"[+-]?[0-9]+")
POS = ("topic", "log_partition", "log_offset")
UTC = dt.timezone.utc


def ms(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return int(ts.timestamp() * 1000)


def strict_int(v, bits=64):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
    else:
        return None
    lim = 2 ** (bits - 1)
    return n if -lim <= n < lim else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse_payload(p):
    if p is None or p.strip() == "":
        return None
    try:
        obj = json.loads(p)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def metrics(messages, dedupe=True):
    seen = set()
    out = []
    for m in messages:
        key = tuple(m[k] for k in POS)
        if dedupe:
            if key in seen:
                continue
            seen.add(key)
        obj = parse_payload(m["payload"])
        if obj is None:
            continue
        g = obj.get
        out.append({
            **{k: m[k] for k in POS}, "arrival_ts": m["arrival_ts"], "payload": m["payload"], "_obj": obj,
            "syscode": as_text(g("syscode")), "groupcode": as_text(g("groupcode")),
            "systemcase": as_text(g("systemcase")), "first_dim": as_text(g("firstDim")),
            "sec_dim": as_text(g("secDim")), "tps": strict_int(g("tps")), "kpidate": as_text(g("kpidate")),
            "window_start": strict_int(g("windowStart")), "window_end": strict_int(g("windowEnd")),
            "window_size": strict_int(g("windowSize"), 32), "window_interval": as_text(g("windowInterval")),
            "metric_timestamp": as_text(g("metricTimestamp")), "agg_time": as_text(g("aggTime")),
        })
    return out


def usable_rules(snapshots):
    out = {}
    for s in snapshots:
        if s["http_status"] != 200 or s["body"] is None:
            continue
        try:
            arr = json.loads(s["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        rules = {}
        for el in arr:
            if not isinstance(el, dict):
                continue
            key = tuple("" if el.get(k) is None else as_text(el.get(k)) for k in ("syscode", "groupcode", "systemcase"))
            spec = el.get("alertSpec")
            spec = spec if isinstance(spec, int) and not isinstance(spec, bool) and -2**31 <= spec < 2**31 else None
            rules[key] = spec
        out[s["snapshot_id"]] = (s["shard"], s["fetched_at"], rules)
    return out


def usable_history(snapshots):
    out = {}
    for s in snapshots:
        if s["http_status"] != 200 or s["body"] is None:
            continue
        try:
            obj = json.loads(s["body"])
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        codes = {}
        for k, v in obj.items():
            if isinstance(v, list):
                codes[k] = {as_text(x) for x in v if x is not None}
        out[s["snapshot_id"]] = (s["shard"], s["fetched_at"], codes)
    return out


class InForce:
    """Per shard, the usable snapshot with the latest fetched_at at or before t (ties: larger id)."""

    def __init__(self, usable):
        self.by_shard = {}
        for sid, (shard, fetched, payload) in usable.items():
            self.by_shard.setdefault(shard, []).append((fetched, sid, payload))
        for v in self.by_shard.values():
            v.sort(key=lambda x: (x[0], x[1]))
        self.keys = {s: [(f, i) for f, i, _ in v] for s, v in self.by_shard.items()}

    def at(self, t):
        out = []
        for shard, v in self.by_shard.items():
            i = bisect.bisect_right(self.keys[shard], (t, float("inf"))) - 1
            if i >= 0:
                out.append(v[i][2])
        return out

    def latest(self):
        return [v[-1][2] for v in self.by_shard.values() if v]


def five_minute_start(ts):
    epoch = ms(ts)
    start = epoch - epoch % 300_000
    return dt.datetime.fromtimestamp(start / 1000, UTC).replace(tzinfo=None)


def new_code_alerts(messages, rule_snaps, hist_snaps):
    rules = InForce(usable_rules(rule_snaps))
    hist = InForce(usable_history(hist_snaps))
    groups = {}
    for r in metrics(messages):
        if any(r[k] is None for k in ("syscode", "groupcode", "systemcase", "first_dim")):
            continue
        svc = (r["syscode"], r["groupcode"], r["systemcase"])
        t = r["arrival_ts"]
        if any(rs.get(svc) == -1 for rs in rules.at(t)):
            continue
        key = "|".join(svc)
        if any(r["first_dim"] in h.get(key, ()) for h in hist.at(t)):
            continue
        ws = five_minute_start(t)
        g = groups.setdefault((*svc, r["first_dim"], ws), set())
        if r["sec_dim"]:
            g.add(r["sec_dim"])
    return [{"syscode": k[0], "groupcode": k[1], "systemcase": k[2], "first_dim": k[3], "window_start": k[4],
             "window_end": k[4] + dt.timedelta(minutes=5), "sec_dims": sorted(v, key=lambda s: s.encode("utf-8"))}
            for k, v in groups.items()]


def mute_rule_rows(snaps):
    out = []
    for sid, (shard, fetched, rules) in usable_rules(snaps).items():
        for k, spec in rules.items():
            out.append({"snapshot_id": sid, "shard": shard, "fetched_at": fetched, "syscode": k[0],
                        "groupcode": k[1], "systemcase": k[2], "alert_spec": spec})
    return out


def history_rows(snaps):
    out = []
    for sid, (shard, fetched, codes) in usable_history(snaps).items():
        for k, cs in codes.items():
            for c in cs:
                out.append({"snapshot_id": sid, "shard": shard, "fetched_at": fetched, "service_key": k, "code": c})
    return out


METRIC_COLS = ["topic", "log_partition", "log_offset", "syscode", "groupcode", "systemcase", "first_dim",
               "sec_dim", "tps", "window_start"]


def drop_muted(messages, snaps):
    latest = InForce(usable_rules(snaps)).latest()
    out = []
    for r in metrics(messages):
        svc = tuple("" if r[k] is None else r[k] for k in ("syscode", "groupcode", "systemcase"))
        if not any(rs.get(svc) == -1 for rs in latest):
            out.append({k: r[k] for k in METRIC_COLS})
    return out


def drop_known(messages, snaps):
    latest = InForce(usable_history(snaps)).latest()
    out = []
    for r in metrics(messages):
        if any(r[k] is None for k in ("syscode", "groupcode", "systemcase", "first_dim")):
            continue
        key = "|".join((r["syscode"], r["groupcode"], r["systemcase"]))
        if not any(r["first_dim"] in h.get(key, ()) for h in latest):
            out.append({k: r[k] for k in METRIC_COLS})
    return out


def known_codes(messages, as_of_ms):
    out = set()
    for r in metrics(messages):
        if any(r[k] is None for k in ("syscode", "groupcode", "systemcase", "first_dim")):
            continue
        if r["window_start"] is not None and as_of_ms - 14 * 86_400_000 <= r["window_start"] < as_of_ms:
            out.add((r["syscode"], r["groupcode"], r["systemcase"], r["first_dim"]))
    return [dict(zip(("syscode", "groupcode", "systemcase", "first_dim"), k)) for k in out]


def rule_in_force(rules, key_fn, key, t_ms):
    """Latest rule (by received_at, then rule_id) of ``key`` received at or before ``t_ms``."""
    best = None
    for r in rules:
        if key_fn(r) != key or ms(r["received_at"]) > t_ms:
            continue
        rank = (r["received_at"], r["rule_id"])
        if best is None or rank > (best["received_at"], best["rule_id"]):
            best = r
    return best


def _index_rules(rules, key_fn):
    idx = {}
    seen = set()
    for r in rules:
        if r["rule_id"] in seen:
            continue
        seen.add(r["rule_id"])
        idx.setdefault(key_fn(r), []).append(r)
    return idx


def match_service_thresholds(messages, rules):
    idx = _index_rules([r for r in rules if r["first_dim"] is None], lambda r: (r["syscode"], r["groupcode"]))
    groups = {}
    for r in metrics(messages):
        if any(r[k] is None for k in ("syscode", "groupcode", "tps", "window_start", "window_end")):
            continue
        k = (r["syscode"], r["groupcode"])
        rule = rule_in_force(idx.get(k, []), lambda x: (x["syscode"], x["groupcode"]), k, r["window_end"])
        if rule is None or rule["threshold"] is None or r["tps"] < rule["threshold"]:
            continue
        gk = (r["syscode"], r["groupcode"], r["first_dim"], r["window_start"], r["window_end"])
        prev = groups.get(gk)
        groups[gk] = (rule["threshold"], max(r["tps"], prev[1]) if prev else r["tps"])
    return [dict(zip(("syscode", "groupcode", "first_dim", "window_start", "window_end", "threshold", "max_tps"),
                     (*k, *v))) for k, v in groups.items()]


def alarmed_details(messages, rules):
    keys = {(a["syscode"], a["groupcode"], a["first_dim"], a["window_start"], a["window_end"])
            for a in match_service_thresholds(messages, rules)}
    out = []
    for r in metrics(messages):
        if r["sec_dim"] == "TOTAL":
            continue
        if (r["syscode"], r["groupcode"], r["first_dim"], r["window_start"], r["window_end"]) in keys:
            out.append({k: r[k] for k in ("topic", "log_partition", "log_offset", "syscode", "groupcode",
                                          "first_dim", "sec_dim", "tps", "window_start", "window_end")})
    return out


def total_driven_alarms(messages, rules):
    idx = _index_rules([r for r in rules if r["first_dim"] is not None],
                       lambda r: (r["syscode"], r["groupcode"], r["first_dim"]))
    groups = {}
    for r in metrics(messages):
        if r["window_start"] is None or r["window_end"] is None:
            continue
        groups.setdefault((r["syscode"], r["groupcode"], r["first_dim"], r["window_start"], r["window_end"]),
                          []).append(r)
    out = []
    for k, rows in groups.items():
        if k[2] is None:
            continue
        rule = rule_in_force(idx.get(k[:3], []), lambda x: (x["syscode"], x["groupcode"], x["first_dim"]), k[:3], k[4])
        if rule is None or rule["threshold"] is None:
            continue
        hit = any(r["sec_dim"] == "TOTAL" and r["tps"] is not None and r["tps"] >= rule["threshold"] for r in rows)
        details = [(r["sec_dim"], r["tps"]) for r in rows if r["sec_dim"] != "TOTAL"]
        if hit and details:
            details.sort(key=lambda d: (d[0] is not None, (d[0] or "").encode("utf-8"), d[1] is not None, d[1] or 0))
            out.append({"syscode": k[0], "groupcode": k[1], "first_dim": k[2], "window_start": k[3],
                        "window_end": k[4], "threshold": rule["threshold"], "sec_dim_details": details})
    return out


def late_flags(samples, delay=10_000, size=300_000):
    ordered = sorted(samples, key=lambda s: (s["arrival_ts"], s["sample_id"]))
    out = []
    best = None
    i = 0
    while i < len(ordered):
        # rows equal in (arrival_ts, sample_id) are copies: none is strictly before another
        j = i
        while j < len(ordered) and (ordered[j]["arrival_ts"], ordered[j]["sample_id"]) == \
                (ordered[i]["arrival_ts"], ordered[i]["sample_id"]):
            j += 1
        wm = None if best is None else best - delay
        for s in ordered[i:j]:
            we = s["event_ms"] - s["event_ms"] % size + size
            out.append((s, wm, we, wm is not None and we <= wm))
        for s in ordered[i:j]:
            best = s["event_ms"] if best is None else max(best, s["event_ms"])
        i = j
    return out


def tumbling(samples, size=300_000):
    groups = {}
    for s, wm, we, late in late_flags(samples):
        if late:
            continue
        d = s["dimension"] or {}
        ws = s["event_ms"] - s["event_ms"] % size
        k = (s["syscode"], s["groupcode"], d.get("trans_code"), d.get("error_code"), ws)
        groups[k] = groups.get(k, 0) + (s["tps_60"] or 0)
    return [{"syscode": k[0], "groupcode": k[1], "trans_code": k[2], "error_code": k[3], "window_start": k[4],
             "window_end": k[4] + size, "total_tps": v, "window_size": size // 1000} for k, v in groups.items()]


def threshold_breaches(samples, rules):
    idx = _index_rules([r for r in rules if r["first_dim"] is not None],
                       lambda r: (r["syscode"], r["groupcode"], r["first_dim"]))
    out = []
    for row in tumbling(samples):
        if row["syscode"] is None or row["groupcode"] is None or row["error_code"] is None:
            continue
        k = (row["syscode"], row["groupcode"], row["error_code"])
        rule = rule_in_force(idx.get(k, []), lambda x: (x["syscode"], x["groupcode"], x["first_dim"]), k,
                             row["window_end"])
        if rule is None:
            continue
        out.append({**{c: row[c] for c in ("syscode", "groupcode", "trans_code", "error_code", "window_start",
                                           "window_end", "total_tps")},
                    "rule_id": rule["rule_id"], "threshold": rule["threshold"],
                    "breach": rule["threshold"] is not None and row["total_tps"] >= rule["threshold"]})
    return out


# ---- alarms, config and escalation ----

ALARM_KEY = ("syscode", "groupcode", "first_dim", "alarm_type")


def distinct_by(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def merged_hash(changes, store, hash_key, until_ms=None):
    """Field -> value of one hash from distinct changes with set_at at or before ``until_ms``."""
    best = {}
    for c in changes:
        if c["store"] != store or c["hash_key"] != hash_key:
            continue
        if until_ms is not None and ms(c["set_at"]) > until_ms:
            continue
        if c["field"] not in best or c["change_seq"] > best[c["field"]]["change_seq"]:
            best[c["field"]] = c
    return {f: c["value"] for f, c in best.items() if c["value"] is not None}


def merge_config(changes):
    changes = distinct_by(changes, "change_seq")
    out = []
    for store, hk in {(c["store"], c["hash_key"]) for c in changes}:
        fields = merged_hash(changes, store, hk)
        if fields:
            last = max(c["change_seq"] for c in changes if c["store"] == store and c["hash_key"] == hk)
            out.append({"store": store, "hash_key": hk, "fields": fields, "last_seq": last})
    return out


def config_at(changes, syscode, groupcode, t_ms):
    hk = f"cfg:{syscode}:{groupcode}"
    for store in ("primary", "standby"):
        h = merged_hash(changes, store, hk, t_ms)
        if h:
            return h.get("owner"), h.get("notify_channel"), store
    return "unassigned", "mail", "default"


def enrich(alarms, changes):
    changes = distinct_by(changes, "change_seq")
    out = []
    for a in distinct_by(alarms, "alarm_seq"):
        o, ch, src = config_at(changes, a["syscode"], a["groupcode"], a["ts_ms"])
        out.append({"alarm_seq": a["alarm_seq"], "syscode": a["syscode"], "groupcode": a["groupcode"],
                    "ts_ms": a["ts_ms"], "owner": o, "notify_channel": ch, "source": src})
    return out


def route(alarms, changes):
    changes = distinct_by(changes, "change_seq")
    out = []
    for a in distinct_by(alarms, "alarm_seq"):
        h = merged_hash(changes, "primary", f"cfg:{a['syscode']}:{a['groupcode']}")
        v = h.get("escalate_minutes")
        v = v.strip(" ") if v is not None else None
        if v in ("3", "5", "10"):
            out.append({**{k: a[k] for k in ("alarm_seq", "syscode", "groupcode", "first_dim", "alarm_type",
                                             "ts_ms")}, "minutes": int(v)})
    return out


def _by_key(rows, key=ALARM_KEY):
    groups = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in key), []).append(r)
    for v in groups.values():
        v.sort(key=lambda r: (r["ts_ms"], r["alarm_seq"]))
    return groups


def sustained(routed):
    times = {3: 2, 5: 4, 10: 9}
    out = []
    for k, rows in _by_key(routed).items():
        run_start, pos, fired = None, 0, False
        prev = None
        for r in rows:
            T = r["minutes"] * 60_000
            if prev is None or r["ts_ms"] - prev >= T:
                run_start, pos, fired = r["ts_ms"], 0, False
            pos += 1
            prev = r["ts_ms"]
            if not fired and pos >= times[r["minutes"]] + 1 and r["ts_ms"] - run_start >= T:
                fired = True
                out.append({**dict(zip(ALARM_KEY, k)), "run_start_ts": run_start, "fire_ts": r["ts_ms"],
                            "fire_seq": r["alarm_seq"], "minutes": r["minutes"], "level": 1,
                            "duration_ms": r["ts_ms"] - run_start})
    return out


def bursts(alarms):
    tiers = [(3, 3, 1), (5, 5, 2), (10, 10, 3)]
    out = []
    for k, rows in _by_key(distinct_by(alarms, "alarm_seq")).items():
        for n, minutes, level in tiers:
            last = -1
            for i in range(n - 1, len(rows)):
                j = i - n + 1
                if j > last and rows[i]["ts_ms"] - rows[j]["ts_ms"] < minutes * 60_000:
                    last = i
                    out.append({**dict(zip(ALARM_KEY, k)), "level": level, "first_ts": rows[j]["ts_ms"],
                                "fire_ts": rows[i]["ts_ms"], "fire_seq": rows[i]["alarm_seq"], "count": n})
    return out


def lifecycle(alarms, quiet=600_000):
    out = []
    for k, rows in _by_key(distinct_by(alarms, "alarm_seq")).items():
        episodes = []
        for r in rows:
            if not episodes or r["ts_ms"] - episodes[-1][-1]["ts_ms"] > quiet:
                episodes.append([])
            episodes[-1].append(r)
        for ep in episodes:
            start = ep[0]["ts_ms"]
            for i, r in enumerate(ep, 1):
                if i >= 3:
                    out.append({**dict(zip(ALARM_KEY, k)), "episode_start": start, "status": "ALARM",
                                "at_ts": r["ts_ms"], "seq": r["alarm_seq"], "position": i})
            out.append({**dict(zip(ALARM_KEY, k)), "episode_start": start, "status": "RECOVER",
                        "at_ts": ep[-1]["ts_ms"] + quiet, "seq": None, "position": len(ep)})
    return out


def state_changes(alarms):
    out = []
    for k, rows in _by_key(distinct_by(alarms, "alarm_seq"), ("syscode", "groupcode", "first_dim")).items():
        prev = object()
        for r in rows:
            if r["alarm_type"] != prev:
                out.append({c: r[c] for c in ("alarm_seq", "syscode", "groupcode", "first_dim", "alarm_type", "ts_ms")})
            prev = r["alarm_type"]
    return out


# ---- login patterns ----

def _users(events):
    groups = {}
    for e in distinct_by(events, "event_seq"):
        groups.setdefault(e["user_id"], []).append(e)
    for v in groups.values():
        v.sort(key=lambda e: (e["ts_ms"], e["event_seq"]))
    return groups


def consecutive(events, within):
    out = []
    for u, evs in _users(events).items():
        for i in range(2, len(evs)):
            a, b, c = evs[i - 2], evs[i - 1], evs[i]
            if all(e["event_type"] == "fail" for e in (a, b, c)) and c["ts_ms"] - a["ts_ms"] < within:
                out.append({"user_id": u, "first_event_seq": a["event_seq"], "last_event_seq": c["event_seq"],
                            "first_ts": a["ts_ms"], "last_ts": c["ts_ms"], "match_ts": c["ts_ms"], "ip": c["ip"]})
    return out


def timeouts(events, within=5_000):
    out = []
    for u, evs in _users(events).items():
        for i, e in enumerate(evs):
            if e["event_type"] != "fail":
                continue
            deadline = e["ts_ms"] + within
            matched, state = 1, "open"
            for nxt in evs[i + 1:]:
                if nxt["ts_ms"] >= deadline:
                    state = "timeout"
                    break
                if nxt["event_type"] != "fail":
                    state = "discarded"
                    break
                matched += 1
                if matched == 3:
                    state = "complete"
                    break
            if state in ("open", "timeout"):
                out.append({"user_id": u, "first_event_seq": e["event_seq"], "first_ts": e["ts_ms"],
                            "timeout_ts": deadline, "matched": matched})
    return out


# ---- search ----

def py_tokens(text):
    import regex
    return regex.findall(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+", text.lower(), flags=regex.V1)


def match_title(docs, query):
    q = list(dict.fromkeys(py_tokens(query)))
    out = []
    for d in docs:
        toks = set(py_tokens(d["title"]))
        n = len([t for t in q if t in toks])
        if n:
            out.append({"product_id": d["product_id"], "title": d["title"], "matched": n})
    return out


def highlight_titles(docs, query, pre, post):
    import regex
    q = set(py_tokens(query))
    out = []
    for d in docs:
        t = d["title"]
        if not q & set(py_tokens(t)):
            continue
        pieces = regex.findall(r"\p{Han}|[[\p{L}\p{Nd}]--\p{Han}]+|[^\p{L}\p{Nd}\p{Han}]+", t, flags=regex.V1)
        assert "".join(pieces) == t
        out.append({"product_id": d["product_id"],
                    "highlighted": "".join(pre + p + post if p.lower() in q else p for p in pieces)})
    return out


def osa(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def fuzzy(docs, term, edits):
    out = []
    for d in docs:
        best = min((osa(t, term) for t in set(py_tokens(d["title"]))), default=None)
        if best is not None and best <= edits:
            out.append({"product_id": d["product_id"], "title": d["title"], "best_distance": best})
    return out


def bool_filter(docs):
    out = []
    for d in docs:
        if "pro" in py_tokens(d["title"]) and d["category"] != "audio":
            out.append({"product_id": d["product_id"], "title": d["title"], "category": d["category"],
                        "price": d["price"], "should_hit": d["price"] is not None and d["price"] >= 1000})
    return out


FIELDS = ("title", "category", "price", "images")


def apply_log(docs, changes):
    state = {d["product_id"]: ({f: d[f] for f in FIELDS}, None) for d in docs}
    for c in sorted(distinct_by(changes, "change_seq"), key=lambda c: c["change_seq"]):
        pid = c["product_id"]
        if c["op"] == "index":
            state[pid] = ({f: c[f] for f in FIELDS}, c["change_seq"])
        elif c["op"] == "update":
            if pid in state:
                doc = dict(state[pid][0])
                for f in c["supplied"]:
                    if f in FIELDS:
                        doc[f] = c[f]
                state[pid] = (doc, c["change_seq"])
        elif c["op"] == "delete":
            state.pop(pid, None)
    return [{"product_id": k, **v[0], "last_seq": v[1]} for k, v in state.items()]


# ---- ingestion ----

def doc_id(m, obj):
    g = obj.get
    if g("id") is not None and g("windowStart") is not None:
        return f"{as_text(g('id'))}_{as_text(g('name')) or ''}_{as_text(g('windowStart'))}"
    if g("esId") is not None:
        return as_text(g("esId"))
    import hashlib
    return hashlib.sha256(f"{m['topic']}:{m['log_partition']}:{m['log_offset']}".encode()).hexdigest()


def day_route(kpidate, prefix="uops5_index"):
    if kpidate is not None and re.fullmatch(r"[0-9]{8}", kpidate):
        try:
            d = dt.datetime.strptime(kpidate, "%Y%m%d")
            return f"{prefix}_{d:%Y.%m.%d}"
        except ValueError:
            pass
    return f"{prefix}_unknown"


def complete_totals(messages):
    groups = {}
    for r in metrics(messages):
        groups.setdefault((r["syscode"], r["groupcode"], r["first_dim"], r["kpidate"], r["window_start"]), []).append(r)
    cols = ["syscode", "groupcode", "systemcase", "first_dim", "sec_dim", "kpidate", "window_start", "window_end",
            "window_size", "window_interval", "metric_timestamp", "agg_time", "tps"]
    out = []
    for rows in groups.values():
        rows.sort(key=lambda r: (r["arrival_ts"], r["log_partition"], r["log_offset"]))
        totals = [r for r in rows if r["sec_dim"] == "TOTAL"]
        if totals:
            row = {c: totals[0][c] for c in cols}
            row["supplied"] = True
        else:
            row = {c: rows[0][c] for c in cols}
            row.update(sec_dim="TOTAL", window_interval=None, supplied=False,
                       tps=sum(r["tps"] for r in rows if r["tps"] is not None))
        row["route"] = day_route(row["kpidate"])
        out.append(row)
    return out


def documents_ingest(messages):
    best = {}
    for r in metrics(messages):
        obj = r["_obj"]
        did = doc_id(r, obj)
        ws = strict_int(obj.get("windowStart"))
        ts = strict_int(obj.get("ts"))
        doc = {"doc_id": did, **{k: r[k] for k in ("syscode", "groupcode", "systemcase", "first_dim", "sec_dim", "tps")},
               "window_start": ws, "window_end": strict_int(obj.get("windowEnd")),
               "window_start_raw": as_text(obj.get("windowStart")) if ws is None else None,
               "ts": ts if ts is not None else ms(r["arrival_ts"])}
        order = (r["arrival_ts"], r["log_partition"], r["log_offset"])
        if did not in best or order > best[did][0]:
            best[did] = (order, doc)
    return [v[1] for v in best.values()]


# ---- series statistics ----

def series(samples, size=300_000):
    out = {}
    for s in samples:
        k = (s["syscode"], s["groupcode"], s["event_ms"] - s["event_ms"] % size)
        out[k] = out.get(k, 0) + (s["tps_60"] or 0)
    by = {}
    for (a, b, ws), v in out.items():
        by.setdefault((a, b), []).append((ws, float(v)))
    for v in by.values():
        v.sort()
    return by


def quantile(sorted_vals, p):
    pos = p * (len(sorted_vals) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_vals) - 1)
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


def best_run_sum(values):
    best, cur = None, 0.0
    for v in values:
        cur = v if cur <= 0 else cur + v
        cur = max(cur, v)
        best = cur if best is None else max(best, cur)
    return best


def common_prefix(codes):
    lo, hi = min(codes), max(codes)
    i = 0
    while i < min(len(lo), len(hi)) and lo[i] == hi[i]:
        i += 1
    return lo[:i]
