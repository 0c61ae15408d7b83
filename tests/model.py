"""A plain-Python model of the report's rules, for checking the Spark jobs.

It follows the definitions literally and row by row: visitors sorted in
Python, the journeys table built with two rank passes, credit found by
joining searches to purchases on (ip, journey), domains by the public-suffix
algorithm and keywords with urllib's form decoding. It is slow and only meant
for test-sized inputs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal
from urllib.parse import unquote_plus

EXPORT = [
    "hit_time_gmt", "date_time", "user_agent", "ip", "event_list", "geo_city", "geo_region",
    "geo_country", "pagename", "page_url", "product_list", "referrer",
]
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def blank(v):
    return None if v is None or v == "" else v


def parse_time(v):
    if v is None:
        return None
    s = v.strip(WS)
    if re.fullmatch(r"-?[0-9]{1,18}", s):
        return int(s)
    return None


def is_purchase(ev):
    if ev is None:
        return False
    s = ev.strip(WS)
    return bool(re.fullmatch(r"[0-9]+", s)) and int(s) == 1


def search_regex(domains):
    return re.compile("|".join(re.escape(d).replace(r"\.", ".") for d in domains))


def is_search(ref, rx):
    if ref is None or ref == "":
        return None
    return rx.search(ref) is not None


def host_of(url):
    i = url.find("://")
    if i < 0:
        return ""
    rest = url[i + 3:]
    m = re.match(r"[^/?#]*", rest, re.S)
    auth = m.group(0)
    if "@" in auth:
        auth = auth[auth.rindex("@") + 1:]
    auth = re.sub(r":[0-9]+$", "", auth)
    return auth


IPV4 = re.compile(r"((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])")


def registrable(host, rules):
    if host is None:
        return None
    labels = host.split(".")
    if host == "" or "[" in host or "]" in host or IPV4.fullmatch(host) or "" in labels:
        return ""
    low = [x.lower() for x in labels]
    best = None
    for r in rules:
        r = r.strip().lower()
        exc = r.startswith("!")
        rl = (r[1:] if exc else r).split(".")
        if len(rl) > len(low):
            continue
        tail = low[-len(rl):]
        if all(a == "*" or a == b for a, b in zip(rl, tail)):
            if exc:
                best = ("exc", len(rl) - 1)
                break
            if best is None or len(rl) > best[1]:
                best = ("rule", len(rl))
    if best is None:
        return ""
    n = best[1]
    if len(labels) <= n:
        return ""
    return ".".join(labels[-(n + 1):])


def decode(s):
    return unquote_plus(s, errors="replace")


def keyword_raw(url, param):
    before = url.split("#", 1)[0]
    if "?" not in before:
        return None
    q = before.split("?", 1)[1]
    found = None
    for piece in q.split("&"):
        name, _, value = piece.partition("=")
        name, value = decode(name), decode(value)
        if value != "" and name == param:
            found = value
    return found


def keyword(url, param):
    raw = keyword_raw(url, param)
    return "<error>" if raw is None else raw.lower().strip(WS + "\x1c\x1d\x1e\x1f")


NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def item_revenue(item):
    """(revenue Decimal or None when malformed, is_malformed)."""
    if item is None or item == "":
        return Decimal(0), False
    f = item.split(";")
    if len(f) < 4:
        return None, True
    q, p = f[2].strip(WS), f[3].strip(WS)
    if not NUM.fullmatch(q) or not NUM.fullmatch(p):
        return None, True
    return Decimal(q) * Decimal(p), False


def typed(rows):
    out = []
    for r in rows:
        d = {"hit_id": r["hit_id"], "source_file": r["source_file"]}
        for c in EXPORT:
            d[c] = parse_time(r.get(c)) if c == "hit_time_gmt" else blank(r.get(c))
        out.append(d)
    return out


def journeys(rows, domains):
    """Per hit: ip, journey_num, event_seq_no, final journey_num, keep, flags."""
    rx = search_regex(domains)
    hits = typed(rows)
    groups = defaultdict(list)
    for h in hits:
        h["is_purchase"] = is_purchase(h["event_list"])
        h["is_search"] = is_search(h["referrer"], rx)
        groups[h["ip"]].append(h)
    key = lambda h: (h["hit_time_gmt"] is not None, h["hit_time_gmt"] or 0, h["hit_id"])
    for g in groups.values():
        g.sort(key=key)
        n = 0
        for h in g:
            h["journey_num"] = n
            n += h["is_purchase"]
        classes = defaultdict(list)
        for h in g:
            classes[(h["journey_num"], h["is_search"])].append(h)
        for members in classes.values():
            for i, h in enumerate(reversed(members)):
                h["event_seq_no"] = i + 1
    for h in hits:
        sup = h["is_search"] is True and h["event_seq_no"] != 1
        h["final_journey"] = -1 if sup else h["journey_num"]
        h["keep"] = h["is_search"] is True or h["event_seq_no"] == 1
    return {h["hit_id"]: h for h in hits}


def attribution(rows, domains):
    """search hit_id -> (purchase_hit_id, product_list) or None."""
    js = journeys(rows, domains)
    purchases = {}
    for h in js.values():
        if h["keep"] and h["is_purchase"]:
            purchases[(h["ip"], h["final_journey"])] = h
    credit = {}
    for h in js.values():
        if h["keep"] and h["is_search"] is True:
            p = None
            if h["ip"] is not None and h["final_journey"] != -1:
                p = purchases.get((h["ip"], h["final_journey"]))
            credit[h["hit_id"]] = p
    return js, credit


def first_search_attribution(rows, domains):
    """search hit_id -> credited purchase under first-search credit."""
    js = journeys(rows, domains)
    by_journey = defaultdict(list)
    for h in js.values():
        if h["ip"] is not None:
            by_journey[(h["ip"], h["journey_num"])].append(h)
    key = lambda h: (h["hit_time_gmt"] is not None, h["hit_time_gmt"] or 0, h["hit_id"])
    credit = {h["hit_id"]: None for h in js.values() if h["is_search"] is True}
    for hs in by_journey.values():
        purchases = [h for h in hs if h["is_purchase"]]
        searches = sorted((h for h in hs if h["is_search"] is True), key=key)
        if purchases and searches:
            credit[searches[0]["hit_id"]] = purchases[0]
    return js, credit


def report(rows, engines, rules, first=False):
    """(domain, keyword) -> exact Decimal revenue; also the malformed credited items."""
    domains = [e["domain"] for e in engines]
    params = {e["domain"]: e["query_param"] for e in engines}
    js, credit = (first_search_attribution if first else attribution)(rows, domains)
    out = defaultdict(Decimal)
    bad = []
    for sid, p in credit.items():
        ref = js[sid]["referrer"]
        dom = registrable(host_of(ref), rules)
        kw = keyword(ref, params.get(dom, "q"))
        items = [None]
        if p is not None and p["product_list"] is not None:
            items = p["product_list"].split(",")
        for i, it in enumerate(items):
            rev, mal = item_revenue(it)
            if mal:
                bad.append((p["hit_id"], i + 1, it, sid))
                rev = Decimal(0)
            out[(dom, kw)] += rev
    return dict(out), bad
