"""Credit limited to the purchase's own session, on worked-out rows."""

from __future__ import annotations

from searchcredit.plans.inputs import ReportInputs
from searchcredit.plans.report import session_revenue
from searchcredit.sources.tables import EXPORT_COLUMNS


def search(word):
    return f"https://www.google.com/search?q={word}"


# Made-up hits: time, ip, event list, referrer, product list.
HITS = [
    # A plain hit between search and purchase keeps the session going.
    ("1000", "10.0.0.1", "2", search("tent"), None),
    ("2500", "10.0.0.1", "", None, None),
    ("4000", "10.0.0.1", "1", None, "Camp;Tent;2;10.00;"),
    # One second too late, and just in time.
    ("1000", "10.0.0.2", "2", search("lamp"), None),
    ("2801", "10.0.0.2", "1", None, "Home;Lamp;1;7;"),
    ("1000", "10.0.0.3", "2", search("mug"), None),
    ("2800", "10.0.0.3", "1", None, "Home;Mug;1;5;"),
    # No time, no session; no ip, no credit.
    ("-", "10.0.0.4", "1", search("rug"), "Home;Rug;1;9;"),
    ("1000", "", "1", search("hat"), "Wear;Hat;1;3;"),
]


def test_only_searches_of_the_same_session_earn_revenue(spark):
    named = ("hit_time_gmt", "ip", "event_list", "referrer", "product_list")
    rows = [(i, "f", *[dict(zip(named, h, strict=True)).get(c) for c in EXPORT_COLUMNS]) for i, h in enumerate(HITS)]
    schema = "hit_id long, source_file string, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    inputs = ReportInputs(
        hits=spark.createDataFrame(rows, schema),
        engines=spark.createDataFrame([("google.com", "q")], "domain string, query_param string"),
        rules=spark.createDataFrame([("com", "ICANN")], "rule string, section string"),
    )
    got = {r.search_keyword: r.revenue for r in session_revenue(inputs).collect()}
    assert got == {"tent": 20.0, "lamp": 0.0, "mug": 5.0, "rug": 0.0, "hat": 0.0}
