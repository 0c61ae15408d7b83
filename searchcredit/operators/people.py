"""Telling visitors apart by who they are instead of by address.

Cookies and accounts seen on the same hit belong to one person, and so does everything
linked through a chain of such hits. These chains are the connected components of a
graph of ids, found by joins, so no person is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import written
from searchcredit.operators.components import connected_components
from searchcredit.operators.joins import join_groups


def _node(cookie: str, account: str) -> Column:
    """One number space for both kinds of ids (below 2 ** 62): cookies are even, accounts odd."""
    account_node = F.shiftleft(account, 1).bitwiseOR(F.lit(1).cast("long"))
    return F.coalesce(F.shiftleft(cookie, 1), account_node)


def people(identities: DataFrame) -> DataFrame:
    """(hit_id, cookie_id, account_id) rows -> hit_id and ``person`` of every row with an id."""
    none = F.lit(None).cast("long")
    known = identities.select("hit_id", "cookie_id", "account_id", _node("cookie_id", "account_id").alias("node")).where("node is not null")
    both = known.where("cookie_id is not null and account_id is not null").withColumn("none", none)
    links = both.select(F.col("node").alias("a"), _node("none", "account_id").alias("b"))
    hits = written(known.select("hit_id", "node"), "hit-ids")
    persons = hits.select("node").distinct().join(connected_components(links), "node", "left")
    persons = persons.select("node", F.coalesce("component", "node").alias("person"))
    return join_groups(hits, written(persons, "persons"), "node").select("hit_id", "person")


def with_people(vhits: DataFrame, identities: DataFrame) -> DataFrame:
    """Visitor hits with people as visitors, and addresses only for hits without an id.

    A person's hits count as having an address, so that they earn credit without one. A hit
    with neither an id nor an address stays with the visitor that gives and gets no credit.
    """
    found = vhits.join(people(identities), "hit_id", "left")
    person = F.concat(F.lit("person "), F.col("person").cast("string"))
    address = F.concat(F.lit("address "), F.col("ip"))
    who = F.coalesce(person, address)
    return found.withColumns({"visitor": F.coalesce(who, F.lit("")), "ip": who}).drop("person")
