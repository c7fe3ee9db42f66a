"""Vendors registered more than once: against a comparison of all pairs, and groups over long chains of links."""

from __future__ import annotations

import datetime as dt
import random
import re

from procurespark.operators import companies
from procurespark.operators.cleaning import clean_table
from procurespark.plans import jobs
from procurespark.plans.groups import linked_groups
from procurespark.schemas import VENDOR_LOADS
from procurespark.sources.raw import read_raw

from oracle import tables_dir


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def grouped(links):
    """The smallest member of each id's group, by plain search."""
    group = {i: i for link in links for i in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def by_all_pairs(rows):
    """Groups of (VendorID, name, country, day, address) when every pair is compared."""
    plain = lambda name: "".join(c for c in (name or "").upper().lower() if c.isalnum())
    rows = sorted({(v, plain(n), c, d, m) for v, n, c, d, m in rows if plain(n) and c}, key=str)
    links = [(x[0], y[0]) for i, x in enumerate(rows) for y in rows[i + 1:]
             if x[0] != y[0] and x[2] == y[2] and (x[3] and x[3] == y[3] or x[4] and x[4] == y[4]) and 8 * edits(x[1], y[1]) <= max(len(x[1]), len(y[1]))]
    return grouped(links)


def cleaned(spark, rows):
    full = [(i, v, n, c, "Cat", "NET15", 4.0, "Yes", m, 5, d, dt.datetime(2024, 1, 1)) for i, (v, n, c, d, m) in enumerate(rows)]
    return clean_table(spark.createDataFrame(full, VENDOR_LOADS.raw), VENDOR_LOADS, unknown="")


def test_alike_vendors_equal_a_comparison_of_all_pairs(spark):
    # Made-up companies; all vendors of a country were registered on one of two days.
    rng = random.Random(3)
    rows = []
    for k in range(90):
        name = "".join(rng.choice("abé ") for _ in range(rng.randint(1, 45)))
        for copy in range(4):
            letters = list(name)
            for _ in range(rng.randint(0, len(name) // 7 + 1)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "b", "É", "-"])
            rows.append((f"V{len(rows):03}", "".join(letters), rng.choice(["USA", "USA", "Chile"]), rng.choice(["2020-01-01", "2020-01-01", "2020-01-02", None]),
                         rng.choice([None, "", f"m{k}@example.org"])))
    rows += [("X1", None, "USA", "2020-01-01", None), ("X2", None, "USA", "2020-01-01", None), ("X3", "a", None, "2020-01-01", None)]
    found = {r.id: r.group for r in linked_groups(companies.alike_vendors(cleaned(spark, rows))).collect()}
    assert len(found) > 50 and found == by_all_pairs(rows)


def test_groups_of_a_chain_a_star_and_no_links(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    assert {r.id: r.group for r in linked_groups(df).collect()} == {**{i: 0 for i in ids}, **{i: 1000 for i in range(1000, 1100)}}
    assert linked_groups(df.limit(0)).count() == 0


def test_duplicate_vendors_of_the_extracts(spark):
    folder = tables_dir("sf0.01")
    day = lambda text: text if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "") else None
    strip = lambda text: text and text.strip()
    raw = read_raw(spark, folder, "vendor_loads").collect()
    groups = by_all_pairs([(strip(r.VendorID), r.VendorName, strip(r.Country), day(strip(r.OnboardingDate)), strip(r.ContactEmail)) for r in raw])
    orders = {(r.VendorID, r.POID, r.TotalAmount) for r in jobs.clean_purchase_orders(spark, folder).collect()}
    got = {r.VendorID: r for r in jobs.duplicate_vendors(spark, folder).collect()}
    assert {v: r.CompanyID for v, r in got.items()} == groups
    for v, r in got.items():
        own = [o[2] for o in orders if o[0] == v]
        assert (r.CompanyVendors, r.Orders, r.TotalSpend) == (sum(g == r.CompanyID for g in groups.values()), len(own), round(sum(own), 2))
