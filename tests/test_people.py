"""Duplicate-customer clusters equal a brute-force union-find over the same links."""

import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from helpers import assert_same_rows, duckdb_rows
from spokeline.model import Period
from spokeline.plans.customers import customer_brand_report
from spokeline.plans.people import customer_duplicate_clusters, merge_duplicate_customers, person_brand_report
from spokeline.sources.files import read_table, read_tables


def _norm(s):
    return re.sub(r"\s+", " ", s.strip()).lower()


def brute_force_clusters(rows):
    parent = {r["customer_id"]: r["customer_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for r in rows:
        keys = []
        if r["email"] is not None:
            keys.append(("e", r["email"].strip().lower()))
        if r["phone"] is not None:
            keys.append(("p", re.sub(r"[^0-9]", "", r["phone"])))
        parts = [r["first_name"], r["last_name"], r["street"], r["zip_code"]]
        if all(p is not None for p in parts):
            keys.append(("n",) + tuple(_norm(p) for p in parts))
        for k in keys:
            if k in seen:
                union(seen[k], r["customer_id"])
            else:
                seen[k] = r["customer_id"]
    roots = {c: find(c) for c in parent}
    sizes = {}
    for c, r in roots.items():
        sizes[r] = sizes.get(r, 0) + 1
    return [(c, r, sizes[r]) for c, r in roots.items()]


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_set):
    root = f"{data_root()}/{data_set}"
    got = customer_duplicate_clusters(read_tables(spark, root)).collect()
    rows = pq.read_table(f"{root}/customers.parquet").to_pylist()
    assert_same_rows(got, brute_force_clusters(rows), data_set)


def test_clusters_link_transitively_and_keep_loners(spark):
    t = read_tables(spark, f"{data_root()}/sf0.001")
    # Invented records: 10-11 share an email (case and spaces differ), 11-12 a phone
    # written differently, 12-13 a name and address with odd white space; 14 has
    # no contact data; 20-24 all share one phone (a hot key).
    rows = [
        (10, "Ann", "Lee", None, " A@X.org ", "1 Elm", "00123"),
        (11, "Bo", "Kim", "(555) 010-2000", "a@x.ORG", "9 Oak", "99999"),
        (12, "Cy", "Roe", "555.010.2000", None, "4  Ash\tSt", "07001"),
        (13, " cy", "ROE ", None, None, "4 ash st", "07001"),
        (14, None, None, None, None, None, None),
        (15, "Cy", "Roe", None, None, "4 Ash St", None),
    ] + [(20 + i, f"P{i}", "Q", "555-0000", None, f"{i} Rd", "11111") for i in range(5)]
    schema = "customer_id bigint, first_name string, last_name string, phone string, email string, street string, zip_code string"
    customers = spark.createDataFrame(rows, schema).select(
        "customer_id", "first_name", "last_name", "phone", "email", "street",
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("state"), "zip_code",
        F.current_timestamp().alias("created_at"),
    )
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_duplicate_clusters(t.replace(customers=customers)).collect()}
    assert got[10] == got[11] == got[12] == got[13] == (10, 4)
    assert got[14] == (14, 1)
    assert got[15] == (15, 1)
    assert {got[20 + i] for i in range(5)} == {(20, 5)}


def test_person_report_sums_per_cluster(spark):
    root = f"{data_root()}/sf0.01"
    t = read_tables(spark, root)
    clusters = customer_duplicate_clusters(t)
    got = person_brand_report(t, Period("2021-03-01", "2021-05-31"), clusters).collect()
    per_customer = duckdb_rows(root, __import__("spokeline.plans.sql_equivalents", fromlist=["x"]).CUSTOMER_BRAND_REPORT_SQL)
    cluster_of = {r.customer_id: r.cluster_id for r in clusters.collect()}
    expected = {}
    for row in per_customer:
        cid, brand, units, value = row[0], row[6], row[7], row[8]
        key = (cluster_of[cid], brand)
        rec, u, v = expected.get(key, (0, None, None))
        u = units if u is None else (u if units is None else u + units)
        v = value if v is None else (v if value is None else v + value)
        expected[key] = (rec + 1, u, v)
    assert_same_rows(got, [(k[0], k[1], *v) for k, v in expected.items()], "person_brand_report")


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_merged_customers(spark, scratch, data_set):
    t = read_tables(spark, f"{data_root()}/{data_set}")
    rows = merge_duplicate_customers(t, scratch).collect()
    people, orders = t.customers.collect(), t.store_orders.collect()
    person = {c: p for c, p, _ in brute_force_clusters([r.asDict() for r in people])}
    n_orders = Counter(person.get(o.customer_id) for o in orders)
    records_of = {}
    for r in people:
        records_of.setdefault(person[r.customer_id], []).append(r)
    expected = []
    for p, records in records_of.items():
        records.sort(key=lambda r: (r.created_at is not None, r.created_at or 0, r.customer_id), reverse=True)
        single = [next((r[c] for r in records if r[c] is not None), None) for c in ("first_name", "last_name", "phone", "email")]
        home = next((r for r in records if r.street is not None), records[0])
        first = min((r.created_at for r in records if r.created_at is not None), default=None)
        expected.append((p, len(records), *single, home.street, home.city, home.state, home.zip_code, first, n_orders[p]))
    columns = "customer_id records first_name last_name phone email street city state zip_code created_at orders".split()
    assert [*rows[0].asDict()] == columns
    assert_same_rows(rows, expected)

    merged = t.replace(**{n: read_table(spark, scratch, n) for n in ("customers", "store_orders")})
    assert_same_rows(
        merged.store_orders.select("order_id", "customer_id").collect(),
        [(o.order_id, person.get(o.customer_id, o.customer_id)) for o in orders],
    )
    period = Period("2021-03-01", "2021-05-31")
    measures = ["brand_name", "bicycles_purchased", "order_value"]
    by_person = person_brand_report(t, period).select("cluster_id", *measures)
    assert_same_rows(customer_brand_report(merged, period).select("customer_id", *measures).collect(), by_person.collect())
