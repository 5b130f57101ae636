"""Every store's file holds, month by month, what the reports say of that store alone."""

import os
import xml.etree.ElementTree as ET

import pytest
from fixture import  fixture_tables
from spokeline.plans.customers import customer_brand_report
from spokeline.plans.store_files import store_month_summary_xml
from spokeline.plans.xml_report import customer_xml, new_product_xml, store_xml


def texts(element):
    return [(e.tag, e.text or "") for e in element.iter()]


def rendered(df):
    return sorted(texts(ET.fromstring(r.xml)) for r in df.collect())


def test_stores_sharing_a_name_stay_apart_and_a_rerun_replaces_files(spark, scratch):
    t = fixture_tables(spark, stores=[(1, "Twin", "Aton"), (2, "Twin", "Bton")])
    for _ in range(2):
        rows = store_month_summary_xml(spark, t, "2020-02", "2020-02", scratch).where("section = 'new_product'").collect()
    assert sorted((r.store_id, r.fields["product_name"], r.fields["units_sold"]) for r in rows) == [
        (1, "New", "1"),
        (2, "Mini <3", "2"),
        (2, "New", "3"),
    ]
    assert sorted(os.listdir(scratch)) == ["1.xml", "2.xml"]


def test_no_stores_and_reversed_months(spark, scratch):
    assert store_month_summary_xml(spark, fixture_tables(spark).replace(stores=fixture_tables(spark).stores.limit(0)), "2020-02", "2020-02", scratch).count() == 0
    with pytest.raises(ValueError):
        store_month_summary_xml(spark, fixture_tables(spark), "2020-03", "2020-02", scratch)
