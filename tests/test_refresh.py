"""Refreshed monthly summaries equal those written anew, and unchanged files stay untouched."""

import datetime as dt
import os
from collections import Counter

from conftest import data_root
from helpers import assert_same_rows
from spokeline.model import month_starts
from spokeline.plans.monthly import monthly_activity_summaries
from spokeline.plans.refresh import loaded_before, refresh_changed_summaries
from spokeline.sources.files import read_tables

SINCE = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
UNTIL = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)
MONTHS = ("2025-03", "2025-08")


def _records(path):
    return Counter(x for x in open(path).read().splitlines() if x.startswith(("<customer>", "<new_product>", "<store>")))


def test_refresh_rewrites_changed_months_only(spark, scratch):
    t = read_tables(spark, f"{data_root()}/sf0.01")
    folder, expected = f"{scratch}/published", f"{scratch}/expected"
    monthly_activity_summaries(spark, loaded_before(t, SINCE), *MONTHS, folder)
    monthly_activity_summaries(spark, loaded_before(t, UNTIL), *MONTHS, expected)
    files = sorted(os.listdir(folder))
    before = {f: (os.stat(f"{folder}/{f}").st_ino, _records(f"{folder}/{f}")) for f in files}

    changes = refresh_changed_summaries(spark, t, SINCE, UNTIL, *MONTHS, folder).collect()

    rows = []
    for month in month_starts(*MONTHS):
        f = f"{month:%Y-%m}.xml"
        old, new = before[f][1], _records(f"{expected}/{f}")
        assert open(f"{folder}/{f}").read() == open(f"{expected}/{f}").read()
        assert (os.stat(f"{folder}/{f}").st_ino == before[f][0]) == (old == new)
        if old != new:
            rows.append((month, (new - old).total(), (old - new).total()))
    assert 0 < len(rows) < len(files)
    assert_same_rows(changes, rows)
    assert sorted(os.listdir(folder)) == files

    inodes = {f: os.stat(f"{folder}/{f}").st_ino for f in files}
    assert refresh_changed_summaries(spark, t, SINCE, UNTIL, *MONTHS, folder).count() == 0
    assert {f: os.stat(f"{folder}/{f}").st_ino for f in files} == inodes
