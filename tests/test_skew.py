"""Hot keys: one host with a third of all lines, one listing observed many times.

The rows are made up for the test; results are checked against plain Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roomtally import schemas
from roomtally.operators.clean import clean_for_star
from roomtally.plans import snapshot as N
from roomtally.plans import star as S
from roomtally.plans import updates as U

N_LINES = 3000


def _rows(spark):
    data = []
    for i in range(1, N_LINES + 1):
        host = "1" if i % 3 == 0 else str(100 + i % 200)
        name = "Hot" if host == "1" and i != 3 else ("Hot Renamed" if host == "1" else f"H{host}")
        data.append(
            (i, str(i), f"n{i}", host, name, None, f"N{i % 7}", f"{30 + i % 5}.0", f"-97.{i % 5}", "Private room",
             str(50 + i % 400), str(1 + i % 40), str(i % 50), "", "", "3", str(i % 366), "0", f"C{i % 4}")
        )
    return spark.createDataFrame(data, schemas.LISTING_ROWS)


def test_hot_host_first_line_and_portfolio(spark):
    rows = _rows(spark)
    clean = clean_for_star(rows)
    firsts = {r.host_id: r.host_name for r in S.first_line_hosts(clean).collect()}
    assert firsts[1] == "Hot Renamed"
    portfolio = {r.host_id: r for r in N.portfolio(rows).collect()}
    assert portfolio[1].listings == N_LINES // 3
    assert portfolio[1].cities == 4
    conflicts = {r.host_id: (r.names, r.kept_name, r.lines) for r in N.host_name_conflicts(rows).collect()}
    assert conflicts == {"1": (2, "Hot Renamed", N_LINES // 3)}
    conc = {r.city: r for r in N.host_concentration(rows).collect()}
    assert sum(r.listings for r in conc.values()) == N_LINES
    assert all(r.top_host_id == "1" for r in conc.values())


def test_hot_listing_latest_state_and_history(spark):
    base = dt.datetime(2023, 4, 1)
    data = []
    for k in range(2000):
        listing = "7" if k % 2 == 0 else str(1000 + k)
        scraped = base + dt.timedelta(minutes=k)
        data.append(
            ("f.csv", k, scraped, scraped + dt.timedelta(hours=1), listing, "x", "1", "h", None, "N", "30.1", "-97.1",
             "Private room", str(100 + k), "2", "5", "", "", "1", "10", "1", "C")
        )
    updates = spark.createDataFrame(data, schemas.LISTING_UPDATES)
    latest = {r.id: r.price for r in U.latest_state(updates).collect()}
    assert latest[7] == 100.0 + 1998
    hist = U.history(updates).where(F.col("id") == 7).orderBy("valid_from").collect()
    assert len(hist) == 1000 and sum(r.is_current for r in hist) == 1
    changes = U.price_changes(updates).where(F.col("id") == 7).count()
    assert changes == 999
