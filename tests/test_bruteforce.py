"""Jobs checked against brute-force computations over the collected test tables."""

from __future__ import annotations

import csv
import io
import re
import statistics
from collections import defaultdict

import pytest

from quarterdeck.plans import jobs
from quarterdeck.sources.tables import read_extract


@pytest.fixture(scope="module")
def bookings_rows(spark, sf001):
    return [r.asDict() for r in jobs.clean_bookings(spark, sf001).collect()]


def _within_rank(sorted_vals, value, q, tol=0.01):
    n = len(sorted_vals)
    lo = sum(1 for v in sorted_vals if v < value)
    hi = sum(1 for v in sorted_vals if v <= value)
    return lo <= n * (q + tol) and hi >= n * (q - tol)


def test_acv_quantiles_within_rank_bounds(spark, sf001, bookings_rows):
    groups = defaultdict(list)
    for r in bookings_rows:
        if r["net_new_acv_usd"] is not None and r["net_new_acv_usd"] > 0:
            groups[r["product_flag"]].append(r["net_new_acv_usd"])
    out = {r["product"]: r for r in jobs.acv_quantiles(spark, sf001).collect()}
    assert set(out) == set(groups)
    for product, vals in groups.items():
        vals.sort()
        row = out[product]
        assert row["deals"] == len(vals)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within_rank(vals, row[name], q), (product, name)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = defaultdict(lambda: [set(), set()])
    for i, t in enumerate(("bookings", "pipeline")):
        for r in read_extract(spark, sf001, t).select("reporting_manager", "opp_id").collect():
            if r[0] is not None:
                exact[r[0]][i].add(r[1])
    for row in jobs.approx_distinct_opps(spark, sf001).collect():
        b, o = exact[row["manager"]]
        for est, true in ((row["booked_opps"], len(b)), (row["open_opps"], len(o)), (row["total_opps"], len(b | o))):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_linked_groups_match_union_find(spark, sf001, bookings_rows):
    parent = {r["row_index"]: r["row_index"] for r in bookings_rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for r in bookings_rows:
        keys = [("o", r["opp_id"])]
        if r["opp_name"] is not None and r["reporting_manager"] is not None:
            name = re.sub(r"(?i)^CHURN - ", "", r["opp_name"]).strip(" ").lower()
            keys.append(("n", r["reporting_manager"], name))
        for k in keys:
            if k in first:
                union(first[k], r["row_index"])
            else:
                first[k] = r["row_index"]
    comp = {i: find(i) for i in parent}
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    got = {r["row_index"]: (r["group_id"], r["group_rows"]) for r in jobs.linked_deal_groups(spark, sf001).collect()}
    assert got == {i: (c, sizes[c]) for i, c in comp.items()}


def test_outliers_match_median_absolute_deviation(spark, sf001):
    latest = jobs.latest_deal_versions(spark, sf001).where("net_new_acv_usd > 0").collect()
    groups = defaultdict(list)
    for r in latest:
        groups[r["product_flag"]].append((r["opp_id"], float(r["net_new_acv_usd"])))
    want = {}
    for product, deals in groups.items():
        m = statistics.median(v for _, v in deals)
        mad = statistics.median(abs(v - m) for _, v in deals)
        for opp, v in deals:
            if mad and abs(v - m) / mad > 5:
                want[opp] = (m, mad)
    got = {r["opp_id"]: (r["median_acv"], r["mad"]) for r in jobs.acv_outliers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, (m, mad) in want.items():
        assert got[k] == pytest.approx((m, mad))


def test_sales_cycle_median(spark, sf001):
    latest = jobs.latest_deal_versions(spark, sf001).collect()
    groups = defaultdict(list)
    for r in latest:
        if (r["net_new_acv_usd"] or 0) > 0 and r["created_date"] and r["close_date"] and r["close_date"] >= r["created_date"]:
            groups[(r["product_flag"], r["deal_type"])].append((r["close_date"] - r["created_date"]).days)
    for row in jobs.sales_cycle_stats(spark, sf001).collect():
        days = groups[(row["product"], row["channel_type"])]
        assert row["deals"] == len(days)
        assert row["median_days"] == pytest.approx(statistics.median(days))
        assert row["max_days"] == max(days)


def test_top_deals_match_sorted_latest(spark, sf001):
    latest = [r for r in jobs.latest_deal_versions(spark, sf001).collect()
              if r["net_new_acv_usd"] is not None and r["close_date"] is not None
              and "2025-04-01" <= r["close_date"].isoformat() <= "2025-06-30"]
    by_region = defaultdict(list)
    for r in latest:
        by_region[r["reporting_region"]].append(r)
    want = {}
    for region, deals in by_region.items():
        deals.sort(key=lambda r: (-r["net_new_acv_usd"], r["opp_id"]))
        for rank, r in enumerate(deals[:10], 1):
            want[(region, rank)] = r["opp_id"]
    got = {(r["region"], r["rank"]): r["opp_id"] for r in jobs.top_deals_by_region(spark, sf001).collect()}
    assert got == want


def test_csv_records_match_python_reader(spark, sf001):
    lines = read_extract(spark, sf001, "lines").collect()
    files = defaultdict(list)
    for r in lines:
        files[r["file_name"]].append((r["line_no"], r["line"]))
    tokens = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
    want = {}
    for name, rows in files.items():
        text = [t.lstrip("\ufeff").rstrip("\r") for _, t in sorted(rows)]
        header = next(csv.reader(io.StringIO(text[0])))
        cols = [re.sub(r"^_+|_+$", "", re.sub(r"\W+", "_", h.strip().lower())) for h in header]
        if name.startswith("bookings"):
            types = [i for i, c in enumerate(cols) if c == "type"]
            cols[types[0]] = "opp_type"
        data = [t for t in text[1:] if t != ""]
        for idx, rec in enumerate(csv.reader(io.StringIO("\n".join(data)))):
            for pos, col in enumerate(cols):
                v = rec[pos] if pos < len(rec) else None
                want[(name, idx, col)] = None if v is None or v in tokens else v
    got = {(r["file_name"], r["row_index"], r["column_name"]): r["value"] for r in jobs.read_extract_csv(spark, sf001).collect()}
    assert got == want


def test_review_sample_sizes_and_determinism(spark, sf001):
    log = jobs.dq_issue_log(spark, sf001).collect()
    sizes = defaultdict(int)
    keys = set()
    for r in log:
        sizes[(r["dataset"], r["issue"])] += 1
        keys.add((r["dataset"], r["row_index"], r["issue"]))
    a = jobs.review_sample(spark, sf001).collect()
    b = jobs.review_sample(spark, sf001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    drawn = defaultdict(int)
    for r in a:
        assert (r["dataset"], r["row_index"], r["issue"]) in keys
        drawn[(r["dataset"], r["issue"])] += 1
        assert r["sample_size"] == min(25, sizes[(r["dataset"], r["issue"])])
    assert drawn == {k: min(25, n) for k, n in sizes.items()}


def test_null_profile_matches_python_counts(spark, sf001):
    from quarterdeck.sources.tables import EXTRACTS

    tokens = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.extract_null_profile(spark, sf001).collect()}
    want = {}
    for dataset in ("bookings", "pipeline", "forecast", "targets"):
        df = read_extract(spark, sf001, dataset)
        text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        rows = df.select(*text).collect()
        for c in text:
            vals = [r[c] for r in rows]
            present = [v for v in vals if v is not None]
            want[(EXTRACTS[dataset], c)] = (
                len(vals), len(vals) - len(present), sum(1 for v in present if v.strip(" ") == ""),
                sum(1 for v in present if v in tokens), sum(1 for v in present if v != v.strip(" ")), len(set(present)),
            )
    assert got == want
