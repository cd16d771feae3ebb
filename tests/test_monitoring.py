import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from strata.jobs import ingest, models, monitoring


def test_delivery_freshness(spark, sf0001):
    now = datetime.fromisoformat("2026-06-01T00:00:00+00:00").timestamp()
    counts = Counter(r["load_id"] for r in ingest.valid(spark, sf0001).select("load_id").collect())
    latest = {}
    for r in spark.read.parquet(f"{sf0001}/deliveries.parquet").collect():
        at = r["delivered_at"].timestamp()
        if at <= now:
            latest[r["dataset"]] = max(latest.get(r["dataset"], (0, 0)), (at, r["load_id"]))
    got = monitoring.delivery_freshness(spark, sf0001, "2026-06-01T00:00:00Z").collect()
    assert {r["dataset"]: (r["load_id"], r["valid_records"]) for r in got} == {d: (n, counts[n]) for d, (_, n) in latest.items()}
    assert all(math.isclose(r["hours_since"], (now - latest[r["dataset"]][0]) / 3600) for r in got)


def test_salary_outliers(spark, sf0001):
    rows = ingest.valid(spark, sf0001).select("load_id", "dataset", "line_no", "id", "salary").collect()
    usable = defaultdict(list)
    for r in rows:
        if r["salary"] is not None and not math.isnan(r["salary"]):
            usable[r["dataset"]].append(r["salary"])
    want = Counter()
    for r in rows:
        s, known = r["salary"], sorted(usable[r["dataset"]])
        q1, q3 = known[math.ceil(len(known) / 4) - 1], known[math.ceil(3 * len(known) / 4) - 1]
        if s is None or q1 - 3 * (q3 - q1) <= s <= q3 + 3 * (q3 - q1) and s >= 0:
            continue
        want[r["load_id"], r["line_no"], r["id"], "nan" if math.isnan(s) else "negative" if s < 0 else "range"] += 1
    got = monitoring.salary_outliers_by_delivery(spark, sf0001).collect()
    assert Counter((r["load_id"], r["line_no"], r["id"], r["reason"]) for r in got) == want
    sizes, broken = Counter(r["load_id"] for r in rows), Counter(r["load_id"] for r in got)
    assert all((r["delivery_records"], r["delivery_outliers"]) == (sizes[r["load_id"]], broken[r["load_id"]]) for r in got)
