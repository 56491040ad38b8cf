from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from costscope.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, body string, outcome string"
START = dt.datetime(2026, 1, 1)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_agrees_with_looking_back_over_every_record(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        url = rng.choice(["http://a.example/x", "https://www.A.example/x/#top", "http://b.example/", None])
        at = START + dt.timedelta(minutes=rng.randrange(2000)) if rng.random() > 0.02 else None
        full = rng.random() < 0.1
        headers = {"etag": rng.choice(["1", "W/1", "2"]), "date": str(i), "content-type": "t" if full else "304"}
        rows.append((i, url, at, 200 if full else 304, headers, f"body {i}" if full else None))
    pages = {"http://a.example/x": 1, "https://www.A.example/x/#top": 1, "http://b.example/": 2}
    for row in resolve_revisits(table(spark, rows)).collect():
        earlier = [r for r in rows if r[3] == 200 and r[2] and row.captured_at and r[2] < row.captured_at and r[1] and pages[r[1]] == pages.get(row.url)]
        last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert row.original_id == (last[0] if last else None)
        own = rows[row.record_id][4]
        agree = last and last[4]["etag"].removeprefix("W/") == own["etag"].removeprefix("W/")
        assert row.outcome == ("missing" if not last else "resolved" if agree else "changed")
        assert row.body == (last[5] if agree else None)
        assert row.headers == (own | {"content-type": "t"} if agree else own)


def test_canonical_urls(spark):
    urls = ["HTTP://www.Ex.com:80/A?b=/#c", "ex.com/A?b=", "https://ex.com", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url()).collect()
    assert [r[0] for r in rows] == ["ex.com/A?b=", "ex.com/A?b=", "ex.com", "", None]


def test_null_headers_and_no_records(spark):
    rows = table(spark, [(1, "http://a/", START, 200, None, "b"), (2, "http://a/", START + dt.timedelta(1), 304, None, None)])
    (row,) = resolve_revisits(rows).collect()
    assert (row.original_id, row.outcome, row.headers, row.body) == (1, "resolved", {}, "b")
    assert resolve_revisits(rows.where(F.lit(False))).count() == 0
