"""What the crawl loses per district, the stored table of current listings, and comparable rents."""

import json

import pytest
from pyspark.sql import functions as F

from rentlens.operators import comparables, upkeep
from rentlens.operators import extract as E


def test_coverage_counts_each_step_of_the_crawl(spark):
    # Made-up responses: a broken page, a page fetched twice, and listings lost at each step.
    page = lambda ids, total: json.dumps({"properties": [{"id": i} for i in ids], "resultCount": total})
    pages = [(1, " ab1 ", 0, 10, page([1, 2, 2, None], "7")), (1, " ab1 ", 0, 10, page([1, 2, 2, None], "7")),
             (2, "AB1", 25, 11, page([2, 3], 9)), (3, "AB1", 50, 12, '{"properties": ['), (4, "AB1", 30, 9, page([4], "x")),
             (5, "CD2", 0, 10, page([1], "1,200")), (6, "EF3", 0, 10, '{"resultCount": "5"}'),
             (7, "GH4", 75, 10, '\n{"properties": [], "resultCount": NaN}'), (8, "GH4", 75, 9, page([], "5"))]
    pages = spark.createDataFrame(pages, "page_id long, outcode string, page_index int, fetched_at long, body string")
    summary = '<div class="ds-summary"><div>nice</div></div>'
    details = spark.createDataFrame([(1, summary), (1, "x"), (2, "x"), (3, summary), (9, summary)], "id long, html string")
    stored = spark.createDataFrame([(3,), (3,), (1,), (8,)], "id long")
    codes = spark.createDataFrame([("AB1", "1"), ("ZZ9", "2")], "outcode string, location_code string")
    found = {r[0]: tuple(r)[1:] for r in E.crawl_coverage(codes, pages, details, stored).collect()}
    assert found == {"AB1": (2, 9, 4, 2, 2), "CD2": (3, None, 1, 1, 1), "EF3": (4, None, 0, 0, 0),
                     "GH4": (3, None, 0, 0, 0), "ZZ9": (4, None, 0, 0, 0)}


DOCS = ("id long, extraction_timestamp double, bedrooms int, bathrooms int, "
        "price struct<amount: double, frequency: string>")


def test_kept_table_writes_touched_buckets_only(spark, tmp_path):
    day = 86400.0
    docs = [(i, 10.0 + i, 1, 1, (100.0, "monthly")) for i in range(40)]
    docs += [(7, day + 5, 2, 1, (50.0, "monthly")), (7, day + 5, 2, 1, (50.0, "monthly")), (99, 3 * day, None, 1, None)]
    docs = spark.createDataFrame(docs, DOCS)
    daily, once = str(tmp_path / "daily"), str(tmp_path / "once")
    written = [upkeep.merge_new_documents(spark, docs, daily, f"1970-01-0{d} 00:00:00", 8) for d in (2, 3, 3, 2, 4, 5)]
    assert written[0] == 8 and written[1:] == [1, 0, 0, 1, 0]
    upkeep.merge_new_documents(spark, docs, once, "1970-01-05 00:00:00", 3)
    tables = [{r["id"]: r.asDict() for r in upkeep.current_table(spark, t).collect()} for t in (daily, once)]
    dates = [{i: r.pop("written_at").day for i, r in t.items()} for t in tables]
    assert tables[0] == tables[1] and len(tables[0]) == 41
    assert (dates[0][7], dates[0][8], dates[0][99]) == (3, 2, 4)
    assert tables[0][7] == {"id": 7, "bedrooms": 2, "bathrooms": 1, "annual_rent": 600.0, "first_annual_rent": 1200.0,
                            "first_stored": 17.0, "last_stored": day + 5, "n_documents": 2}


def test_an_unfinished_run_leaves_the_kept_table_alone(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, 5.0, 1, 1, (1.0, "monthly")), (1, 90000.0, 2, 1, (2.0, "monthly"))], DOCS)
    table = str(tmp_path / "kept")
    upkeep.merge_new_documents(spark, docs, table, "1970-01-02 00:00:00")
    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("lost")
        # The rows are written by then, but not yet the lines that make the run count.
        broken.setattr(type(spark), "createDataFrame", fail)
        with pytest.raises(OSError):
            upkeep.merge_new_documents(spark, docs, table, "1970-01-03 00:00:00")
    assert len(list((tmp_path / "kept" / "rows").iterdir())) == 2
    assert upkeep.current_table(spark, table).first()["n_documents"] == 1
    upkeep.merge_new_documents(spark, docs, table, "1970-01-03 00:00:00")
    assert upkeep.current_table(spark, table).first()["n_documents"] == 2


def test_comparables_in_one_tower_and_far_away(spark):
    # Thirty flats at one place, one house far off, and a size that nobody else has.
    rows = [(i, 2, 51.0, 0.0, float(i)) for i in range(30)] + [(100, 2, -40.0, 170.0, 5.0), (200, 9, 51.0, 0.0, 5.0)]
    rows = spark.createDataFrame(rows, "id long, bedrooms int, latitude double, longitude double, monthly_rent double")
    found = {r["id"]: r for r in comparables.comparable_rents(rows, 3).collect()}
    assert len(found) == 32
    assert (found[0]["comparable_rent"], found[1]["comparable_rent"], found[29]["comparable_rent"]) == (2.0, 2.0, 1.0)
    assert found[29]["radius_m"] == 0.0 and found[29]["gap_pct"] == pytest.approx(2800.0)
    assert found[100]["comparable_rent"] == 1.0 and found[100]["radius_m"] > 1e7
    assert tuple(found[200])[3:] == (0, None, None, None)
    four = {r["id"]: r for r in comparables.comparable_rents(rows.filter(F.col("id") < 3), 4).collect()}
    assert [four[i]["n_comparables"] for i in range(3)] == [2, 2, 2] and four[0]["comparable_rent"] == 1.5
