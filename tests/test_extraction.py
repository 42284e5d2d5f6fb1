"""Stored pages with mistyped fields and unclosed tags, and the grid join at odd coordinates."""

from pyspark.sql import functions as F

from rentlens.operators import extract as E
from rentlens.operators import spatial as S
from rentlens.operators import walkscore as W
from rentlens.sources.html import parse_detail


def _listings(spark, body):
    pages = spark.createDataFrame([(1, body)], "page_id long, body string").withColumn("fetched_at", F.lit(None))
    return E.search_listing_rows(E.explode_search_results(E.parse_search_pages(pages)), "u/").orderBy("pos").collect()


def test_mistyped_fields_cost_only_themselves(spark):
    # Made-up search response for the test.
    rows = _listings(spark, '{"properties": [{"id": 1, "bedrooms": "2", "price": {"amount": NaN, "frequency": "weekly"}},'
                            ' {"id": 2, "bedrooms": 2.0, "bathrooms": 1.5, "price": "ask"},'
                            ' {"id": 9007199254740993, "bedrooms": 3, "location": [], "price": {"amount": "950"}}]}')
    assert [(r["id"], r["bedrooms"], r["bathrooms"], r["price_amount"]) for r in rows] == [
        (1, 2, None, None), (2, 2, None, None), (9007199254740993, 3, None, 950.0)]
    assert rows[0]["price_frequency"] == "weekly"


def test_only_bad_syntax_makes_a_page_unreadable(spark):
    bodies = ['{"properties": [{"id": 1}', "", None, "[1]", '{"properties": 5}', '{"other": 1}', '{"properties": []}']
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    parsed = {r["page_id"]: r["parsed"] is not None for r in E.parse_search_pages(pages).collect()}
    assert [parsed[i] for i in range(len(bodies))] == [False, False, False, False, True, True, True]
    assert all(_listings(spark, b) == [] for b in bodies)


def test_unclosed_list_items():
    html = '<ul class="f"><li>A<li>B <b>b</b><li>C<ul><li>x<li>y</ul></ul><div class="s"><div>text</div></div>'
    assert parse_detail(html, "f", "s") == (["A", "B b", "Cxy"], "text")


def test_far_points_leave_other_cells_alone(spark):
    pois = spark.createDataFrame([(i, 51.5, -0.1 + i * 0.01) for i in range(50)],
                                 "poi_id long, poi_lat double, poi_lon double")
    near = [(1, 51.5, -0.1), (2, 51.5, 179.99)]
    odd = [(3, 90.0, 0.0), (4, 1e9, -1e9), (5, -90.0, 10.0)]
    points = spark.createDataFrame(near + odd, "pid long, lat double, lon double")
    got = S.radius_join(points, pois, 2000.0).groupBy("pid").count().collect()
    assert {r["pid"]: r["count"] for r in got} == {1: 3}


def test_pairs_across_the_pole_and_the_date_line(spark):
    pois = spark.createDataFrame([(1, 89.999, 180.0), (2, 10.0, -179.999)], "poi_id long, poi_lat double, poi_lon double")
    points = spark.createDataFrame([(1, 89.999, 0.0), (2, 10.0, 179.999)], "pid long, lat double, lon double")
    assert sorted((r["pid"], r["poi_id"]) for r in S.radius_join(points, pois, 1000.0).collect()) == [(1, 1), (2, 2)]


def test_a_point_off_the_globe_is_scored_zero(spark):
    # Made-up shop beside the first point.
    pois = spark.createDataFrame([(1, "r", "grocery", 51.5, 0.0)],
                                 "poi_id long, region string, category string, poi_lat double, poi_lon double")
    points = spark.createDataFrame([(51.5, 0.0), (1e9, 0.0)], "lat double, lon double")
    got = {r["lat"]: r["walk_score"] for r in W.score_points(points, pois).collect()}
    assert got[1e9] == 0.0 and got[51.5] > 20
