"""Versions of stored models, and search pages with white space before the body."""

from concurrent.futures import ThreadPoolExecutor

from rentlens.operators import extract as E
from rentlens.session import work_dir


def test_bodies_may_begin_with_any_white_space(spark):
    bodies = ["\n\t {\"properties\": [{\"id\": 7}]}", "{\"properties\": []}", "\n[1]", "\t{\"properties\": [", "x"]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    found = {r["page_id"]: r["parsed"] for r in E.parse_search_pages(pages).collect()}
    assert [found[i] is not None for i in range(5)] == [True, True, False, False, False]
    assert found[0]["properties"][0]["id"] == 7
