"""URL tags: the lowest hit's URL found through the tag equals the one found from the text."""

from pyspark.sql import functions as F

from shoplens.operators import pages
from shoplens.operators.pages import HIT, SESSION, URL, entry_tags, with_url
from shoplens.sources.tables import load_shop
from tests.conftest import tables_dir


def _both_ways(hits):
    direct = hits.groupBy(SESSION).agg(F.min_by(URL, HIT).alias("first_url"))
    tagged = with_url(entry_tags(hits), "first_url", hits)
    return sorted(direct.collect()), sorted(tagged.select(SESSION, "first_url").collect())


def test_made_up_hits_with_null_urls(spark):
    # Made-up hits: a NULL URL as the first hit, a visit with a single hit, and repeated URLs.
    rows = [(1, 10, None), (1, 11, "/a"), (2, 20, "/b"), (3, 31, "/a"), (3, 30, "/b"), (3, 32, "/a")]
    hits = spark.createDataFrame(rows, f"{SESSION} long, {HIT} long, {URL} string")
    direct, tagged = _both_ways(hits)
    assert direct == tagged
    assert dict(tagged) == {1: None, 2: "/b", 3: "/b"}


def test_urls_that_share_one_tag_stay_apart(spark, monkeypatch):
    # Made-up hits; the first tag is the same for every URL.
    monkeypatch.setattr(pages, "url_tags", lambda: [F.lit(7).cast("long"), F.xxhash64(F.col(URL))])
    hits = spark.createDataFrame([(1, 10, "/a"), (2, 20, "/b"), (3, 30, "/b")], f"{SESSION} long, {HIT} long, {URL} string")
    direct, tagged = _both_ways(hits)
    assert direct == tagged and len(tagged) == 3


def test_odd_tables(spark):
    direct, tagged = _both_ways(load_shop(spark, tables_dir("odd")).pageviews)
    assert direct == tagged and len(direct) > 0
