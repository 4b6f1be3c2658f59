import random

from pyspark.sql import functions as F

from seatwise.llm.url_filter import _may_be_listed, bloom_filter, judge_urls


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fit = [r for r in rules if (f".{host}".endswith("." + r[0].partition("/")[0])
                                and path.startswith("/" + r[0].partition("/")[2]))]
    best = max(fit, key=lambda r: (len(r[0]), r[0]), default=(None, "allow"))
    return host, path, *best


def test_equals_plain_matching(spark):
    rng = random.Random(3)
    hosts = ["example.org", "EN.example.org", "org", "a.b.test", "b.test", "xb.test", "Ümlaut.test"]
    paths = ["", "/", "/en/1", "/en/12?x=/de", "/de/#a/b", "/de/x/y", "?q"]
    urls = [f"https://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no scheme/en", "://", "a://b://c/d"]
    rules = [("org/", "allow"), ("example.org/en/1", "block"), ("b.test/de/", "block"), ("b.test/de/x", "allow"), ("test/", "block")]
    pages = spark.createDataFrame([(i, u, "old", "old") for i, u in enumerate(urls)], "page_id int, url string, found string, verdict string")
    for r in judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"), blocks=8).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id], rules) and r.found == "old"


def test_filter_keeps_all_listed_and_few_others(spark):
    urls = spark.range(4000).select(F.concat(F.lit("site"), "id", F.lit(".test/")).alias("url"))
    bits = bloom_filter(urls.where("id < 2000"), "url", 256)
    found = urls.withColumn("bits", bits.scalar()).where(_may_be_listed(F.col("url"), F.col("bits"), 256))
    assert 2000 <= found.count() < 2060


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.test/")], "page_id int, url string")
    rules = spark.createDataFrame([], "rule string, verdict string")
    assert [r.verdict for r in judge_urls(pages, rules, otherwise="block").collect()] == ["block"]
    assert judge_urls(pages.where("page_id > 1"), rules).count() == 0
