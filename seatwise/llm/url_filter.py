"""Allow or block pages by a list of canonical URLs.

Listed hosts cover their subdomains and listed paths everything below them, so
a page's URL is looked up under each of its parent hosts and leading paths. A
blocked Bloom filter of the listed URLs lets few of these look-ups through, and
an exact hash join with the list removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from seatwise.llm.common import free_name
from seatwise.sources.tables import read_table

WORDS = 4     # 64-bit words in a block of the filter; a URL sets one bit in each
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PAGE_RULES_SQL = """
SELECT * FROM VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'),
                     ('com/fr/', 'allow'), ('com/de/', 'block') AS rules(rule, verdict)
"""


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from the host's end up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _bit(url: Column, word: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(url, F.lit("bits")), 6 * word).bitwiseAND(F.lit(63)).cast("int")


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def bloom_filter(urls: DataFrame, column: str, blocks: int) -> DataFrame:
    """One row with an array of ``blocks`` x ``WORDS`` longs: the blocked Bloom filter of a column.

    All bits of a URL lie in one block. The size depends on ``blocks`` alone;
    16 listed URLs or fewer to a block keep false hits rare.
    """
    url = F.col(column)
    words = [F.bit_or(F.col("bits")[i]).alias(f"w{i}") for i in range(WORDS)]
    set_bits = urls.select(_block(url, blocks).alias("block"), F.array(
        *(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(url, i)) for i in range(WORDS))).alias("bits"))
    filled = urls.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(
        set_bits.groupBy("block").agg(*words), "block", "left")
    ordered = F.array_sort(F.collect_list(F.struct("block", F.array(
        *(F.coalesce(f"w{i}", F.lit(0).cast("long")) for i in range(WORDS))).alias("words"))))
    return filled.agg(F.flatten(F.transform(ordered, lambda x: x["words"])).alias("bits"))


def _may_be_listed(url: Column, bits: Column, blocks: int) -> Column:
    found = F.lit(True)
    for i in range(WORDS):
        word = F.get(bits, _block(url, blocks) * WORDS + i)
        found = found & (F.call_function("getbit", word, _bit(url, i)) == 1)
    return found


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", blocks: int = 4096) -> DataFrame:
    """``pages`` with the host, path, longest fitting rule and verdict of each ``url``.

    ``rules`` (rule, verdict) lists canonical URLs without scheme, such as
    ``example.org/es/``. A rule fits its host and all subdomains if the path
    begins with the rule's; the longest wins. Pages that no rule fits, those with a null or
    malformed URL included, get a null rule and the verdict ``otherwise``. Of
    equal rules the smallest verdict holds. Columns of ``pages`` named host,
    path, rule or verdict are replaced; others stay.
    """
    listed = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    path_length = F.length("rule") - F.length(F.substring_index("rule", "/", 1))
    facts = bloom_filter(listed, "rule", blocks)
    lengths = listed.agg(F.sort_array(F.collect_set(path_length)).alias("lengths"))
    urls = (pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct()
            .withColumns({"bits": facts.scalar(), "lengths": lengths.scalar()}))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    leading = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.left(F.col("path"), n))
    looked_up = F.flatten(F.transform(parents, lambda h: F.transform(leading, lambda p: F.concat(h, p))))
    possible = urls.select("host", "path", F.explode(F.filter(
        looked_up, lambda u: _may_be_listed(u, F.col("bits"), blocks))).alias("rule"))
    fitting = (possible.join(listed, "rule").groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("found")))
    found, host, path = (free_name(pages, n) for n in ("found", "found_host", "found_path"))
    fitting = fitting.select(F.col("host").alias(host), F.col("path").alias(path), F.col("found").alias(found))
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    return (judged.join(fitting, (judged["host"] == fitting[host]) & (judged["path"] == fitting[path]), "left")
            .withColumns({"rule": F.col(f"{found}.rule"),
                          "verdict": F.coalesce(F.col(f"{found}.verdict"), F.lit(otherwise))})
            .drop(found, host, path))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL under a small set of host and language rules."""
    return judge_urls(read_table(spark, base, "pages").select("page_id", "url"), spark.sql(PAGE_RULES_SQL)).select(
        "page_id", "host", "path", "rule", "verdict")
