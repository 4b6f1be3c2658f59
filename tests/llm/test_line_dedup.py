from itertools import combinations

from seatwise.llm.line_dedup import remove_boilerplate
from tests.llm.conftest import ENGLISH, sentence

SCHEMA = "doc_id long, text string, source string, removed_lines string"


def test_lines_on_many_sites_go_but_once(spark):
    rows = [(i, f"own {i}\n\n shared by all \nshared by {i % 7}" + "\nnearly" * (i % 10 < 9), f"s{i % 10}", "old")
            for i in range(40)]
    found = {r.doc_id: r for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=10).collect()}
    assert found[0].text == rows[0][1] and found[0].removed_lines == 0
    # "shared by 0..6" stand on few sites each, "nearly" on nine.
    for i in range(1, 40):
        assert found[i].text == rows[i][1].replace("\n shared by all ", "") and found[i].removed_lines == 1


def test_estimates_do_not_change_the_result(spark):
    """Lines on 1 to 60 sites: exactly those on 20 or more are removed."""
    rows = [(site * 100 + n, f"line {n}", f"s{site}", None) for n in range(1, 61) for site in range(n)]
    found = remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=20).where("removed_lines > 0").collect()
    assert {r.doc_id for r in found} == {site * 100 + n for n in range(20, 61) for site in range(1, n)}


def test_long_passages_go_from_few_sites(spark):
    """Made-up passages of 60 words, most of their copies on one busy site."""
    passages = {name: sentence(ENGLISH, seed, 60) for seed, name in enumerate(("three", "two"))}
    sites = {"three": ["busy"] * 12 + ["a", "b", "b"], "two": ["busy"] * 14 + ["a"]}
    rows = [(100 * k + i, f"own {k} {i}\n{passages[name]}\nshort {name}", site, None)
            for k, name in enumerate(passages) for i, site in enumerate(sites[name])]
    found = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [i for i, text in found.items() if passages["three"] in text] == [0]
    assert all(found[i] == f"own 0 {i}\nshort three" for i in range(1, 15))
    assert all(found[100 + i] == rows[15 + i][1] for i in range(15))


def test_few_sites_are_counted_exactly(spark):
    """Long lines on three sites are found whichever sites these are."""
    sites = [f"s{i}" for i in range(30)]
    rows = [(1000 * n + k, f"line {n} " + "x" * 60, site, None)
            for n, trio in enumerate(combinations(sites, 3)) for k, site in enumerate(trio)]
    found = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).where("removed_lines = 1")
    assert found.count() == len(rows) * 2 // 3


def test_odd_rows(odd_documents, no_documents):
    same = remove_boilerplate(odd_documents, min_sites=3, counter=None)
    assert same.columns == odd_documents.columns and same.exceptAll(odd_documents).count() == 0
    assert same.count() == odd_documents.count()
    assert remove_boilerplate(no_documents).count() == 0
