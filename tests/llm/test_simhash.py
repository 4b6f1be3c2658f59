import random

import numpy as np
import xxhash

from seatwise.llm import simhash as own
from seatwise.llm.common import components
from tests.llm.conftest import ENGLISH, sentence, table


def plain_groups(pairs, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_by_hand():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d a")]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert own.fingerprint("A b\tC\n\nd a", 3) == want
    assert own.fingerprint("one Two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert own.fingerprint(None, 3) == own.fingerprint(" \n", 3) == 0


def test_components_equal_plain_search(spark):
    rng = random.Random(8)
    links = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(170)] + [(i, i + 1) for i in range(300, 340)]
    want = plain_groups(links, {n for link in links for n in link})
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if any(n in link and link[0] != link[1] for link in links)}


def test_links_find_all_close_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(own, "GROUP_ROWS", 20)  # so that groups are split
    rng = np.random.default_rng(6)
    centres = rng.integers(0, 2**64, 30, np.uint64)
    prints = {int(c) for c in centres}
    for c in centres:
        for _ in range(12):
            for bit in rng.integers(0, 64, rng.integers(1, 5)):
                c ^= np.uint64(1) << np.uint64(bit)
            prints.add(int(c))
    array = np.array(sorted(prints), np.uint64)
    signed = array.view(np.int64).tolist()
    close = np.argwhere(np.bitwise_count(array[:, None] ^ array[None, :]) <= 3)
    want = plain_groups([(signed[a], signed[b]) for a, b in close], signed)
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    found = own.fingerprint_links(frame, 3).collect()
    assert all((r.a ^ r.b).__and__(2**64 - 1).bit_count() <= 3 for r in found)
    assert plain_groups([(r.a, r.b) for r in found], signed) == want


def test_one_document_of_a_group_stays(spark, odd_documents, no_documents):
    text = sentence(ENGLISH, 5, 400)
    docs = table(spark, [text, sentence(ENGLISH, 6, 400), text, text.upper()])
    assert {r.doc_id for r in own.drop_near_duplicates(docs, 3, 3).collect()} == {0, 1}
    assert own.drop_near_duplicates(docs, 3, 3).columns == docs.columns
    kept = own.drop_near_duplicates(odd_documents, 3, 3)
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect() if r.doc_id) == [
        (False, n) for n in (1, 4, 5, 5, 6, 8, 9)]
    assert kept.where("doc_id is null").count() == 1
    assert own.near_duplicates(odd_documents, 3, 3).count() == odd_documents.count()
    assert own.near_duplicates(no_documents, 3, 3).count() == 0
