import os
import random

from seatwise.llm import sharding as own
from tests.llm.conftest import ENGLISH, sentence, table


def test_best_fit_equals_plain_search():
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(3000)]
    rooms, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fit = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if not fit:
            rooms.append(100)
        shard = min(fit)[1] if fit else len(rooms) - 1
        rooms[shard] -= sizes[i]
        want[i] = shard
    assert own.best_fit_decreasing(sizes, 100) == [want[i] for i in range(len(sizes))]


def test_shards_are_even_and_keep_equal_texts(spark):
    texts = [sentence(ENGLISH, i // 2, 5 + i % 60) if i % 5 else "same text" for i in range(600)]
    rows = own.assign_shards(table(spark, texts), 7).collect()
    filled = [[r for r in rows if r.shard == s] for s in range(7)]
    sizes = [sum(r.size for r in f) for f in filled]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 7
    assert all(sorted(r.slot for r in f) == list(range(len(f))) for f in filled)
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.key], set()).add(r.shard)
    assert all(len(s) == 1 for s in homes.values())


def test_a_group_larger_than_a_shard_is_parted(spark):
    rows = own.assign_shards(table(spark, ["copy " * 20] * 300 + ["rare"] * 10), 5).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert len(rows) == 310 and max(sizes) < 1.5 * sum(sizes) / 5 and min(sizes) > 0.5 * sum(sizes) / 5


def test_a_text_above_a_fair_share_leaves_the_other_shards_even(spark):
    """One long text among 400 short ones; without care it sets the size of every shard."""
    texts = [sentence(ENGLISH, 1, 4000)] + [sentence(ENGLISH, i, 20) for i in range(2, 402)]
    rows = own.assign_shards(table(spark, texts), 10).collect()
    sizes = sorted(sum(r.size for r in rows if r.shard == s) for s in range(10))
    assert sizes[0] > 0.9 * sizes[8] and sizes[9] > 2 * sizes[8]


def test_few_items_fill_every_shard():
    assert len(set(own.even_shards([10] * 41, 40))) == 40
    assert len(set(own.even_shards([5, 3, 3], 8))) == 3 and own.even_shards([], 3) == []


def test_contract_of_the_job(spark, data_root):
    """On the smallest sample every one of the 40 shards is used and filled evenly."""
    rows = own.document_shards(spark, os.path.join(data_root, "sf0.001")).collect()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(40)]
    largest = max(r.size for r in rows)
    assert min(sizes) > 0 and max(sizes) - min(sizes) <= largest


def test_odd_rows(odd_documents, no_documents):
    rows = own.assign_shards(odd_documents, 3).collect()
    assert len(rows) == odd_documents.count()
    assert {(r.size, r.text_crc32) for r in rows if r.key == 1} == {(16, None)}
    assert own.assign_shards(no_documents, 3).count() == 0
