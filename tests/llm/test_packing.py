from collections import defaultdict
from types import SimpleNamespace

import numpy as np
from tokenizers import Tokenizer

from seatwise.llm.packing import SumOfSquaresPacker, WordTokens, pack_documents, tokenizer_path
from tests.llm.conftest import ENGLISH, sentence, table


def test_pieces_hold_every_token_once(spark, odd_documents):
    docs = table(spark, [sentence(ENGLISH, i, 30 * i + 1) for i in range(40)]).union(
        odd_documents.where("doc_id not in (5) or doc_id is null").selectExpr("doc_id + 1000", "text", "lang", "source",
                                                                             "n_chars", "score", "component_id"))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = pack_documents(docs, tokenizer_path(), size=256).collect()
    ids, filled = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.tokens, "<u4").tolist()
        filled[p.sequence_id].append((p.offset, p.length))
        assert p.length * 4 == len(p.tokens)
    for row in docs.collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert [t for _, part in sorted(ids[row.doc_id].items()) for t in part] == want
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end.bit_count() == 1


def test_unusual_words_match_the_tokenizer():
    words, tokenizer = WordTokens(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    for text in ["Straße, ΟΔΟΣ. İstanbul\tJ̌ x́. ...,", "A.b,c.. don't  I'LL\r\n<|endoftext|>", " É, é. 3.5, №"]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_only_unusual_words_take_all_steps_of_the_tokenizer(monkeypatch):
    words, asked = WordTokens(tokenizer_path()), []
    whole = words.tokenizer
    monkeypatch.setattr(words, "tokenizer", SimpleNamespace(
        encode_batch_fast=lambda texts, **how: asked.extend(texts) or whole.encode_batch_fast(texts, **how)))
    text = "Plain words... plain, WORDS%%% über"
    assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sorted(asked) == ["%%%", ",", "...", "über"]


def test_placement_has_the_least_sum_of_squares():
    packer, rng = SumOfSquaresPacker(12, lambda window: None), np.random.default_rng(2)
    for i, length in enumerate(rng.integers(1, 12, 300).tolist()):
        before = packer.count[:12].copy()
        options = []
        for level in range(0, 13 - length):
            if level == 0 or before[level]:
                after = before.copy()
                after[level] -= level > 0
                if level + length < 12:
                    after[level + length] += 1
                options.append(int((after ** 2).sum()))
        packer.add(i, b"\0" * 4 * length)
        assert int((packer.count[1:12] ** 2).sum()) == min(options)


def test_empty_table(no_documents):
    assert pack_documents(no_documents, tokenizer_path()).count() == 0
