"""Pack tokenized documents into training sequences of a fixed length.

Sum-of-squares online packing: a level array counts the partly filled windows
at each fill level, and every document goes where it leaves the smallest sum of
squared counts, which keeps windows of many levels open for documents to come.
Each task packs the documents of its own partition, so nothing is shuffled.
"""

from __future__ import annotations

import os
import string
import sys
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise.llm.common import documents, kept_by_worker

MOST_OPEN = 2000      # open windows a task holds before it fills them up
RECENT_WORDS = 400_000  # words in each of the two generations that a worker keeps
SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
TOKEN_BYTES = 4
MARKS = string.punctuation.replace("'", "")   # an apostrophe may belong to the letters after it


class WordTokens(dict):
    """The token ids of a word as little-endian 32-bit numbers, encoded when a word is first asked for.

    For tokenizers that read lower case, part words at white space and at the
    end of a run of letters, and leave no token for white space. A word
    of letters and closing marks is put together from the two. Words of a to z
    go straight to the model if the steps before it leave them as they are.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.older: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        before, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = string.ascii_lowercase
        self.model = self.tokenizer.model if (before is None or before.normalize_str(letters) == letters) and (
            cut is None or cut.pre_tokenize_str(letters) == [(letters, (0, len(letters)))]) else None

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            self[word] = tokens = self.older[word]
            return tokens
        letters = word.rstrip(MARKS)
        small = letters.lower()
        if letters.isalpha() and small.isalpha() and "Σ" not in letters and small != word:
            tokens = self[small] + self[word[len(letters):]]
        else:
            tokens = self._encode(word)
        self[word] = tokens
        return tokens

    def _encode(self, word: str) -> bytes:
        if self.model and word.isascii() and word.isalpha():
            found = array("I", [token.id for token in self.model.tokenize(word)])
        else:
            found = array("I", self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > RECENT_WORDS:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class SumOfSquaresPacker:
    """Places pieces (doc_id, start, tokens, doc_tokens) into windows of ``size`` tokens.

    ``emit`` takes every finished window, a list of pieces.
    """

    def __init__(self, size: int, emit):
        self.size, self.emit = size, emit
        self.count = np.zeros(size + 1, np.int64)                # windows at each level
        self.windows: list[list[list]] = [[] for _ in range(size)]
        self.open = 0

    def add(self, doc_id, tokens: bytes) -> None:
        total = len(tokens) // TOKEN_BYTES
        whole = total - total % self.size
        for start in range(0, whole, self.size):
            self.emit([(doc_id, start, tokens[start * TOKEN_BYTES:(start + self.size) * TOKEN_BYTES], total)])
        if whole < total:
            self._place((doc_id, whole, tokens[whole * TOKEN_BYTES:], total), total - whole)
        if self.open > MOST_OPEN:
            self._fill_up()

    def _place(self, piece: tuple, length: int) -> None:
        """Put the piece on the level where the sum of squared counts grows least."""
        filled = np.flatnonzero(self.count[:self.size - length + 1])
        growth = 2 * (self.count[filled + length] - self.count[filled]) + 2 - (filled + length == self.size)
        best = int(growth[::-1].argmin()) if len(filled) else 0    # of equal levels the fullest
        # A new window adds to a level and leaves none.
        level = int(filled[::-1][best]) if len(filled) and growth[::-1][best] <= 2 * self.count[length] + 1 else 0
        if level:
            window = self.windows[level].pop()
            self.count[level] -= 1
            self.open -= 1
        else:
            window = []
        window.append(piece)
        self._put(window, level + length)

    def _put(self, window: list, level: int) -> None:
        if level == self.size:
            self.emit(window)
        elif level:
            self.windows[level].append(window)
            self.count[level] += 1
            self.open += 1

    def _fill_up(self) -> None:
        """Fill the fullest windows with pieces cut from the emptiest, until at most one is open."""
        waiting = deque((level, w) for level, own in enumerate(self.windows) for w in own)
        self.windows, self.open = [[] for _ in range(self.size)], 0
        self.count[:] = 0
        while len(waiting) > 1:
            level, window = waiting.pop()
            while level < self.size and waiting:
                left, source = waiting.popleft()
                while source and level < self.size:
                    piece, rest = _cut(source.pop(), self.size - level)
                    window.append(piece)
                    moved = len(piece[2]) // TOKEN_BYTES
                    level, left = level + moved, left - moved
                    if rest:
                        source.append(rest)
                if source:
                    waiting.appendleft((left, source))
            if level < self.size:
                waiting.append((level, window))
            else:
                self.emit(window)
        for level, window in waiting:
            self._put(window, level)

    def finish(self) -> None:
        """Close all windows; the last is cut at powers of two, which need no padding."""
        self._fill_up()
        for level, own in enumerate(self.windows):
            for window in own:
                while level:
                    part, room = [], 1 << (level.bit_length() - 1)
                    level -= room
                    while room:
                        piece, rest = _cut(window.pop(), room)
                        part.append(piece)
                        room -= len(piece[2]) // TOKEN_BYTES
                        if rest:
                            window.append(rest)
                    self.emit(part)


def _cut(piece: tuple, room: int) -> tuple[tuple, tuple | None]:
    """The first ``room`` tokens of a piece, and what is left."""
    doc_id, start, tokens, total = piece
    first, rest = tokens[:room * TOKEN_BYTES], tokens[room * TOKEN_BYTES:]
    return (doc_id, start, first, total), (doc_id, start + room, rest, total) if rest else None


def _pack(size: int, tokenizer: str, end_id: int):
    schema = pa.schema([(n, pa.binary() if n == "tokens" else pa.int64())
                        for n in ("doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, rows, end = kept_by_worker(WordTokens, tokenizer), [], np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33

        def emit(window: list) -> None:
            nonlocal sequence
            at = 0
            for doc_id, start, tokens, total in window:
                length = len(tokens) // TOKEN_BYTES
                rows.append((doc_id, start, length, tokens, total, sequence, at))
                at += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows.clear()
            return out

        packer = SumOfSquaresPacker(size, emit)
        for batch in batches:
            for i in range(0, batch.num_rows, 250):
                some = batch.slice(i, 250)
                for doc_id, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    packer.add(doc_id, words.encode(text or "") + end)
                if rows:
                    yield flush()
        packer.finish()
        if rows:
            yield flush()
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of packed sequences: doc_id, start, length, tokens, doc_tokens, sequence_id, offset.

    Each document's token ids, closed by ``end_id``, lie in one or more pieces;
    ``tokens`` holds a piece's ids as little-endian unsigned 32-bit numbers.
    Documents longer than a sequence are cut; a few more are cut to fill the
    windows left open at the end of a task. A null text counts as empty and
    keeps its end id. Only ``doc_id`` and ``text`` are read. ``tokenizer`` is
    the path of a tokenizer file that every executor can read.

    Sequence numbers depend on the partition a document lies in, so ``docs``
    should come from stored files rather than from a shuffle that may be redone.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(size, tokenizer, end_id), SCHEMA)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum for each piece."""
    pieces = pack_documents(documents(spark, base), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
