"""Packing of tokenised documents into fixed-length training sequences.

Documents longer than a sequence fill whole sequences first.  The remaining pieces are
packed by minimum bin slack: the longest piece opens a sequence, and a subset-sum
dynamic programme over the other lengths picks the set that fills it best.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose ids a task remembers, and tokens it packs together; both only bound memory.
REMEMBERED_WORDS = 250_000
POOL_TOKENS = 2_000_000

PIECE = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


# How byte-level vocabularies write bytes: printable Latin-1 as itself, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit values, worked out when first asked for.

    The tokenizer must be word-level BPE: A-Z in lower case, and white space and the change
    from letters to other characters as boundaries.  The ids of a text are then those of
    its words, one after the other.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        before = word[:-1].decode().lower()[-1:] if word[-1] in b".," else ""
        # A final comma or full stop is a unit of its own after a Latin letter or a digit.  Other
        # letters may be taken apart by the tokenizer, and a mark then joins what follows.
        if before.isalnum() and before < "\u0250":
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            low = text.lower()
            if low.isalpha() and (low.isascii() or max(low) < "\u0250"):
                # A Latin word is one unit of the model, so the steps before it can be left out.
                letters = low if low.isascii() else low.encode().decode("latin-1").translate(_BYTE_LETTERS)
                found = [t.id for t in self.tokenizer.model.tokenize(letters)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        raw = (text or "").encode()
        # The names of special tokens such as <|endoftext|> keep their case.
        words = (raw if b"<|" in raw else raw.lower()).split()
        return b"".join(map(self.__getitem__, words))


def best_fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` as far as possible.

    Bit ``n`` of a set tells that some of the pieces so far add up to ``n``.
    """
    full, sums, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted((n for n in lengths if n <= capacity), reverse=True):
        steps.append((length, sums))
        for _ in range(min(lengths[length], capacity // length)):
            more = (sums | sums << length) & full
            if more == sums:
                break
            sums = more
        if sums >> capacity:
            break
    left, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> left & 1:
            chosen[length] = chosen.get(length, 0) + 1
            left -= length
    return chosen


def pack_lengths(lengths: list[int], size: int, keep: int = 0) -> list[list[int]]:
    """Piece numbers of each sequence; stops when at most ``keep`` tokens are left."""
    by_length: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        by_length.setdefault(lengths[i], []).append(i)
    counts = {n: len(own) for n, own in by_length.items()}
    left, out = sum(lengths), []
    while left > keep:
        longest = max(counts)
        counts[longest] -= 1
        chosen = best_fill({n: c for n, c in counts.items() if c}, size - longest) if size > longest else {}
        chosen[longest] = chosen.get(longest, 0) + 1
        counts[longest] += 1
        sequence = []
        for n, times in chosen.items():
            sequence += [by_length[n].pop() for _ in range(times)]
            left -= n * times
            counts[n] -= times
            if not counts[n]:
                del counts[n]
        out.append(sequence)
    return out


def _powers_of_two(total: int, size: int) -> list[int]:
    """The sizes of full sequences that hold exactly ``total`` tokens."""
    return [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1] if total != size else [size]


class _Packer:
    """Packs the documents of one task and hands out rows as sequences fill."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence, self.tokens = size, first_sequence, 0
        self.pool: list[tuple[int, int, bytes, int]] = []  # document row, start, ids, its tokens

    def add(self, row: int, ids: bytes) -> Iterator[tuple]:
        n = len(ids) // 4
        whole = n - n % self.size
        for start in range(0, whole, self.size):
            yield row, start, self.size, ids[4 * start:4 * (start + self.size)], n, self.sequence, 0
            self.sequence += 1
        if whole < n:
            self.pool.append((row, whole, ids[4 * whole:], n))
            self.tokens += n - whole

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pack the pool; before the last call some pieces stay behind to fill later sequences."""
        pool = self.pool
        sequences = pack_lengths([len(p[2]) // 4 for p in pool], self.size, 0 if last else self.tokens // 4)
        used = set()
        for sequence in sequences:
            used.update(sequence)
            # What doesn't fill a sequence is cut into ones of a power of two, which need no padding.
            rooms = _powers_of_two(sum(len(pool[i][2]) // 4 for i in sequence), self.size)
            room, offset = rooms.pop(0), 0
            for i in sequence:
                row, start, ids, n = pool[i]
                at, end = 0, len(ids) // 4
                while at < end:
                    if offset == room:
                        room, offset, self.sequence = rooms.pop(0), 0, self.sequence + 1
                    take = min(end - at, room - offset)
                    yield row, start + at, take, ids[4 * at:4 * (at + take)], n, self.sequence, offset
                    at, offset = at + take, offset + take
            self.sequence += 1
        self.pool = [p for i, p in enumerate(pool) if i not in used]
        self.tokens = sum(len(p[2]) // 4 for p in self.pool)


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens; one row per piece of a document.

    Each document is its token ids and then ``end_id``; a null or empty text is just that.
    ``ids`` holds the piece's ids as little-endian 32-bit values, ``start`` its place in
    the document, ``sequence_id`` and ``offset`` its place in the output.  Every task packs
    the documents it reads, so texts are never shuffled.  A sequence that cannot be filled
    is cut into sequences whose lengths are powers of two.  Rows with equal or null keys
    are separate documents.
    """
    if size & (size - 1):
        raise ValueError("the sequence length must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        packer = _Packer(size, TaskContext.get().partitionId() << 33)
        keys: list = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows))
            arrays = [pa.array([keys[i] for i in columns[0]], key_type)]
            arrays += [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(columns[1:], 1)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        rows: list[tuple] = []
        names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                first = len(keys)
                keys += part[0].to_pylist()
                for i, value in enumerate(part[1]):
                    rows += packer.add(first + i, word_ids.of_text(value.as_py()) + end)
                if packer.tokens > POOL_TOKENS:
                    rows += packer.pack(last=False)
                if len(rows) > 2000:
                    yield batch_of(rows)
                    rows = []
        rows += packer.pack(last=True)
        for at in range(0, len(rows), 2000):
            yield batch_of(rows[at:at + 2000])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(pack, f"`{key}` {kind}, {PIECE}")
