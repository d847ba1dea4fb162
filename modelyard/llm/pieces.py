"""SentencePiece encoding and decoding of whole texts in batches.

A text falls into parts that no piece crosses: spaces and the characters up to the next
space.  New parts of equal length form one matrix and advance together: hashes of all
substrings are looked up among the sorted hashes of the pieces, and each step picks the
best piece of every part at once.  Unigram models take the path of the highest sum of
scores (Viterbi with back-pointers).  BPE models define their result by merges, which no
sum of scores reproduces, so there each step merges the best pair of every part.  Long parts,
as in text without spaces, are first cut wherever no piece holds both neighbours.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.llm.batches import with_fields

SPACE = "▁"
REMEMBERED_PARTS = 400_000
LONG_PART = 256  # characters from which a part is cut
CUT_BLOCK = 100_000  # characters looked at together for that
_PART = re.compile(" *[^ ]+| +")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.int32(1 << 30)


def _mix(h: np.ndarray, code: np.ndarray) -> np.ndarray:
    h = (h ^ code) * _FACTOR
    return h ^ (h >> np.uint64(29))


class PieceCoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece model.

    ``pieces`` and ``scores`` are those of the model by id; ``bytes_from`` is the id of the
    piece for byte 0.  Characters without a piece become the pieces of their UTF-8 bytes.
    """

    def __init__(self, pieces: list[str], scores: list[float], bytes_from: int, merges: bool = True):
        self.merges, self.bytes_from = merges, bytes_from
        self.known: dict[str, bytes] = {}
        usable = [i for i, p in enumerate(pieces) if i >= bytes_from + 256 and p]
        self.longest = max((len(pieces[i]) for i in usable), default=1)
        self.by_text = {pieces[i]: i for i in usable}
        hashes = np.array([self._hash(pieces[i]) for i in usable], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable, dtype=np.int32)[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[hashes >> np.uint64(44)] = True
        self.scores = np.array(scores, dtype=np.float64)
        # Merges are ranked by score.
        by_score = np.argsort(-self.scores, kind="stable").astype(np.int32)
        self.rank = np.empty(len(pieces), dtype=np.int32)
        self.rank[by_score] = np.arange(len(pieces), dtype=np.int32)
        self.bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(bytes_from):
            self.bytes[i] = b""
        for i in range(256):
            self.bytes[bytes_from + i] = bytes([i])

    @classmethod
    def from_file(cls, path: str, merges: bool = True) -> PieceCoder:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], model.piece_to_id("<0x00>"), merges)

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        h = np.ones(1, dtype=np.uint64)
        for char in piece:
            h = _mix(h, np.array([ord(char)], dtype=np.uint64))
        return h[0]

    def _piece_table(self, codes: np.ndarray) -> np.ndarray:
        """Id of the piece that covers ``n`` characters from each position, or -1: (part, position, n)."""
        parts, length = codes.shape
        table = np.full((parts, length + 1, min(length, self.longest) + 1), -1, dtype=np.int32)
        h = np.ones(codes.shape, dtype=np.uint64)
        for n in range(1, table.shape[2]):
            h = _mix(h[:, :length - n + 1], codes[:, n - 1:])
            row, at = np.nonzero(self.maybe[h >> np.uint64(44)])
            wanted = h[row, at]
            slot = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            hit = self.hashes[slot] == wanted
            table[row[hit], at[hit], n] = self.ids[slot[hit]]
        return table

    def _merge(self, table: np.ndarray) -> np.ndarray:
        """Ends of the piece at each position after all merges, best rank first and leftmost among equals."""
        parts, width = table.shape[0], table.shape[1]
        length, longest = width - 1, table.shape[2] - 1
        rank = np.where(table >= 0, self.rank[table], _NONE)
        ends = np.tile(np.minimum(np.arange(1, width + 1), length), (parts, 1))
        starts = np.tile(np.arange(-1, width - 1), (parts, 1))  # of the piece before
        best = np.full((parts, width), _NONE, dtype=np.int32)
        if longest > 1:
            best[:, :length - 1] = rank[:, :length - 1, 2]
        rows = np.arange(parts)
        while len(rows):
            at = best[rows].argmin(axis=1)
            go = best[rows, at] < _NONE
            rows, at = rows[go], at[go]
            middle = ends[rows, at]
            end = ends[rows, middle]
            ends[rows, at] = end
            best[rows, middle] = _NONE
            starts[rows, end] = at
            inner = end < length
            best[rows, at] = self._pair(rank, rows, at, np.where(inner, ends[rows, end], length + longest + 1), longest)
            before = starts[rows, at]
            has = before >= 0
            best[rows[has], before[has]] = self._pair(rank, rows[has], before[has], end[has], longest)
        return ends

    @staticmethod
    def _pair(rank: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
        size = end - start
        return np.where(size <= longest, rank[rows, start, np.minimum(size, longest)], _NONE)

    def _viterbi(self, table: np.ndarray) -> np.ndarray:
        """Ends of the pieces on the path with the highest sum of scores."""
        parts, width = table.shape[0], table.shape[1]
        score = np.where(table >= 0, self.scores[table], -np.inf)
        unknown = score[:, :-1, 1] == -np.inf
        score[:, :-1, 1][unknown] = self.scores.min() - 10
        value = np.full((parts, width), -np.inf)
        value[:, -1] = 0
        ends = np.zeros((parts, width), dtype=np.int64)
        for at in range(width - 2, -1, -1):
            most = min(table.shape[2] - 1, width - 1 - at)
            sums = score[:, at, 1:most + 1] + value[:, at + 1:at + most + 1]
            pick = sums.argmax(axis=1)
            value[:, at], ends[:, at] = sums[np.arange(parts), pick], at + 1 + pick
        return ends

    def _learn(self, parts: list[str]) -> None:
        """Encode parts of one length and remember their ids."""
        length = len(parts[0])
        joined = "".join(parts).replace(" ", SPACE)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).reshape(-1, length).astype(np.uint64)
        table = self._piece_table(codes)
        ends = self._merge(table) if self.merges else self._viterbi(table)
        chosen = np.full((len(parts), length), -1, dtype=np.int32)  # -1: inside a piece
        at, rows = np.zeros(len(parts), dtype=np.int64), np.arange(len(parts))
        while len(rows):
            end = ends[rows, at]
            piece = table[rows, at, end - at]
            chosen[rows, at] = np.where(piece >= 0, piece, -2)  # -2: the character's bytes
            go = end < length
            rows, at = rows[go], end[go]
        plain = (chosen != -2).all(axis=1)
        used = chosen >= 0
        ids, stops = chosen[used], np.cumsum(used.sum(axis=1))
        raw, first = ids.astype("<i4").tobytes(), 0
        for part, simple, stop, row in zip(parts, plain.tolist(), stops.tolist(), chosen):
            if simple:
                self.known[part] = raw[4 * first:4 * stop]
            else:
                own: list[int] = []
                for char, piece in zip(part.replace(" ", SPACE), row.tolist()):
                    own += [piece] if piece >= 0 else [self.bytes_from + b for b in char.encode()] if piece == -2 else []
                self.known[part] = np.array(own, dtype="<i4").tobytes()
            first = stop

    def _cut(self, part: str) -> list[str]:
        """The part in pieces that are encoded independently: no piece of the model crosses their edges."""
        codes = np.frombuffer(part.replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        crossed = np.zeros(len(codes) + 1, dtype=np.int64)
        for at in range(0, len(codes), CUT_BLOCK):
            table = self._piece_table(codes[None, at:at + CUT_BLOCK + self.longest - 1])[0, :CUT_BLOCK, 2:]
            start, extra = np.nonzero(table >= 0)
            np.add.at(crossed, at + start + 1, 1)
            np.add.at(crossed, at + start + extra + 2, -1)
        edges = np.flatnonzero(np.cumsum(crossed)[1:-1] == 0) + 1
        return [part[a:b] for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(part)])]

    def _merge_one(self, part: str) -> bytes:
        """The ids of one long part by the merges of :meth:`_merge`, with the candidates in a heap."""
        text, n = part.replace(" ", SPACE), len(part)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        candidates: list[tuple[int, int, int, int]] = []

        def consider(start: int) -> None:
            middle = after[start]
            if middle < n and after[middle] - start <= self.longest:
                piece = self.by_text.get(text[start:after[middle]])
                if piece is not None:
                    heapq.heappush(candidates, (int(self.rank[piece]), start, middle, after[middle]))

        for start in range(n):
            consider(start)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if after[start] != middle or after[middle] != end:
                continue  # one of the two has been merged since
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
            consider(start)
            if before[start] >= 0:
                consider(before[start])
        ids, at = [], 0
        while at < n:
            piece = self.by_text.get(text[at:after[at]])
            ids += [self.bytes_from + b for b in text[at].encode()] if piece is None else [piece]
            at = after[at]
        return np.array(ids, dtype="<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for a null or empty one."""
        split = [_PART.findall(" " + t) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PARTS:
            self.known.clear()
            new = set().union(*split)
        cut = {part: self._cut(part) for part in new if len(part) > LONG_PART}
        new = new.difference(cut).union(*cut.values())
        if self.merges:
            self.known |= {part: self._merge_one(part) for part in new if len(part) > LONG_PART}
        by_length: dict[int, list[str]] = {}
        for part in new.difference(self.known):
            by_length.setdefault(len(part), []).append(part)
        for length, parts in by_length.items():
            step = max(1, 200_000 // length)
            for i in range(0, len(parts), step):
                self._learn(parts[i:i + step])
        self.known |= {part: b"".join(map(self.known.__getitem__, own)) for part, own in cut.items()}
        encoded = [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), dtype="<i4") for parts in split]
        for part in [p for p in self.known if len(p) > LONG_PART] if cut else ():
            del self.known[part]  # not worth their memory
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", merges: bool = True) -> DataFrame:
    """Add ``piece_ids`` to every row; empty for a null or empty text.

    ``merges`` tells a BPE model from a unigram one.  An existing column is replaced.
    """
    docs = docs.drop("piece_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder.from_file(model_file, merges)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = coder.encode(part[text].to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "piece_ids"])

    return docs.mapInArrow(encode, with_fields(docs.schema, "piece_ids array<int>"))


def decode_texts(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Add ``decoded``, the text of the piece ids; empty for null or no ids."""
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder.from_file(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [coder.decode(np.asarray(x.values)) if x.is_valid else "" for x in part[ids]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, with_fields(encoded.schema, "decoded string"))
