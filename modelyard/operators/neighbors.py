"""Exact k nearest neighbours by cosine similarity, computed block by block.

Exact neighbours need every query compared with every candidate, but that work
does not have to become one Spark row per pair (which a self-join through a
popular key does, quadratically, inside one task).  Entities are hashed into
blocks, and each block is packed into one row.  A cross join then brings every
query block together with every candidate block.  It reads the packed blocks where
they were written, so a vector is shuffled once, however many blocks there are.  Each
task scores its pairs of blocks with numpy and keeps only every query's best k.  A task
meets as many candidate blocks as fit its memory, so few tasks send rows for the same query.

Sparse vectors (ratings over users, term weights) are multiplied entry by entry
through the dimensions that two vectors share; only dimensions that many
vectors use are expanded to dense matrices, a fixed number at a time.  The same
blocks serve two recommendation tasks: unseen top-k by factor dot products (seen
items masked in the block) and item k-NN neighbours (each target's best rated
neighbours picked inside the block).
"""

from __future__ import annotations

import math
import pickle
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from modelyard.functions.vectors import as_doubles, sum_of_squares

DENSE_BLOCK_SIZE = 4096
SPARSE_BLOCK_SIZE = 4096
# Small inputs are cut into smaller blocks than these, down to this size, to keep all tasks busy.
SMALLEST_BLOCK = 256
# Query rows that are scored against a block at once; their scores should fit into a core's cache.
SPARSE_CHUNK = 64
DENSE_CHUNK = 128
# Dimensions per dense slab; with the rows it fixes a slab's size, however wide the vectors are.
WINDOW_DIMENSIONS = 1024
# Dimensions used by more than one in this many vectors of a block are multiplied as dense matrices.
COMMON_DIMENSION = 16
# Products of single entries that are held at once.
PRODUCTS_AT_ONCE = 1 << 20
# Results of this many blocks are reduced together to the best k.
RESULTS_AT_ONCE = 8
SCORE_DECIMALS = 9
# Packed candidates that a task holds while it goes through its query blocks.
CANDIDATE_BYTES = 256 << 20
# Packed bytes of a number in a dense vector, and of an entry of a sparse one after compression.
DENSE_BYTES, SPARSE_BYTES = 8, 5
# Groups of columns per wanted score, whose maxima show what the best scores reach.
GROUPS_PER_SCORE = 8


LOWEST = np.finfo(np.float64).min
ABOVE_ZERO = np.finfo(np.float64).tiny


def _reached_by(scores, k):
    """Per row, a score that at least ``k`` columns reach; in wide tables it can be a little below the k-th best."""
    n, groups = scores.shape[1], GROUPS_PER_SCORE * k
    if n >= 4 * groups:
        # k groups of columns have a maximum of at least the k-th highest maximum.
        scores, n = scores[:, :n - n % groups].reshape(len(scores), -1, groups).max(axis=1), groups
    return np.partition(scores, n - k, axis=1)[:, n - k]


def _least_scores(scores, k, least=None):
    """``least`` of each row, or what ``k`` of its scores reach where that is -inf or not given."""
    least = np.full(len(scores), -np.inf) if least is None else least.copy()
    open_rows = np.flatnonzero(least == -np.inf)
    if len(open_rows):
        least[open_rows] = _reached_by(scores if len(open_rows) == len(scores) else scores[open_rows], k)
    return least


def _best_found(qid, cid, row, col, found, k, decimals):
    """Rows, columns and table of the k best of each row among the scores ``found`` there; ``cid`` is sorted."""
    order = np.lexsort((col, -np.round(found, decimals), row))
    row, col, found = row[order], col[order], found[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, col = row[keep], col[keep]
    return row, col, pd.DataFrame({"id": qid[row], "neighbor": cid[col], "score": found[keep]})


def _select_top(qid, cid, scores, k, decimals=SCORE_DECIMALS, least=None, lowest=LOWEST):
    """Per query row, the k best candidates by (rounded score desc, id asc); scores below ``lowest`` do not count.

    ``cid`` is sorted.  ``least`` may give each row a score that k candidates of other blocks reach, or
    -inf; lower scores are left out.  Returns the rows and columns of the best beside their table.
    """
    take = min(k, len(cid))
    # Scores that may round to the same value as the k-th best stay until rounded.
    least = np.maximum(_least_scores(scores, take, least) - 2 * 10.0 ** -decimals, lowest)
    row, col = np.divmod(np.flatnonzero(scores >= least[:, None]), len(cid))
    return _best_found(qid, cid, row, col, scores[row, col], take, decimals)


def _leave_out_selves(scores, qid, cid) -> None:
    """Exclude the pairs of an id with itself; ``cid`` is sorted."""
    first = np.searchsorted(cid, qid)
    for row in np.flatnonzero(cid[np.minimum(first, len(cid) - 1)] == qid):
        scores[row, first[row]:np.searchsorted(cid, qid[row], side="right")] = -np.inf


def _rows_of(least, start: int, n: int):
    return None if least is None else least[start:start + n]


class _DenseCandidates:
    """The dense vectors of a block (cid, cvec), searched for the highest dot products or cosines.

    All products are computed in single precision first.  Only pairs that can be among the best,
    whatever was rounded off, are computed again in double precision.
    """

    def __init__(self, cands: pd.DataFrame, cosine: bool):
        self.ids, self.cosine = cands["cid"].to_numpy(), cosine
        self.vectors = np.vstack(cands["cvec"].to_numpy()).astype(np.float64)
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        # No scaled vector is longer than 1, so neither is a product of two.
        self.scale = self.norms[:, None] if cosine else max(self.norms.max(), ABOVE_ZERO)
        self.scaled, self.odd = self._in_single(self.vectors / self.scale)
        self.scaled = np.ascontiguousarray(self.scaled.T)
        self.error = (self.vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)

    @staticmethod
    def _in_single(vectors):
        """The vectors in single precision, and the places of those that are not finite."""
        odd = np.flatnonzero(~np.isfinite(vectors).all(axis=1))
        vectors = vectors.astype(np.float32)
        vectors[odd] = 0
        return vectors, odd

    def best(self, qid, vectors, k, decimals, least=None, leave_out=None) -> pd.DataFrame:
        """The k best of the block for each of ``vectors``; ``leave_out`` marks scores that do not count by -inf."""
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        lengths = np.maximum(norms, ABOVE_ZERO)
        queries, odd = self._in_single(vectors / lengths[:, None])
        rough = queries @ self.scaled
        rough[odd], rough[:, self.odd] = -np.inf, -np.inf
        leave_out(rough)
        take, unit = min(k, len(self.ids)), 1.0 if self.cosine else lengths * self.scale
        slack = 2 * self.error + 2 * 10.0 ** -decimals / unit
        least = _least_scores(rough, take, None if least is None else least / unit) - slack
        least = np.maximum(least, np.finfo(np.float32).min).astype(np.float32)
        row, col = np.divmod(np.flatnonzero(rough >= least[:, None]), len(self.ids))
        found = np.einsum("ij,ij->i", vectors[row], self.vectors[col])
        if self.cosine:
            found /= norms[row] * self.norms[col]
        return _best_found(qid, self.ids, row, col, found, take, decimals)[2]


def _cosine_candidates(cands) -> _DenseCandidates:
    return cands if isinstance(cands, _DenseCandidates) else _DenseCandidates(cands, cosine=True)


def _dot_candidates(cands) -> _DenseCandidates:
    return cands if isinstance(cands, _DenseCandidates) else _DenseCandidates(cands, cosine=False)


def _dense_block(k: int, chunk: int = DENSE_CHUNK):
    def run(queries: pd.DataFrame, cands: pd.DataFrame | _DenseCandidates, least=None) -> pd.DataFrame:
        block, ids, parts = _cosine_candidates(cands), queries["id"].to_numpy(), []
        vectors = np.vstack(queries["vec"].to_numpy()).astype(np.float64)
        for q0 in range(0, len(queries), chunk):
            qid = ids[q0:q0 + chunk]
            parts.append(block.best(qid, vectors[q0:q0 + chunk], k, SCORE_DECIMALS, _rows_of(least, q0, chunk),
                                    lambda scores: _leave_out_selves(scores, qid, block.ids)))
        return pd.concat(parts, ignore_index=True)
    return run


def _dense_rows(idx_arrays, val_arrays, window):
    """Rows of a dense matrix over the sorted dimensions of ``window``."""
    rows, dims, values = _entries(idx_arrays, val_arrays)
    place = np.minimum(np.searchsorted(window, dims), len(window) - 1)
    hit = window[place] == dims
    m = np.zeros((len(idx_arrays), len(window)))
    m[rows[hit], place[hit]] = values[hit]
    return m


def _entries(idx_arrays, val_arrays):
    """Row number, dimension and value of every entry."""
    rows = np.repeat(np.arange(len(idx_arrays)), [len(ix) for ix in idx_arrays])
    return rows, np.concatenate(idx_arrays).astype(np.int64), np.concatenate(val_arrays).astype(np.float64)


def _runs(first, sizes):
    """(places, their sizes, positions) of runs of ``sizes`` positions from ``first`` on, a bounded number at a time."""
    for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // PRODUCTS_AT_ONCE)) + 1):
        n = sizes[part]
        ends = np.cumsum(n)
        if len(n) and ends[-1]:
            yield part, n, np.arange(ends[-1]) - np.repeat(ends - n - first[part], n)


class _Candidates:
    """The vectors of a block (cid, cidx, cval, cnorm), with their entries in order of the dimension."""

    def __init__(self, cands: pd.DataFrame):
        self.ids, self.norms = cands["cid"].to_numpy(), cands["cnorm"].to_numpy()
        idx_arrays, val_arrays = cands["cidx"].to_numpy(), cands["cval"].to_numpy()
        rows, dims, values = _entries(idx_arrays, val_arrays)
        self.dims, place, self.sizes = np.unique(dims, return_inverse=True, return_counts=True)
        order = np.argsort(place, kind="stable")
        self.n, self.rows, self.values = len(idx_arrays), rows[order], values[order]
        self.first = np.cumsum(self.sizes) - self.sizes
        # The dimensions that each vector uses, as ascending numbers; a value of 0 is no use.
        used = values != 0
        self.keys, self.lengths = rows[used] * len(self.dims) + place[used], np.bincount(rows[used], minlength=self.n)
        self.signed = bool((values < 0).any())
        self.common = self.sizes * COMMON_DIMENSION > self.n
        dims = self.dims[self.common]
        windows = [dims[i:i + WINDOW_DIMENSIONS] for i in range(0, len(dims), WINDOW_DIMENSIONS)]
        self.slabs = [(window, _dense_rows(idx_arrays, val_arrays, window).T) for window in windows]

    def _find(self, dims):
        """Places of ``dims`` among the block's dimensions, and whether they are there."""
        at = np.minimum(np.searchsorted(self.dims, dims), len(self.dims) - 1)
        return at, self.dims[at] == dims

    def sharing(self, dims):
        """(place in ``dims``, row, value) of every entry in one of ``dims``, a bounded number at a time."""
        at, known = self._find(dims)
        for part, n, entry in _runs(self.first[at], np.where(known, self.sizes[at], 0)):
            yield np.repeat(part, n), self.rows[entry], self.values[entry]

    def products(self, idx_arrays, val_arrays):
        """Dot products of the given vectors with all of the block."""
        dots = np.zeros((len(idx_arrays), self.n))
        for window, slab in self.slabs:
            dots += _dense_rows(idx_arrays, val_arrays, window) @ slab
        rows, dims, values = _entries(idx_arrays, val_arrays)
        at, known = self._find(dims)
        rare = known & ~self.common[at]
        cells, at, values = rows[rare] * self.n, at[rare], values[rare]
        for part, n, entry in _runs(self.first[at], self.sizes[at]):
            cell = np.repeat(cells[part], n) + self.rows[entry]
            dots += np.bincount(cell, np.repeat(values[part], n) * self.values[entry], dots.size).reshape(dots.shape)
        return dots

    def count_shared(self, idx_arrays, val_arrays, row, col):
        """Number of dimensions that each given vector ``row`` shares with the block's vector ``col``."""
        rows, dims, values = _entries(idx_arrays, val_arrays)
        at, known = self._find(dims)
        used = known & (values != 0)
        # The given vectors are numbered after those of the block.
        keys = np.concatenate([self.keys, (rows[used] + self.n) * len(self.dims) + at[used]])
        lengths = np.concatenate([self.lengths, np.bincount(rows[used], minlength=len(idx_arrays))])
        starts, row = np.cumsum(lengths) - lengths, row + self.n
        shorter = np.where(lengths[row] < lengths[col], row, col)
        # Each dimension of the shorter vector is looked up in the longer one.
        move = (row + col - 2 * shorter) * len(self.dims)
        shared = np.zeros(len(row), dtype=np.int64)
        for part, n, entry in _runs(starts[shorter], lengths[shorter]):
            key = keys[entry] + np.repeat(move[part], n)
            hit = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
            shared[part] = np.bincount(np.repeat(np.arange(len(part)), n)[hit], minlength=len(part))
        return shared


def _indexed(cands) -> _Candidates:
    return cands if isinstance(cands, _Candidates) else _Candidates(cands)


def _sparse_block(k: int, id_type: str = "bigint", chunk: int = SPARSE_CHUNK, shared_only: bool = True):
    def run(queries: pd.DataFrame, cands: pd.DataFrame | _Candidates, least=None) -> pd.DataFrame:
        block, found = _indexed(cands), []
        ids, norms, all_idx, all_val = (queries[c].to_numpy() for c in ("id", "norm", "idx", "val"))
        # Without negative values, a score of 0 means that nothing is shared; with them, products can cancel out.
        signed = shared_only and (block.signed or min(v.min(initial=0) for v in all_val) < 0)
        for q0 in range(0, len(queries), chunk):
            qid, idx, val = (a[q0:q0 + chunk] for a in (ids, all_idx, all_val))
            scores = block.products(idx, val)
            if signed:
                row, col = np.nonzero(scores == 0)
                apart = block.count_shared(idx, val, row, col) == 0
                scores[row[apart], col[apart]] = -np.inf
            scores /= np.outer(norms[q0:q0 + chunk], block.norms)
            _leave_out_selves(scores, qid, block.ids)
            row, col, best = _select_top(qid, block.ids, scores, k, least=_rows_of(least, q0, chunk),
                                         lowest=ABOVE_ZERO if shared_only and not signed else LOWEST)
            found.append((row + q0, col, best))
        rows, cols, best = zip(*found)
        return pd.concat(best, ignore_index=True).assign(
            n_common=block.count_shared(all_idx, all_val, np.concatenate(rows), np.concatenate(cols)))
    return run


def _tasks_per_side(vectors: DataFrame) -> int:
    """Parts of each side of a cross join that give every core a few pairs of parts."""
    return math.ceil(math.sqrt(3 * vectors.sparkSession.sparkContext.defaultParallelism))


def _number_of_blocks(rows: DataFrame, n: int, block_size: int) -> int:
    return max(1, math.ceil(n / block_size), min(_tasks_per_side(rows), n // SMALLEST_BLOCK))


def _pack(rows: DataFrame, blocks: int) -> DataFrame:
    """(block, content): the rows in ``blocks`` blocks by the hash of their ``id``, each one row; see :func:`unpack`."""
    # Sorted dimensions and ratings shrink to a quarter, the numbers of dense vectors hardly at all.
    level = 1 if "idx" in rows.columns else 0

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        block = frame["block"].iloc[0]
        content = pickle.dumps(frame.drop(columns="block").sort_values("id", ignore_index=True))
        return pd.DataFrame({"block": [block], "content": [zlib.compress(content, level) if level else content]})

    return (rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .groupBy("block").applyInPandas(pack, "block INT, content BINARY"))


def unpack(content: bytes) -> pd.DataFrame:
    """The rows of a packed block."""
    # Pickled data begins with the byte 0x80, compressed data with 0x78.
    return pickle.loads(content if content[0] == 0x80 else zlib.decompress(content))


def packed_blocks(rows: DataFrame, block_size: int) -> DataFrame:
    """(block, content): the rows, which have a column ``id``, packed into one row per block and sorted by id."""
    blocks = _number_of_blocks(rows, rows.count(), block_size)
    # No task holds more than a few blocks of the side that it goes through repeatedly.
    parts = min(blocks, max(_tasks_per_side(rows), math.ceil(blocks / RESULTS_AT_ONCE)))
    return _pack(rows, blocks).repartitionById(parts, F.col("block") % parts)


def _paired_blocks(queries: DataFrame, query_size: int, cands: DataFrame, cand_size: int) -> tuple[DataFrame, int]:
    """(block, content, number, other): every packed block of ``queries`` with every one of ``cands``.

    Each task has one block of queries where there are enough.  Candidates are only dealt to as many
    tasks as memory or idle cores ask for, since each of these returns rows of its own for a query.
    That number is returned, too.
    """
    arrays = [f.name for f in cands.schema if f.dataType.typeName() == "array"]
    numbers = F.sum(F.greatest(F.size(arrays[0]), F.lit(0)).cast("bigint"))
    n, size = cands.agg(F.count("*"), F.coalesce(numbers, F.lit(0))).first()
    others = _number_of_blocks(cands, n, cand_size)
    blocks, tasks = others, 3 * cands.sparkSession.sparkContext.defaultParallelism
    if queries is not cands:
        n = queries.count()
        blocks = max(1, math.ceil(n / query_size), min(tasks, n // SMALLEST_BLOCK))
    needed = math.ceil(size * (SPARSE_BYTES if "idx" in arrays else DENSE_BYTES) / CANDIDATE_BYTES)
    parts = min(others, max(needed, math.ceil(tasks / blocks)))
    packed = _pack(cands, others)
    ours = packed if queries is cands else _pack(queries, blocks)
    theirs = packed.repartitionById(parts, F.col("block") % parts).select(F.col("block").alias("number"), F.col("content").alias("other"))
    return ours.repartitionById(blocks, F.col("block")).crossJoin(theirs.hint("shuffle_replicate_nl")), parts


def _reached(ids: pd.Series, best: pd.DataFrame, k: int) -> np.ndarray:
    """The lowest score among the ``k`` best of each id, -inf where there are fewer."""
    found = best.groupby("id")["score"].agg(["size", "min"])
    return ids.map(found["min"].where(found["size"] >= k)).fillna(-np.inf).to_numpy(dtype=np.float64)


def _best_rows(rows: pd.DataFrame, keys: list[str], tie: str, k: int, decimals: int) -> pd.DataFrame:
    """The ``k`` rows per ``keys`` with the greatest rounded ``score``, then the smallest ``tie``, and their ``rank``."""
    ids = [rows[c].to_numpy() for c in keys]
    order = np.lexsort((rows[tie].to_numpy(), -np.round(rows["score"].to_numpy(), decimals), *reversed(ids)))
    is_first = np.ones(len(rows), dtype=bool)
    is_first[1:] = np.any([c[order[1:]] != c[order[:-1]] for c in ids], axis=0)
    first = np.flatnonzero(is_first)
    rank = np.arange(1, len(rows) + 1) - np.repeat(first, np.diff(first, append=len(rows)))
    return rows.iloc[order[rank <= k]].assign(rank=rank[rank <= k].astype(np.int32))


def _best_of_all_blocks(pairs: tuple[DataFrame, int], fn, schema: str, keys: list[str], tie: str, k: int, decimals: int, index) -> DataFrame:
    """The best ``k`` rows per ``keys`` of what ``fn`` finds for every pair of :func:`_paired_blocks`.

    The best have the greatest ``score``, rounded to ``decimals``, and then the smallest ``tie``.
    The result has their ``rank``.  Where ``keys`` are the ids of the queries, ``fn`` is told which scores
    the best of earlier blocks reach.  ``index`` prepares a block of candidates once for all queries of a task.
    """
    by_query = keys == ["id"]

    def best(found: list[pd.DataFrame]) -> pd.DataFrame:
        return _best_rows(pd.concat(found, ignore_index=True), keys, tie, k, decimals)

    def run(frames):
        current, found, least, prepared = None, [], None, {}
        for frame in frames:
            for block, content, number, other in zip(frame["block"], frame["content"], frame["number"], frame["other"]):
                if block != current:
                    if found:
                        yield best(found)
                    current, found, least, own = block, [], None, unpack(content)
                if number not in prepared:
                    if len(prepared) == RESULTS_AT_ONCE:
                        prepared.clear()
                    prepared[number] = index(unpack(other).add_prefix("c"))
                found.append(fn(own, prepared[number], least) if by_query else fn(own, prepared[number]))
                if len(found) == RESULTS_AT_ONCE or by_query and 2 * sum(map(len, found[1:])) >= len(found[0]) * (least is not None):
                    found = [best(found)]
                    least = _reached(own["id"], found[0], k) if by_query else None
        if found:
            yield best(found)

    paired, parts = pairs
    found = paired.mapInPandas(run, f"{schema}, rank INT")
    if parts == 1:   # every task has met all candidates
        return found
    window = Window.partitionBy(*keys).orderBy(F.round("score", decimals).desc(), tie)
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def cosine_top_k(vectors: DataFrame, k: int, id_col: str = "vec_id", vec_col: str = "embedding",
                 block_size: int = DENSE_BLOCK_SIZE) -> DataFrame:
    """Each dense vector's k most cosine-similar other vectors: (id, rank, neighbor_id, score).

    Zero vectors and self pairs are left out.  Ranking is by the similarity rounded
    to 9 places, descending, then the smaller neighbour id; ``score`` is unrounded.
    """
    vecs = (vectors.select(F.col(id_col).alias("id"), as_doubles(vec_col).alias("vec"))
            .where(sum_of_squares("vec") > 0))
    id_type = vectors.schema[id_col].dataType.simpleString()
    found = _best_of_all_blocks(_paired_blocks(vecs, block_size, vecs, block_size), _dense_block(k),
                                f"id {id_type}, neighbor {id_type}, score DOUBLE", ["id"], "neighbor", k, SCORE_DECIMALS, _cosine_candidates)
    return found.select(F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"),
                        F.col("neighbor").alias("neighbor_id"), "score")


def sparse_vectors(entries: DataFrame, entity: str, key_index: str, value: str) -> DataFrame:
    """(id, idx, val, norm) per entity from long-form entries with an integer key index.

    One row per entity; its arrays are bounded by the number of distinct keys
    (the vector's dimension), not by the number of input lines.
    """
    return (entries.groupBy(F.col(entity).alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(key_index).cast("bigint").alias("i"),
                                                      F.col(value).cast("double").alias("v")))).alias("e"),
                 F.sqrt(F.sum(F.col(value).cast("double") ** 2)).alias("norm"))
            .where(F.col("norm") > 0)
            .select("id", F.col("e.i").alias("idx"), F.col("e.v").alias("val"), "norm"))


def sparse_cosine_top_k(vectors: DataFrame, k: int, block_size: int = SPARSE_BLOCK_SIZE, shared_only: bool = True) -> DataFrame:
    """Top-k cosine neighbours of sparse vectors (id, idx, val, norm).

    Output: id, rank, neighbor, score, n_common.  Self pairs are excluded, and with
    ``shared_only`` pairs without a common nonzero dimension, whose score is 0.
    """
    id_type = vectors.schema["id"].dataType.simpleString()
    vectors = vectors.select("id", "idx", "val", "norm")
    return _best_of_all_blocks(_paired_blocks(vectors, block_size, vectors, block_size), _sparse_block(k, id_type, shared_only=shared_only),
                               f"id {id_type}, neighbor {id_type}, score DOUBLE, n_common BIGINT",
                               ["id"], "neighbor", k, SCORE_DECIMALS, _Candidates)


# Decimals that are kept where scores are compared as they are.
EXACT = 15


def _unseen_block(k: int, chunk: int = DENSE_CHUNK):
    def run(users: pd.DataFrame, items: pd.DataFrame | _DenseCandidates, least=None) -> pd.DataFrame:
        block, ids, parts = _dot_candidates(items), users["id"].to_numpy(dtype=np.int64), []
        vectors = np.vstack(users["vec"].to_numpy()).astype(np.float64)
        lists = [np.asarray(() if s is None else s, dtype=np.int64) for s in users["seen"]]
        row, seen = np.repeat(np.arange(len(users)), [len(s) for s in lists]), np.concatenate(lists)
        place = np.minimum(np.searchsorted(block.ids, seen), len(block.ids) - 1)
        hit = block.ids[place] == seen
        row, place = row[hit], place[hit]
        for u0 in range(0, len(users), chunk):
            own = slice(*np.searchsorted(row, (u0, u0 + chunk)))

            def leave_out_seen(scores):
                scores[row[own] - u0, place[own]] = -np.inf

            parts.append(block.best(ids[u0:u0 + chunk], vectors[u0:u0 + chunk], k, EXACT, _rows_of(least, u0, chunk), leave_out_seen))
        return pd.concat(parts, ignore_index=True)
    return run


def top_unseen_by_dot(users: DataFrame, items: DataFrame, k: int,
                      user_block: int = DENSE_BLOCK_SIZE, item_block: int = DENSE_BLOCK_SIZE) -> DataFrame:
    """Per user, the k items with the highest factor dot product that the user has not seen.

    ``users``: (user_id, vec ARRAY<DOUBLE>, seen ARRAY<BIGINT>); ``items``: (item_id, vec).
    Every (user block, item block) pair is scored with matrix products that
    mask the seen items and keep the best k per user, so no user x item row is ever materialised.
    Output: user_id, rank (1..k), item_id, score; ties go to the smaller item id.
    """
    pairs = _paired_blocks(users.select(F.col("user_id").alias("id"), "vec", "seen"), user_block,
                           items.select(F.col("item_id").alias("id"), "vec"), item_block)
    found = _best_of_all_blocks(pairs, _unseen_block(k), "id BIGINT, neighbor BIGINT, score DOUBLE", ["id"], "neighbor", k, EXACT, _dot_candidates)
    return found.select(F.col("id").alias("user_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("neighbor").alias("item_id"), "score")


def _near_best(which, scores, k: int, decimals: int):
    """Marks the scores that can be among the ``k`` best of their target; ``which`` is sorted.

    Only long lists are searched, as those of a user who rated most films, so that they need not be sorted.
    """
    near = np.ones(len(which), dtype=bool)
    first = np.flatnonzero(np.diff(which, prepend=-1))
    n = np.diff(first, append=len(which))
    for start, size in zip(first[n > 4 * k].tolist(), n[n > 4 * k].tolist()):
        found = scores[start:start + size]
        # Scores that may round to the same value as the k-th best stay.
        near[start:start + size] = found >= np.partition(found, size - k)[size - k] - 2 * 10.0 ** -decimals
    return near


def _knn_block(n_neighbors: int, min_rating: float = 0.0, decimals: int = EXACT, chunk: int = SPARSE_CHUNK):
    def run(targets: pd.DataFrame, cands: pd.DataFrame | _Candidates) -> pd.DataFrame:
        block = _indexed(cands)
        cid = block.ids.astype(np.int64)
        parts = [pd.DataFrame({"user_id": cid[:0], "item_id": cid[:0], "j": cid[:0], "score": np.zeros(0), "r": np.zeros(0)})]
        for t0 in range(0, len(targets), chunk):
            part = targets.iloc[t0:t0 + chunk]
            items = part["id"].to_numpy(dtype=np.int64)
            sims = block.products(part["idx"].to_numpy(), part["val"].to_numpy())
            sims /= np.outer(part["norm"].to_numpy(), block.norms)
            lists = [np.asarray(u, dtype=np.int64) for u in part["tusers"]]
            row, users = np.repeat(np.arange(len(part)), [len(u) for u in lists]), np.concatenate(lists)
            # Each target user is one dimension, whose entries are the user's ratings.
            for which, c_row, rating in block.sharing(users):
                score = sims[row[which], c_row]
                ok = (score > 0) & (rating != 0) & (rating >= min_rating) & (cid[c_row] != items[row[which]])
                which, c_row, rating, score = which[ok], c_row[ok], rating[ok], score[ok]
                near = _near_best(which, score, n_neighbors, decimals)
                which, c_row, rating, score = which[near], c_row[near], rating[near], score[near]
                order = np.lexsort((c_row, -np.round(score, decimals), which))   # most similar first
                order = order[np.arange(len(order)) - np.searchsorted(which[order], which[order]) < n_neighbors]
                which, c_row = which[order], c_row[order]
                parts.append(pd.DataFrame({"user_id": users[which], "item_id": items[row[which]], "j": cid[c_row],
                                           "score": score[order], "r": rating[order]}))
        return pd.concat(parts, ignore_index=True)
    return run


def knn_neighbours(vectors: DataFrame, targets: DataFrame, n_neighbors: int,
                   block_size: int = SPARSE_BLOCK_SIZE, min_rating: float = 0.0, decimals: int = EXACT) -> DataFrame:
    """For each target (user_id, item_id), its ``n_neighbors`` best rated items by cosine.

    ``vectors``: item rating vectors (id, idx = user ids, val = ratings, norm).
    A neighbour of target (u, i) is an item j != i that u rated (its vector holds
    u) with similarity to i above 0; the best are the most similar, ties to the
    smaller j.  Only items rated at least ``min_rating`` count, and similarities are compared
    after rounding to ``decimals``.  Blocks of target items meet blocks of candidate items; each
    pair computes its similarities and keeps at most ``n_neighbors`` rows
    per target, so neither a similarity table nor per-user item pairs exist.
    Output: user_id, item_id, j, score, r (u's rating of j).
    """
    wanted = targets.groupBy(F.col("item_id").alias("id")).agg(F.collect_list("user_id").alias("tusers"))
    vectors = vectors.select("id", "idx", "val", "norm")
    found = _best_of_all_blocks(_paired_blocks(vectors.join(wanted, "id"), block_size, vectors, block_size),
                                _knn_block(n_neighbors, min_rating, decimals),
                                "user_id BIGINT, item_id BIGINT, j BIGINT, score DOUBLE, r DOUBLE",
                                ["user_id", "item_id"], "j", n_neighbors, decimals, _Candidates)
    return found.drop("rank")
