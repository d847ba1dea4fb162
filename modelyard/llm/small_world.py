"""A hierarchical navigable small-world graph in numpy, searched by many queries at once.

Vectors within a small angle of a node join its ball instead of the graph.  Groups of
copies of any size are then one node, and whole balls can be accepted by their radius.
"""

from __future__ import annotations

import numpy as np

BALL_ANGLE = 0.2  # radians; copies of one item lie closer, other items farther
_BATCH = 256
_COMPARED = 1 << 22  # cosines held at once when queries are compared with every vector


class SmallWorld:
    """Graph over the rows of ``vectors`` (unit length, double precision)."""

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 48, seed: int = 11):
        self.vectors, self.single = vectors, vectors.astype(np.float32)
        n = len(vectors)
        random = np.random.default_rng(seed)
        levels = np.minimum((-np.log(1 - random.random(n)) / np.log(links)).astype(int), 6)
        order = np.argsort(-levels, kind="stable")
        widths = [2 * links] + [links] * int(levels.max())
        self.neighbours = [np.full((n, w), -1, dtype=np.int32) for w in widths]
        self._closeness = [np.full((n, w), -2, dtype=np.float32) for w in widths]
        self.ball = np.full(n, -1)
        self.entry = int(order[0])
        self.ball[self.entry] = self.entry
        near = np.float32(np.cos(BALL_ANGLE))
        for b in range(1, n, _BATCH):
            batch = order[b:b + _BATCH]
            found = self._layers(self.single[batch], beam, levels[batch])
            ids, closeness = found[0]
            absorbed = closeness[:, 0] >= near
            self.ball[batch[absorbed]] = ids[absorbed, 0]
            fresh = np.flatnonzero(~absorbed)
            among = self.single[batch[fresh]] @ self.single[batch[fresh]].T
            kept: list[int] = []
            for i in range(len(fresh)):
                same = [j for j in kept if among[i, j] >= near] if (among[i, :i] >= near).any() else []
                self.ball[batch[fresh[i]]] = batch[fresh[same[0]]] if same else batch[fresh[i]]
                if not same:
                    kept.append(i)
            rows, among = fresh[kept], among[np.ix_(kept, kept)]
            np.fill_diagonal(among, -2)
            for layer, (ids, closeness) in enumerate(found):
                own = levels[batch[rows]] >= layer
                # Nodes that arrive together are each other's candidates too.
                ids = np.hstack([ids[rows[own]], np.tile(batch[rows[own]], (own.sum(), 1))])
                closeness = np.hstack([closeness[rows[own]], among[np.ix_(own, own)]])
                self._connect(layer, batch[rows[own]], ids, closeness)
        del self._closeness
        order = np.argsort(self.ball, kind="stable")
        self.members, sorted_balls = order, self.ball[order]
        self.first = np.searchsorted(sorted_balls, np.arange(n + 1))
        cosine = np.einsum("ij,ij->i", vectors, vectors[self.ball])
        self.radius = np.zeros(n)
        np.maximum.at(self.radius, self.ball, np.arccos(np.clip(cosine, -1, 1)))

    def _connect(self, layer: int, nodes: np.ndarray, ids: np.ndarray, closeness: np.ndarray) -> None:
        """Link nodes with their closest candidates, and those back where the node is close enough."""
        if not len(nodes):
            return
        table, known = self.neighbours[layer], self._closeness[layer]
        width = min(table.shape[1] if layer else table.shape[1] // 2, ids.shape[1])
        best = np.argsort(-closeness, axis=1)[:, :width]
        ids, closeness = np.take_along_axis(ids, best, 1), np.take_along_axis(closeness, best, 1)
        ids = np.where(closeness > -2, ids, -1)
        table[nodes, :width], known[nodes, :width] = ids, closeness
        target, source, value = ids.ravel(), np.repeat(nodes, width), closeness.ravel()
        left = target >= 0
        while left.any():
            target, source, value = target[left], source[left], value[left]
            _, now = np.unique(target, return_index=True)
            t, s, v = target[now], source[now], value[now]
            slot = known[t].argmin(axis=1)
            better = (v > known[t, slot]) & ~(table[t] == s[:, None]).any(axis=1)
            table[t[better], slot[better]], known[t[better], slot[better]] = s[better], v[better]
            left = np.ones(len(target), dtype=bool)
            left[now] = False

    def _beam_search(self, layer: int, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The closest nodes found per query, best first; -1 and -2 fill missing places."""
        table, n = self.neighbours[layer], len(queries)
        seen = np.full((n, len(self.single)), -1, dtype=np.int16)
        ids = np.full((n, max(beam, starts.shape[1])), -1, dtype=np.int32)
        closeness = np.full(ids.shape, -2, dtype=np.float32)
        ids[:, :starts.shape[1]] = starts
        row, place = np.nonzero(ids >= 0)
        closeness[row, place] = np.einsum("ij,ij->i", self.single[ids[row, place]], queries[row])
        seen[row, ids[row, place]] = 0
        open_ = ids >= 0
        active = np.arange(n)
        while len(active):
            waiting = np.where(open_[active], closeness[active], -2)
            pick = np.argpartition(-waiting, min(4, waiting.shape[1] - 1), axis=1)[:, :4]
            valid = np.take_along_axis(waiting, pick, 1) > -2
            go = valid.any(axis=1)
            active, pick, valid = active[go], pick[go], valid[go]
            if not len(active):
                break
            each = active[:, None]
            nodes = np.where(valid, ids[each, pick], -1)
            open_[each, pick] = False
            ahead = np.where(nodes[:, :, None] >= 0, table[nodes], -1).reshape(len(active), -1)
            place = np.broadcast_to(np.arange(ahead.shape[1], dtype=np.int16), ahead.shape)
            new = (ahead >= 0) & (seen[each, ahead] < 0)
            r, c = np.nonzero(new)
            seen[active[r], ahead[r, c]] = place[r, c]
            once = seen[active[r], ahead[r, c]] == place[r, c]  # two picks may share a neighbour
            r, c = r[once], c[once]
            value = np.full(ahead.shape, -2, dtype=np.float32)
            value[r, c] = np.einsum("ij,ij->i", self.single[ahead[r, c]], queries[active[r]])
            all_values = np.hstack([closeness[active], value])
            keep = np.argpartition(-all_values, beam - 1, axis=1)[:, :ids.shape[1]]
            closeness[active] = np.take_along_axis(all_values, keep, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], ahead]), keep, 1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], value > -2]), keep, 1)
        best = np.argsort(-closeness, axis=1)
        ids, closeness = np.take_along_axis(ids, best, 1), np.take_along_axis(closeness, best, 1)
        return np.where(closeness > -2, ids, -1), closeness

    def _layers(self, queries: np.ndarray, beam: int, levels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search from the top layer down; the result of each layer, lowest first."""
        starts, found = np.full((len(queries), 1), self.entry), []
        for layer in range(len(self.neighbours) - 1, -1, -1):
            width = beam if not layer or (levels >= layer).any() else 8
            ids, closeness = self._beam_search(layer, queries, starts, width)
            found.append((ids, closeness))
            starts = ids[:, :8]
        return found[::-1]

    def nodes_near(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes closest to each query and their cosines, best first."""
        return self._layers(queries.astype(np.float32), beam, np.zeros(len(queries), dtype=int))[0]

    def beam_for(self, cosine: float, recall: float, start: int = 32, probes: int = 256, seed: int = 13) -> int:
        """The first beam, doubling from ``start``, that finds enough of links that just qualify.

        The audit plants queries at exactly ``cosine`` from known nodes, the hardest links there are.
        A beam that would look at as many neighbours as there are vectors is no gain over comparing
        them all, which the number of vectors as beam stands for.
        """
        random = np.random.default_rng(seed)
        nodes = np.unique(self.ball)
        nodes = random.choice(nodes, min(probes, len(nodes)), replace=False)
        own = self.vectors[nodes]
        side = random.normal(size=own.shape)
        side -= np.einsum("ij,ij->i", side, own)[:, None] * own
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
        queries, beam = cosine * own + np.sqrt(1 - cosine ** 2) * side, start
        while beam * self.neighbours[0].shape[1] < len(self.vectors):
            if (self.nodes_near(queries, beam)[0] == nodes[:, None]).any(axis=1).mean() >= recall:
                return beam
            beam *= 2
        return len(self.vectors)

    def links(self, queries: np.ndarray, cosine: float, beam: int, joined: np.ndarray,
              own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors within ``cosine`` of each query: query, one such vector, how many it stands for.

        ``own`` is each query's number in the graph, which doesn't count, or -1.  There is one row per
        ball: every vector of a ball is within ``cosine`` of its node, so one link keeps all of them
        connected.  Where the
        beam may be too short for all balls, the query is compared with every vector and has one row;
        ``joined``, which holds a vector of the same component for each vector, then connects the rest.
        """
        limit = np.arccos(cosine)
        reach = np.cos(min(limit + BALL_ANGLE + 0.01, np.pi))
        if beam >= len(self.vectors):
            return self._compare_all(queries, np.arange(len(queries)), cosine, joined, own)
        ids, closeness = self.nodes_near(queries, beam)
        full = closeness[:, -1] > reach
        closeness[full] = -2
        compared = self._compare_all(queries, np.flatnonzero(full), cosine, joined, own)
        row, place = np.nonzero(closeness > reach)
        node = ids[row, place]
        exact = np.einsum("ij,ij->i", queries[row], self.vectors[node])
        sizes = self.first[node + 1] - self.first[node]
        inside = np.arccos(np.clip(exact, -1, 1)) + self.radius[node] < limit - 1e-6
        count, linked = np.where(inside, sizes, 0), node.copy()
        alone = ~inside & (sizes == 1)
        count[alone] = exact[alone] >= cosine
        for i in np.flatnonzero(~inside & (sizes > 1)):
            members = self.members[self.first[node[i]]:self.first[node[i] + 1]]
            near = members[self.vectors[members] @ queries[row[i]] >= cosine]
            count[i] = len(near)
            linked[i] = near[0] if len(near) else -1
        count -= (count > 0) & (own[row] >= 0) & (self.ball[own[row]] == node)
        hit = count > 0
        return tuple(np.concatenate(both) for both in zip((row[hit], linked[hit], count[hit]), compared))

    def _compare_all(self, queries: np.ndarray, rows: np.ndarray, cosine: float, joined: np.ndarray,
                     own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The links of the queries ``rows`` by their cosine with every vector, one row each."""
        count, linked = np.zeros(len(rows), dtype=int), np.full(len(rows), -1)
        step = max(1, _COMPARED // len(self.vectors))
        for at in range(0, len(rows), step):
            for i, near in enumerate(queries[rows[at:at + step]] @ self.vectors.T >= cosine, at):
                found = np.flatnonzero(near)
                if not len(found):
                    continue
                count[i], linked[i] = len(found) - near[own[rows[i]]] * (own[rows[i]] >= 0), found[0]
                root = joined[found]
                while (joined[root] != root).any():
                    root = joined[root]
                joined[root] = joined[found] = root.min()
        hit = count > 0
        return rows[hit], linked[hit], count[hit]
