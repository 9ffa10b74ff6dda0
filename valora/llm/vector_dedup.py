"""Near-duplicate vectors by small-world graphs: one per shard, asked by every shard of the same label."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from valora.operators.components import connected_components
from valora.session import shared_dir
from valora.shipping import ship_by_value

#: Distinct vectors of a shard, about; a task holds two shards and their matrix of links.
SHARD_ROWS = 8_192
#: Neighbours of a node in the upper layers; the lowest layer has twice as many.
DEGREE = 12
#: Vectors searched side by side, and places of a beam that are followed at once.
BATCH, AHEAD = 512, 4
#: First beam width, queries that are audited, and the share of their true links that must be found.
BEAM, AUDITED, LEAST_RECALL = 24, 512, 0.99
#: Share of the audited vectors whose nearest other one a search must find; it lies farther off than links do.
LEAST_NEAREST = 0.9


class Graph:
    """Hierarchical navigable small world over unit vectors.

    Nodes are ordered by height: layer k holds the first ``sizes[k]`` of them,
    so that each layer is the beginning of the one below.
    """

    def __init__(self, units: np.ndarray):
        self.units = units
        self.sizes, n = [len(units)], len(units) // DEGREE
        while n >= DEGREE:
            self.sizes.append(n)
            n //= DEGREE
        self.layers = [np.full((size, DEGREE * (2 if k == 0 else 1)), -1, np.int32)
                       for k, size in enumerate(self.sizes)]
        done = 1
        while done < len(units):
            stop = min(len(units), done + min(done, BATCH))
            self._insert(done, stop)
            done = stop

    def _insert(self, start: int, stop: int) -> None:
        """Link nodes ``start`` to ``stop`` to earlier ones and to each other, layer by layer from the top."""
        new = np.arange(start, stop)
        near = np.zeros((len(new), 1), np.int64)
        for k in range(len(self.layers) - 1, -1, -1):
            width = 2 * DEGREE
            near = self._walk(self.units[new], near, k, width if start < self.sizes[k] else 1)[0]
            inside = new < self.sizes[k]
            if inside.any():
                mine, found = new[inside], near[inside]
                others = np.broadcast_to(mine, (len(mine), len(mine)))
                beside = self.units[mine] @ self.units[mine].T
                np.fill_diagonal(beside, -np.inf)
                top = np.argsort(-beside, axis=1, kind="stable")[:, :DEGREE]
                peers = np.where(np.take_along_axis(beside, top, 1) > -np.inf, np.take_along_axis(others, top, 1), -1)
                self.layers[k][mine] = self._choose(mine, np.hstack([found, peers]), self.layers[k].shape[1])
                self._link_back(mine, k)

    def _choose(self, nodes: np.ndarray, options: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours for each node: near ones that no nearer choice stands in front of, then the rest."""
        near = np.einsum("nd,nkd->nk", self.units[nodes], self.units[options])
        near[(options < 0) | (options == nodes[:, None])] = -np.inf
        order = np.argsort(-near, axis=1, kind="stable")
        options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
        repeated = np.zeros(options.shape, bool)
        repeated[:, 1:] = options[:, 1:] == options[:, :-1]
        near[repeated] = -np.inf
        between = np.einsum("nkd,njd->nkj", self.units[options], self.units[options])
        front = np.zeros(options.shape, bool)
        for k in range(options.shape[1]):
            hidden = (front[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
            front[:, k] = ~hidden & (near[:, k] > -np.inf)
        rank = np.argsort(np.where(near == -np.inf, 2, np.where(front, 0, 1)), axis=1, kind="stable")[:, :count]
        chosen = np.where(np.take_along_axis(near, rank, 1) > -np.inf, np.take_along_axis(options, rank, 1), -1)
        return np.pad(chosen, ((0, 0), (0, count - chosen.shape[1])), constant_values=-1)

    def _link_back(self, nodes: np.ndarray, k: int) -> None:
        """Offer each node to its neighbours, which keep the best of what they have and are offered."""
        layer = self.layers[k]
        offered, to = np.repeat(nodes, layer.shape[1]), layer[nodes].ravel()
        offered, to = offered[to >= 0], to[to >= 0]
        near = np.einsum("nd,nd->n", self.units[offered], self.units[to])
        order = np.lexsort((-near, to))
        offered, to = offered[order], to[order]
        targets, first = np.unique(to, return_index=True)
        place = np.arange(len(to)) - np.repeat(first, np.diff([*first, len(to)]))
        kept = place < layer.shape[1]
        offers = np.full((len(targets), layer.shape[1]), -1, np.int64)
        offers[np.searchsorted(targets, to[kept]), place[kept]] = offered[kept]
        for at in range(0, len(targets), BATCH):
            part = targets[at:at + BATCH]
            layer[part] = self._choose(part, np.hstack([layer[part], offers[at:at + BATCH]]), layer.shape[1])

    def _walk(self, queries: np.ndarray, starts: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes for each query, and their cosines, following a beam through layer ``k``."""
        layer = self.layers[k]
        beam = np.full((len(queries), width), -1, np.int64)
        starts = starts[:, :width]
        beam[:, :starts.shape[1]] = starts
        near = np.where(beam >= 0, np.einsum("nd,nkd->nk", queries, self.units[beam]), -np.inf)
        followed = beam < 0
        # What a beam has dropped was worse than all it holds since, so each query meets a node once.
        met = np.zeros((len(queries), len(layer)), bool)
        row, column = np.nonzero(beam >= 0)
        met[row, beam[row, column]] = True
        while (active := np.flatnonzero(~followed.all(axis=1))).size:
            b, s, f = beam[active], near[active], followed[active]
            lead = np.argsort(np.where(f, np.inf, -s), axis=1, kind="stable")[:, :AHEAD]
            open_ = ~np.take_along_axis(f, lead, 1)
            np.put_along_axis(f, lead, True, 1)
            steps = np.where(open_[:, :, None], layer[np.take_along_axis(b, lead, 1)], -1).reshape(len(active), -1)
            steps = np.sort(steps, axis=1)
            steps[:, 1:][steps[:, 1:] == steps[:, :-1]] = -1
            steps[met[active[:, None], steps]] = -1
            row, column = np.nonzero(steps >= 0)
            new = steps[row, column]
            met[active[row], new] = True
            cosines = np.full(steps.shape, -np.inf, near.dtype)
            cosines[row, column] = np.einsum("nd,nd->n", queries[active[row]], self.units[new])
            all_ids, all_near = np.hstack([b, steps]), np.hstack([s, cosines])
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            near[active] = np.take_along_axis(all_near, best, 1)
            beam[active] = np.where(near[active] > -np.inf, np.take_along_axis(all_ids, best, 1), -1)
            followed[active] = np.take_along_axis(np.hstack([f, steps < 0]), best, 1) | (beam[active] < 0)
        return beam, near

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``width`` nodes found for each query, -1 where there are fewer, and their cosines."""
        near = np.zeros((len(queries), 1), np.int64)
        for k in range(len(self.layers) - 1, 0, -1):
            near = self._walk(queries, near, k, 4)[0]
        return self._walk(queries, near, 0, width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _first_width(graph: Graph, queries: np.ndarray, truth: np.ndarray, nearest: np.ndarray, loose: np.float32) -> int:
    """The beam width at which audited queries alone find enough, so that the others needn't be asked with narrower ones.

    Queries in crowds count as if they found everything: what they reach is known once all are asked.
    """
    width, row = BEAM, np.arange(len(queries))
    while width < truth.shape[1]:
        found, near = graph.search(queries, width)
        hits = np.zeros(truth.shape, bool)
        hits[np.repeat(row, found.shape[1])[found.ravel() >= 0], found[found >= 0]] = True
        hits[(near >= loose).all(axis=1)] = True
        if (hits & truth).sum() >= LEAST_RECALL * truth.sum() and hits[row, nearest].mean() >= LEAST_NEAREST:
            break
        width *= 2
    return width


def find_links(asking: np.ndarray, graph: Graph, vectors: np.ndarray, threshold: float, same: bool = False) -> np.ndarray:
    """Matrix of links from ``asking`` vectors to the graph's, with cosines checked in double precision.

    The beam is doubled until an audited part of the queries finds nearly all
    links that a full comparison finds, and most of their nearest vectors,
    linked or not, so that an audit also tells something where links are few.
    If both sides are the ``same``, a vector itself counts as neither.  Queries whose beam holds nothing but
    links lie in crowds wider than the beam: they are compared with all
    vectors that such queries reached, and with those whose graph links lead there.
    """
    queries, loose = _unit(asking).astype(np.float32), np.float32(threshold - 1e-5)
    audited = np.unique(np.linspace(0, len(asking) - 1, AUDITED).astype(int))
    cosines = _unit(asking[audited]) @ _unit(vectors).T
    if same:
        cosines[np.arange(len(audited)), audited] = -np.inf
    truth, nearest = cosines >= threshold, cosines.argmax(axis=1)
    width = _first_width(graph, queries[audited], truth, nearest, loose)
    while True:
        near_found = np.zeros(len(audited), bool)
        links = np.zeros((len(asking), len(vectors)), bool)
        crowded = np.zeros(len(asking), bool)
        for at in range(0, len(asking), BATCH):
            found, near = graph.search(queries[at:at + BATCH], min(width, len(vectors)))
            row, column = np.nonzero(near >= loose)
            links[at + row, found[row, column]] = True
            crowded[at:at + BATCH] = (near >= loose).all(axis=1)
            here = np.flatnonzero((audited >= at) & (audited < at + BATCH))
            near_found[here] = (found[audited[here] - at] == nearest[here, None]).any(axis=1)
        # Nodes in the midst of a crowd may have no links to them, only links to it.
        reached, steps = links[crowded].any(axis=0), graph.layers[0]
        reached = np.flatnonzero(reached | (reached[steps] & (steps >= 0)).any(axis=1))
        for part in np.array_split(np.flatnonzero(crowded), 1 + crowded.sum() // BATCH):
            links[np.ix_(part, reached)] |= queries[part] @ graph.units[reached].T >= loose
        row, column = np.nonzero(links)
        for at in range(0, len(row), 65_536):
            i, j = row[at:at + 65_536], column[at:at + 65_536]
            a, b = asking[i], vectors[j]
            cosine = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
            links[i, j] = cosine >= threshold
        near_found |= links[audited, nearest]
        if width >= len(vectors) or ((links[audited] & truth).sum() >= LEAST_RECALL * truth.sum()
                                     and near_found.mean() >= LEAST_NEAREST):
            return links
        width *= 2


def _lowest_reached(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest id that each left and right vector reaches through the links of one matrix."""
    most = np.iinfo(np.int64).max
    while True:
        low_left = np.minimum(left, np.where(links, right[None, :], most).min(axis=1, initial=most))
        low_right = np.minimum(right, np.where(links, low_left[:, None], most).min(axis=0, initial=most))
        if (low_left == left).all() and (low_right == right).all():
            return left, right
        left, right = low_left, low_right


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """A shard's vectors with their graph, as one row."""
    rows = rows.sort_values("node")
    # The order decides the nodes' heights and must not follow the data.
    rows = rows.iloc[np.random.default_rng(0).permutation(len(rows))]
    vectors = np.stack(rows["embedding"]).astype(np.float64)
    graph = Graph(_unit(vectors).astype(np.float32))
    return pd.DataFrame({
        "label": rows["label"].iloc[:1], "size": [vectors.shape[1]], "shard": rows["shard"].iloc[:1].to_numpy(),
        "shards": rows["shards"].iloc[:1].to_numpy(), "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
        "copies": [rows["copies"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
        "layers": [[layer.tobytes() for layer in graph.layers]]})


def _open(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    vectors = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
    graph = Graph.__new__(Graph)
    graph.units = _unit(vectors).astype(np.float32)
    graph.layers = [np.frombuffer(layer, np.int32).reshape(-1, DEGREE * (2 if k == 0 else 1))
                    for k, layer in enumerate(row["layers"])]
    return np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64), vectors, graph


def _meet(threshold: float):
    def meet(shards: pd.DataFrame) -> pd.DataFrame:
        """Links between two shards, or within one: each vector's number of them and the lowest node it reaches."""
        first, last = _open(shards.iloc[0]), _open(shards.iloc[-1])
        links = find_links(first[2], last[3], last[2], threshold, same=len(shards) == 1)
        links |= find_links(last[2], first[3], first[2], threshold).T if len(shards) > 1 else links.T
        if len(shards) == 1:
            np.fill_diagonal(links, False)
        left, right = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
        links = links[np.ix_(left, right)]
        low_left, low_right = _lowest_reached(links, first[0][left], last[0][right])
        sides = [(first[0][left], links @ last[1][right], low_left)]
        if len(shards) > 1:
            sides.append((last[0][right], links.T @ first[1][left], low_right))
        return pd.concat([pd.DataFrame({"node": n, "links": k, "low": low}) for n, k, low in sides])

    return meet


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Each vector's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and length link at a cosine of ``threshold`` or
    more.  Equal vectors are one node, so copies cost no comparisons; nodes of
    a label are dealt into shards, each shard gets a graph, and each two
    shards search each other's.  ``component_id`` is the lowest vec_id that
    links reach, the vector's own included; ``kept`` marks the vectors that
    have it.

    Defined cases: vectors that are null, empty, zero or have null, infinite
    or NaN components, and those with a null label, link with nothing;
    repeated rows are vectors each and link with each other; a null vec_id
    never names a component unless no other is in it; extra columns are
    ignored; an empty table gives an empty result.
    """
    shared_dir(vectors.sparkSession)
    exact = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", exact.alias("embedding"), sound.alias("sound"))
    nodes = (rows.where("sound").groupBy("label", "embedding")
             .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
             .withColumn("node", F.monotonically_increasing_id())).checkpoint()
    counts = nodes.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(counts, "label").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    shards = dealt.groupBy("label", F.size("embedding"), "shard").applyInPandas(
        _build, "label int, size int, shard int, shards int, nodes binary, copies binary, vectors binary, "
                "layers array<binary>")
    pairs = shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    found = (pairs.groupBy("label", "size", F.least("shard", "other"), F.greatest("shard", "other"))
             .applyInPandas(_meet(threshold), "node long, links long, low long")).checkpoint()
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(linked, "node", "left").join(reached, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(lowest, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~F.col("sound")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (rows.where("sound").join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .unionAll(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


ship_by_value(__name__)
