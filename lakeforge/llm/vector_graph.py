"""Near-duplicate embeddings by range search over a pruned neighbour graph."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import components, stored

# Least vectors per shard, neighbours kept per node and shard, candidates they
# are picked from, and by how much a kept neighbour must beat a pruned one.
SHARD, DEGREE, NEAR, FAR, ALPHA = 512, 16, 48, 16, 1.2
# Start nodes per shard, and expansions outside the range before a search ends.
MEDOIDS, PATIENCE = 16, 32
# Vectors compared with all at first and at a time, how many in small groups are
# enough to judge by, and the most links of a vector in a small group.
AUDITED, AUDIT_BLOCK, ENOUGH, FEW = 2048, 512, 100, 16
# Nodes whose edges are picked at a time: bounds the memory of a large shard.
BUILD_BLOCK = 256


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as 64-bit floats of length 1, null where there is no direction."""
    for batch in batches:
        units = []
        for value in batch["vector"].to_pylist():
            x = np.array([np.nan if v is None else v for v in value or []], float)
            top = np.abs(x).max(initial=0)
            x = x / top if np.isfinite(top) and top > 0 else x[:0]
            units.append((x / np.linalg.norm(x)).tobytes() if len(x) else None)
        yield pa.record_batch([batch["id"], batch["label"], pa.array(units, pa.binary())], names=["id", "label", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def prune(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a robust-pruned graph over unit vectors.

    Each node takes its closest candidate again and again; a candidate that is
    clearly closer to a taken one than to the node itself is dropped.  Random
    candidates beside the nearest ones lead out of dense groups.
    """
    n, edges, rng = len(vectors), [], np.random.default_rng(seed)
    for start in range(0, n if n > 1 else 0, BUILD_BLOCK):
        nodes = np.arange(start, min(start + BUILD_BLOCK, n))
        rows = np.arange(len(nodes))
        sims = vectors[nodes] @ vectors.T
        sims[rows, nodes] = -np.inf
        near = np.argpartition(-sims, min(NEAR, n - 1) - 1, axis=1)[:, :min(NEAR, n - 1)]
        pool = np.hstack([near, rng.integers(0, n, (len(nodes), FAR))])
        left = np.where(pool == nodes[:, None], np.inf, np.arccos(np.clip(sims[rows[:, None], pool], -1, 1)))
        own, candidates = left.copy(), vectors[pool]
        for _ in range(DEGREE):
            best = left.argmin(1)
            going = np.flatnonzero(np.isfinite(left[rows, best]))
            if not len(going):
                break
            taken = pool[going, best[going]]
            edges.append((nodes[going], taken))
            between = np.arccos(np.clip((candidates[going] @ vectors[taken][:, :, None])[:, :, 0], -1, 1))
            covered = (ALPHA * between <= own[going]) | (pool[going] == taken[:, None])
            left[going] = np.where(covered, np.inf, left[going])
    if not edges:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([e[0] for e in edges]), np.concatenate([e[1] for e in edges])


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    """The edges of one shard, in both directions."""
    ids = frame["id"].to_numpy()
    a, b = prune(_matrix(frame["unit"]), len(ids))
    return pd.DataFrame({"id": ids[np.append(a, b)], "to": ids[np.append(b, a)]}).drop_duplicates()


def range_search(nodes: np.ndarray, begins: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """Which nodes each query finds with similarity ``least`` or more.

    The search starts at medoids and always expands the closest node met.  It
    goes on while that node is in range, and for ``PATIENCE`` steps outside.
    The neighbours of node ``i`` are ``neighbours[begins[i]:begins[i + 1]]``.
    """
    anchors = np.unique(np.linspace(0, len(nodes) - 1, MEDOIDS).astype(int))
    group = (nodes @ nodes[anchors].T).argmax(1)
    starts = [own[(nodes[own] @ nodes[own].sum(0)).argmax()] for k in range(len(anchors)) if len(own := np.flatnonzero(group == k))]
    met = np.full((len(queries), len(nodes)), -np.inf)
    met[:, starts] = queries @ nodes[starts].T
    waiting = met.copy()
    active, outside = np.arange(len(queries)), np.zeros(len(queries), int)
    while len(active):
        best = waiting[active].argmax(1)
        value = waiting[active, best]
        outside[active] += value < least
        go_on = (value > -np.inf) & (outside[active] <= PATIENCE)
        active, best = active[go_on], best[go_on]
        waiting[active, best] = -np.inf
        sizes = begins[best + 1] - begins[best]
        node = neighbours[np.arange(sizes.sum()) + np.repeat(begins[best] - np.cumsum(sizes) + sizes, sizes)]
        q = np.repeat(active, sizes)
        new = met[q, node] == -np.inf
        q, node = q[new], node[new]
        met[q, node] = waiting[q, node] = np.einsum("ij,ij->i", queries[q], nodes[node])
    return met >= least


def _search(least: float, exact: bool, graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Per query the copies it links to, and for queries and nodes the
    smallest id that the links found here connect them with.  ``exact``
    compares every query with every node instead of following the graph."""
    if graph.empty or asked.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    graph = graph.sort_values("id")
    ids, queries = graph["id"].to_numpy(), asked["id"].to_numpy()
    listed = np.concatenate([np.asarray(n, np.int64) for n in graph["neighbours"]])
    owner = np.repeat(np.arange(len(ids)), [len(n) for n in graph["neighbours"]])
    at = np.minimum(np.searchsorted(ids, listed), len(ids) - 1)
    here = ids[at] == listed
    neighbours, begins = at[here], np.concatenate([[0], np.cumsum(np.bincount(owner[here], minlength=len(ids)))])
    nodes, home, copies = _matrix(graph["unit"]), graph["home"].to_numpy(bool), graph["copies"].to_numpy()
    vectors, links = _matrix(asked["unit"]), np.zeros(len(queries), int)
    node_root, query_root = ids.copy(), queries.copy()
    step = max(1, (1 << 19) // len(ids))
    found = []
    for k in range(0, len(queries), step):
        asking = vectors[k:k + step]
        hits = asking @ nodes.T >= least if exact else range_search(nodes, begins, neighbours, asking, least)
        links[k:k + step] = (hits & home & (ids != queries[k:k + step, None])) @ copies
        q, node = np.nonzero(hits)
        found.append((q + k, node))
    q, node = (np.concatenate(x) for x in zip(*found))
    while len(q):
        lower = np.minimum(query_root[q], node_root[node])
        if (query_root[q] == lower).all() and (node_root[node] == lower).all():
            break
        np.minimum.at(query_root, q, lower)
        np.minimum.at(node_root, node, lower)
    return pd.DataFrame({"id": np.append(queries, ids), "links": np.append(links, np.zeros(len(ids), int)),
                         "root": np.append(query_root, node_root)}).query("links > 0 or id != root")


def _route(pivots: dict[int, np.ndarray], first: dict[int, int], nearest: int, reach: float,
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the shards of each vector, the closest pivot's first: ``nearest``
    of them and all whose pivot has similarity ``reach`` or more."""
    for batch in batches:
        labels = np.array(batch["label"].to_pylist())
        shards: list = [None] * batch.num_rows
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            sims = _matrix(batch["unit"].take(pa.array(own)).to_pylist()) @ pivots[label].T
            order = np.argsort(-sims, axis=1, kind="stable")
            used = np.maximum((sims >= reach).sum(1), min(nearest, sims.shape[1]))
            for i, ranked, n in zip(own, order, used):
                shards[i] = ranked[:n] + first[label]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int64()))],
                                         [*batch.schema.names, "shards"])


def _count_links(sample: pd.DataFrame, least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, total = sample["id"].to_numpy(), np.zeros(len(sample), np.int64)
    asked = {label: (own.index.to_numpy(), _matrix(own["unit"])) for label, own in sample.reset_index(drop=True).groupby("label")}
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in asked.keys() & set(labels.tolist()):
            rows = batch.take(pa.array(np.flatnonzero(labels == label)))
            units, (places, vectors) = _matrix(rows["unit"].to_pylist()), asked[label]
            for k in range(0, len(places), AUDIT_BLOCK):
                own = places[k:k + AUDIT_BLOCK]
                near = (vectors[k:k + AUDIT_BLOCK] @ units.T >= least) & (ids[own, None] != rows["id"].to_numpy())
                total[own] += near @ rows["copies"].to_numpy()
    yield pa.record_batch([pa.array(ids), pa.array(total)], names=["id", "n"])


def audit_recall(vectors: DataFrame, found: DataFrame, least: float, most: int = 16 * SHARD) -> float | None:
    """Mean share of its true links that a vector with links has found.

    Hashed vectors are compared with all, and more of them, up to ``most``,
    until enough have a few links.  Vectors with few links and with many are
    judged apart, and the lower mean counts, so that dense groups don't hide
    what small ones lose.  If too few vectors have links to judge by, and not
    all were compared, the result is null.
    """
    drawn = AUDITED
    while True:
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(drawn).select("id", "label", "unit").toPandas()
        if sample.empty:
            return 1.0
        true = (vectors.select("id", "label", "unit", "copies")
                .mapInArrow(partial(_count_links, sample, least), "id long, n long")
                .groupBy("id").agg(F.sum("n").alias("n")).where("n > 0"))
        share = F.least("n", F.coalesce("links", F.lit(0))) / F.col("n")
        groups = (true.join(found, "id", "left").groupBy((F.col("n") <= FEW).alias("few"))
                  .agg(F.count("*").alias("linked"), F.avg(share).alias("recall")).collect())
        whole = len(sample) < drawn
        if whole or drawn >= most or any(g["few"] and g["linked"] >= ENOUGH for g in groups):
            shown = whole or sum(g["linked"] for g in groups) >= ENOUGH
            return min((g["recall"] for g in groups), default=1.0) if shown else None
        drawn = min(4 * drawn, most)


def plant_queries(vectors: DataFrame, least: float) -> DataFrame:
    """Hashed vectors, each turned in a random direction until its cosine with
    itself is just above ``least``.  A search has to find at least the vector
    that a query was made from."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "label", "unit").toPandas()
    rng, cosine, turned = np.random.default_rng(1), least + 0.05 * (1 - least), []
    for unit in sample["unit"]:
        x = np.frombuffer(unit)
        aside = rng.normal(size=len(x))
        aside -= (aside @ x) * x
        y = cosine * x + math.sqrt(1 - cosine ** 2) * aside / max(np.linalg.norm(aside), 1e-9)
        turned.append((y / np.linalg.norm(y)).tobytes())
    rows = list(zip((-1 - np.arange(len(sample))).tolist(), sample["label"].tolist(), turned, [1] * len(sample)))
    return vectors.sparkSession.createDataFrame(rows, "id long, label long, unit binary, copies long")


def _routed(vectors: DataFrame, pivots: dict, first: dict, nearest: int, reach: float) -> DataFrame:
    return vectors.mapInArrow(partial(_route, pivots, first, nearest, reach),
                              "id long, label long, unit binary, copies long, shards array<long>")


def _build_graph(vectors: DataFrame, pivots: dict, first: dict, size: int) -> tuple[DataFrame, DataFrame]:
    """The graph, stored: every vector in the shards of its two closest pivots
    with its neighbours; and into how many parts each shard is split."""
    member = stored(_routed(vectors, pivots, first, 2, 2.0).select("id", "unit", "copies", F.posexplode("shards").alias("rank", "shard")),
                    "members")
    counts = member.groupBy("shard").agg(F.count("*").alias("n")).collect()
    part = vectors.sparkSession.createDataFrame([(r["shard"], -(-r["n"] // (2 * size))) for r in counts], "shard long, parts long")
    member = member.join(F.broadcast(part), "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("parts")
    edges = member.select("shard", "part", "id", "unit").groupBy("shard", "part").applyInPandas(_build, "id long, to long")
    lists = edges.groupBy("id").agg(F.collect_set("to").alias("neighbours"))
    return stored(member.join(lists, "id", "left").select(
        "shard", "part", "id", "unit", "copies", (F.col("rank") == 0).alias("home"),
        F.coalesce("neighbours", F.array().cast("array<long>")).alias("neighbours")), "graph"), part


def _search_links(graph: DataFrame, part: DataFrame, routed: DataFrame, size: int, least: float, exact: bool = False) -> DataFrame:
    """Search the graph with every routed vector, and store what is found.  An
    ``exact`` search needs each node in one shard only."""
    asked = (routed.select("id", "unit", F.explode("shards").alias("shard")).join(F.broadcast(part), "shard")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    blocks = {(r["shard"], r["part"]): -(-r["n"] // (8 * size))
              for r in asked.groupBy("shard", "part").agg(F.count("*").alias("n")).collect()}
    block = graph.sparkSession.createDataFrame([(*k, n) for k, n in sorted(blocks.items())], "shard long, part long, blocks long")
    unit_key = ["shard", "part", "block"]
    asked = (asked.join(F.broadcast(block), ["shard", "part"])
             .select("shard", "part", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), "id", "unit"))
    nodes = ((graph.where("home") if exact else graph).join(F.broadcast(block), ["shard", "part"])
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks"))
    found = nodes.groupBy(*unit_key).cogroup(asked.groupBy(*unit_key)).applyInPandas(
        lambda g, a: _search(least, exact, g, a), "id long, links long, root long")
    return stored(found, "found_links")


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = 0.93, recall: float = 0.95) -> DataFrame:
    """Link vectors of equal label with a cosine of ``least`` or more.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the vector's own).

    Equal directions are merged first and count as often as they occur.  Each
    vector joins the shards of its two closest pivots; pivots are every n-th
    vector by hash, n growing with the root of the row count, and large shards
    are split.  Every shard gives a robust-pruned graph, and a node's lists
    are united over its shards.  Every vector then searches the graphs of its
    closest pivots, found cosines being exact in double precision.  Hashed
    vectors are compared with all to measure recall; where too few of them have
    links, queries planted just inside the range are searched instead.  Below
    ``recall`` the search is repeated over twice as many shards.  If that is not
    enough even over all shards of a label, its vectors are compared with each
    other.

    Vectors that are null, empty, zero or hold null or non-finite parts, and
    those without a label or id, link with nothing; so do vectors of different
    length.  Repeated rows count as vectors of their own.  Further
    columns are ignored; an empty table gives an empty result.
    """
    label = F.col(label_col).cast("long")
    units = rows.select(F.col(id_col).cast("long").alias("id"), label.alias("label"), F.col(vector_col).alias("vector"))
    hashes = [F.xxhash64("label", "unit").alias("h1"), F.xxhash64(F.lit("second"), "label", "unit").alias("h2")]
    every = stored(units.mapInArrow(_unit_vectors, "id long, label long, unit binary")
                   .withColumn("valid", F.expr("id is not null and label is not null and unit is not null"))
                   .select("*", *hashes), "unit_vectors")
    merged = stored(every.where("valid").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.any_value(F.xxhash64("label", F.length("unit"))).alias("label"), F.any_value("unit").alias("unit"),
        F.count("*").alias("copies")), "distinct_vectors")
    vectors = merged.select("id", "label", "unit", "copies")
    size = max(SHARD, math.isqrt(vectors.count()))
    picked = vectors.where(F.pmod(F.xxhash64("id"), F.lit(size)) == 0).select("label", "id", "unit")
    lone = vectors.groupBy("label").agg(F.min_by(F.struct("id", "unit"), "id").alias("v")).select("label", "v.id", "v.unit")
    pivots, first, total = {}, {}, 0
    for name, own in picked.union(lone).distinct().toPandas().sort_values(["label", "id"]).groupby("label"):
        pivots[name], first[name] = _matrix(own["unit"]), total
        total += len(own)
    nearest, widest, exact, planted = 3, max(map(len, pivots.values()), default=0), False, None
    reach = math.cos(min(2 * math.acos(least), math.pi))
    graph, part = _build_graph(vectors, pivots, first, size)
    while True:
        found = _search_links(graph, part, stored(_routed(vectors, pivots, first, nearest, reach), "routed"), size, least, exact)
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        if exact:
            break
        shown = audit_recall(vectors, links, least, 16 * size)
        if shown is None:
            planted = planted or stored(plant_queries(vectors, least), "planted")
            hits = _search_links(graph, part, _routed(planted, pivots, first, nearest, reach), size, least)
            shown = hits.where("id < 0 and links > 0").select("id").distinct().count() / planted.count()
        if shown >= recall:
            break
        nearest, exact = 2 * nearest, nearest >= widest
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (merged.join(links, "id", "left").join(roots.withColumnRenamed("component", "root"), "id", "left")
             .select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("root", "id").alias("root"), F.lit(True).alias("valid")))
    return (every.select("id", "valid", "h1", "h2").join(named, ["h1", "h2", "valid"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
