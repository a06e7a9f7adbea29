"""HDBSCAN* clusters from a minimum spanning tree, as tables.

Campello, Moulavi and Sander (2013): edges join components from the shortest
on; a component becomes a cluster once it holds ``min_cluster_size`` rows, and
two clusters that meet end and form a new one.  A cluster's stability is the
area under its size over the density levels (1 / distance) it lasts for, and a
cluster is selected unless the clusters inside it are more stable together.

All that later edges need to know of a component is one row: its size and the
running sums of its current cluster.  The edges are therefore taken in slices
of a bounded number, in order, with the rows of the components they touch.
Everything else stays in tables: the components' rows, every point's component
and the ended clusters.  Up to ``SLICE`` points this is one task; the number of
slices grows with the distinct points.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.session import ship_package, stored

# Edges that one task joins.
SLICE = 500_000
# Numbers of clusters that start in one slice; single points use those below.
NUMBERS = 1 << 40
# Pids whose first members are numbered together.
SPAN = 4096

STATE = ("size", "cluster", "level", "area", "inner", "top")
STEP = (
    "kind string, comp bigint, root bigint, parent bigint, "
    "size double, cluster bigint, level double, area double, inner double, top double"
)


def level(distance):
    """Density level of a distance column; infinite at distance 0."""
    return F.when(distance <= 0, F.lit(float("inf"))).otherwise(1 / distance)


def _area(state: dict, to: float) -> float:
    """Stability of a cluster that lasts down to level ``to``."""
    return state["area"] + (state["size"] * (state["level"] - to) if state["level"] != to else 0.0)


def join_slice(edges, states: dict[int, dict], min_cluster_size: int, number: int):
    """Join components along ``edges (w, a, b)`` in order; yields rows of ``STEP`` as dicts.

    ``place`` gives a component's new root and, if its points became part of a
    cluster, that cluster and level; ``state`` a root's new row; ``cluster`` an
    ended cluster.  New clusters are numbered from ``number``.
    """
    root = {comp: comp for comp in states}
    # Components whose points are in no cluster yet: fewer than the minimum size.
    loose = {comp: [comp] for comp, state in states.items() if state["cluster"] is None}
    entered = {}

    def find(x):
        top = x
        while root[top] != top:
            top = root[top]
        while root[x] != top:
            root[x], x = top, root[x]
        return top

    for w, a, b in edges:
        a, b = sorted((find(a), find(b)))
        if a == b:
            continue
        at = math.inf if w <= 0 else 1 / w
        one, two = states[a], states.pop(b)
        size, ended = one["size"] + two["size"], [s for s in (one, two) if s["cluster"] is not None]
        root[b] = a
        points = loose.pop(a, []) + loose.pop(b, [])
        if len(ended) == 1:
            states[a] = {**ended[0], "size": size, "level": at, "area": _area(ended[0], at)}
        elif size < min_cluster_size:
            states[a] = {**one, "size": size}
            loose[a] = points
            continue
        else:
            number, inner = number + 1, 0.0
            for state in ended:
                area = _area(state, at)
                inner += max(area, state["inner"])
                yield {**state, "kind": "cluster", "parent": number, "level": at, "area": area}
            states[a] = {"size": size, "cluster": number, "level": at, "area": 0.0, "inner": inner, "top": at}
        entered |= {comp: (states[a]["cluster"], at) for comp in points}
    for comp in root:
        cluster, at = entered.get(comp, (None, None))
        yield {"kind": "place", "comp": comp, "root": find(comp), "cluster": cluster, "level": at}
    for comp, state in states.items():
        yield {**state, "kind": "state", "comp": comp}


def linked(links: DataFrame, slice_rows: int = SLICE) -> DataFrame:
    """(comp, root): the smallest component that ``links (a, b)`` connect each one to."""

    def union(pdf: pd.DataFrame) -> pd.DataFrame:
        states = {comp: {"size": 1.0, "cluster": None} for comp in {*pdf["a"], *pdf["b"]}}
        rows = join_slice(zip(pdf["a"] * 0.0, pdf["a"], pdf["b"]), states, math.inf, 0)
        return pd.DataFrame([(row["comp"], row["root"]) for row in rows if row["kind"] == "place"], columns=["comp", "root"])

    slices = max(1, math.ceil(links.count() / slice_rows))
    parts = links.withColumn("_slice", F.pmod(F.xxhash64("a", "b"), F.lit(slices)))
    roots = None
    for nth in range(slices):
        part = parts.where(F.col("_slice") == nth).select("a", "b")
        if roots is not None:
            for end in ("a", "b"):
                part = part.join(roots.toDF(end, "_root"), end, "left").withColumn(end, F.coalesce("_root", end)).select("a", "b")
        moved = stored(part.groupBy().applyInPandas(union, "comp bigint, root bigint"))
        if roots is None:
            roots = moved
            continue
        further = roots.join(moved.toDF("root", "_root"), "root", "left").select("comp", F.coalesce("_root", "root").alias("root"))
        roots = stored(further.unionByName(moved.join(roots, "comp", "left_anti")))
    return roots


def _joined(edges: DataFrame, places: DataFrame, states: DataFrame, min_cluster_size: int, number: int) -> DataFrame:
    """Rows of ``STEP`` for one slice of edges."""

    def step(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, columns = pdf[pdf["w"].isna()], ["w", "a", "b"]
        known = {
            int(row["comp"]): {**row, "cluster": None if pd.isna(row["cluster"]) else int(row["cluster"])}
            for row in rows[["comp", *STATE]].to_dict("records")
        }
        for row in known.values():
            del row["comp"]
        links = pdf[pdf["w"].notna()].sort_values(["w", "u", "v"])[columns]
        pairs = zip(links["w"], links["a"].astype("int64"), links["b"].astype("int64"))
        out = pd.DataFrame(join_slice(pairs, known, min_cluster_size, number), columns=[c.split()[0] for c in STEP.split(", ")])
        return out.astype({c: "Int64" for c in ("comp", "root", "parent", "cluster")})

    ends = edges.join(places.select(F.col("pid").alias("u"), F.col("comp").alias("a")), "u")
    ends = stored(ends.join(places.select(F.col("pid").alias("v"), F.col("comp").alias("b")), "v").select("w", "u", "v", "a", "b"))
    touched = ends.select(F.explode(F.array("a", "b")).alias("comp")).distinct()
    rows = ends.unionByName(states.join(touched, "comp"), allowMissingColumns=True)
    return stored(rows.groupBy().applyInPandas(step, STEP))


def hierarchy(points: DataFrame, edges: DataFrame, min_cluster_size: int, slice_rows: int = SLICE) -> tuple[DataFrame, DataFrame]:
    """Clusters formed along the spanning tree: (places, clusters).

    ``points`` has pid, weight (equal rows) and core, ``edges`` has u, v and w.
    places: pid, the first cluster that the point was part of (null if none)
    and the level it entered at.  clusters: cluster, parent, size, level (where
    it ended), area (its stability), inner (that of the best clusters inside)
    and top (where it began).  The last cluster holds all rows and never ends,
    so it is no row there.
    """
    ship_package(points.sparkSession)
    heavy = F.col("weight") >= min_cluster_size
    at, nothing = F.when(heavy, level(F.col("core"))), F.when(heavy, F.lit(0.0))
    start = points.select(
        "pid", F.col("pid").alias("comp"), F.col("weight").cast("double").alias("size"),
        F.when(heavy, F.col("pid")).alias("cluster"), at.alias("level"), nothing.alias("area"), nothing.alias("inner"), at.alias("top"),
    )
    places, states = stored(start.select("pid", "comp", "cluster", "level")), stored(start.select("comp", *STATE))
    slices = max(1, math.ceil(edges.count() / slice_rows))
    edges = stored(edges.repartitionByRange(slices, "w", "u", "v").withColumn("_slice", F.spark_partition_id()))
    clusters = None
    for nth in range(slices):
        step = _joined(edges.where(F.col("_slice") == nth).drop("_slice"), places, states, min_cluster_size, NUMBERS * (nth + 1))
        moved = step.where("kind = 'place'").select("comp", "root", F.col("cluster").alias("_cluster"), F.col("level").alias("_level"))
        places = stored(
            places.join(moved, "comp", "left").select(
                "pid", F.coalesce("root", "comp").alias("comp"),
                F.coalesce("cluster", "_cluster").alias("cluster"), F.coalesce("level", "_level").alias("level"),
            )
        )
        if nth + 1 < slices:
            changed = step.where("kind = 'state'").select("comp", *STATE)
            states = stored(states.join(moved, "comp", "left_anti").unionByName(changed))
        ended = step.where("kind = 'cluster'").select("cluster", "parent", "size", "level", "area", "inner", "top")
        clusters = ended if clusters is None else clusters.unionByName(ended)
    return places.drop("comp"), clusters


def outermost(clusters: DataFrame) -> DataFrame:
    """(cluster, owner): the outermost selected cluster that holds each cluster, or null.

    Paths to the root double in length each turn.
    """
    wins = F.when(F.col("inner") <= F.col("area"), F.col("cluster"))
    paths = stored(clusters.select("cluster", F.col("parent").alias("up"), wins.alias("owner")))
    while not paths.where("up is not null").isEmpty():
        above = paths.select(F.col("cluster").alias("up"), F.col("up").alias("_up"), F.col("owner").alias("_owner"))
        paths = stored(paths.join(above, "up", "left").select("cluster", F.col("_up").alias("up"), F.coalesce("_owner", "owner").alias("owner")))
    return paths.select("cluster", "owner")


def numbered(owners: DataFrame) -> DataFrame:
    """(owner, label): labels from 0 in order of ``first``, each cluster's smallest pid."""
    spans = owners.withColumn("span", F.floor(F.col("first") / SPAN))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    # One row for thousands of pids.
    offsets = spans.groupBy("span").agg(F.count(F.lit(1)).alias("n")).select("span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("span").orderBy("first")) - 1
    return spans.withColumn("nth", within).join(offsets, "span").select("owner", (F.col("offset") + F.col("nth")).alias("label"))


def select_clusters(points: DataFrame, edges: DataFrame, min_cluster_size: int, slice_rows: int = SLICE) -> tuple[DataFrame, DataFrame]:
    """Label and strength of every point, and persistence of every selected cluster.

    Returns (pid, label, probability), where noise has label -1 and strength 0,
    and (label, persistence).  Labels count from 0 by smallest pid.
    """
    places, clusters = hierarchy(points, edges, min_cluster_size, slice_rows)
    owned = stored(places.join(outermost(clusters), "cluster", "left"))
    firsts = owned.where("owner is not null").groupBy("owner").agg(F.min("pid").alias("first"))
    selected = stored(numbered(firsts).join(clusters.withColumnRenamed("cluster", "owner"), "owner").select("owner", "label", "size", "area", "top"))
    strength = F.when((F.col("top") == 0) | (F.col("level") == float("inf")), 1.0).otherwise(F.least("level", "top") / F.col("top"))
    fitted = owned.join(selected, "owner", "left").select(
        "pid", F.coalesce("label", F.lit(-1)).cast("int").alias("label"), F.when(F.col("label").isNull(), 0.0).otherwise(strength).alias("probability")
    )
    levels = places.select("level").unionByName(clusters.select("level")).where(F.col("level") < float("inf"))
    # One row.
    highest = levels.agg(F.coalesce(F.max("level"), F.lit(0.0)).alias("highest"))
    endless = (F.col("area") == float("inf")) | (F.col("highest") == 0)
    persistence = selected.join(F.broadcast(highest)).select(
        F.col("label").cast("int"), F.when(endless, 1.0).otherwise(F.col("area") / (F.col("size") * F.col("highest"))).alias("persistence")
    )
    return fitted, persistence
