"""Iterative algorithms on the internal link graph.

The graph is kept in bipartite form: ``links`` (file_id, folder) says a
file links to a folder, ``members`` (folder, file_id) lists the files of a
folder, and a link stands for edges to every member except the linking
file itself.  Each iteration aggregates per folder and joins back, so a
folder holding a large share of the site costs one row per iteration
instead of an edge per (linker, member) pair.

Every iteration ends in ``DataFrame.checkpoint()`` (written under the
session's checkpoint folder): the plan of the next iteration starts from
stored data, lineage stays short and a lost executor only repeats one
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.session import ensure_checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    members: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 1000,
) -> DataFrame:
    """PageRank with dangling mass spread evenly; stops when no rank moves more than ``tol``.

    ``nodes`` has (file_id, dir).  Returns (file_id, rank) with ranks summing to 1.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("file_id", F.lit(0.0).alias("rank"))
    size = members.groupBy("folder").agg(F.count(F.lit(1)).alias("size"))
    own_link = links.join(nodes.withColumnRenamed("dir", "folder"), ["file_id", "folder"], "left_semi").select(
        "file_id", F.lit(1).alias("self")
    )
    outdeg = links.join(size, "folder").groupBy("file_id").agg(F.sum("size").alias("targets"))
    state = _checkpoint(
        nodes.join(outdeg, "file_id", "left")
        .join(own_link, "file_id", "left")
        .select(
            "file_id",
            "dir",
            (F.coalesce("targets", F.lit(0)) - F.coalesce("self", F.lit(0))).alias("outdeg"),
            F.coalesce("self", F.lit(0)).alias("self"),
            F.lit(1.0 / n).alias("rank"),
        )
    )
    links = _checkpoint(links)
    for _ in range(max_iter):
        contrib = state.select(
            "file_id", F.when(F.col("outdeg") > 0, F.col("rank") / F.col("outdeg")).otherwise(0.0).alias("c")
        )
        dangling = state.where(F.col("outdeg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        per_folder = links.join(contrib, "file_id").groupBy(F.col("folder").alias("dir")).agg(F.sum("c").alias("s"))
        # A file linking to its own folder received its own share; take it back.  A file
        # whose only target is itself has no out-edges and sent nothing.
        own_share = F.when((F.col("self") == 1) & (F.col("outdeg") > 0), F.col("rank") / F.col("outdeg"))
        inflow = F.coalesce(F.col("s"), F.lit(0.0)) - F.coalesce(own_share, F.lit(0.0))
        new_rank = (1 - damping) / n + damping * (inflow + dangling / n)
        state = _checkpoint(
            state.join(per_folder, "dir", "left").select(
                "file_id", "dir", "outdeg", "self", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("delta")
            )
        )
        if state.agg(F.max("delta")).first()[0] <= tol:
            break
        state = state.drop("delta")
    else:
        raise RuntimeError(f"ranks still move by more than {tol} after {max_iter} rounds")
    return state.select("file_id", "rank")


def active_folders(links: DataFrame, members: DataFrame) -> DataFrame:
    """Folders whose links create at least one edge (a linker and a different member)."""
    lk = links.groupBy("folder").agg(
        F.count(F.lit(1)).alias("nl"), F.min("file_id").alias("l_min"), F.max("file_id").alias("l_max")
    )
    mb = members.groupBy("folder").agg(F.count(F.lit(1)).alias("nm"), F.min("file_id").alias("m_min"))
    j = lk.join(mb, "folder")
    edge = (F.col("nm") >= 2) | (F.col("l_min") != F.col("m_min")) | (F.col("l_max") != F.col("m_min"))
    return j.where(edge).select("folder")


def connected_components(nodes: DataFrame, links: DataFrame, members: DataFrame, max_iter: int = 10_000) -> DataFrame:
    """Undirected components by min-label propagation over file and folder nodes.

    Returns (file_id, component) with component the smallest file_id in it.
    """
    active = active_folders(links, members)
    incidence = _checkpoint(
        links.join(active, "folder", "left_semi")
        .unionByName(members.join(active, "folder", "left_semi").select("file_id", "folder"))
        .distinct()
    )
    labels = _checkpoint(nodes.select("file_id", F.col("file_id").alias("label")))
    for _ in range(max_iter):
        folder_label = incidence.join(labels, "file_id").groupBy("folder").agg(F.min("label").alias("fl"))
        best = incidence.join(folder_label, "folder").groupBy("file_id").agg(F.min("fl").alias("nl"))
        updated = _checkpoint(
            labels.join(best, "file_id", "left").select(
                "file_id",
                F.least("label", F.coalesce("nl", F.col("label"))).alias("label"),
                (F.coalesce("nl", F.col("label")) < F.col("label")).alias("moved"),
            )
        )
        labels = updated.select("file_id", "label")
        if not updated.where("moved").limit(1).count():
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} rounds")
    return labels.withColumnRenamed("label", "component")


def _in_circles(edges: DataFrame) -> DataFrame:
    """Drop edges that no circle can use: those from nodes nothing leads to, and to nodes that lead nowhere."""
    edges, before = _checkpoint(edges), None
    while (n := edges.count()) != before and n:
        before = n
        starts, ends = edges.select(F.col("src").alias("dst")).distinct(), edges.select(F.col("dst").alias("src")).distinct()
        edges = _checkpoint(edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst"))
    return edges


def strong_components(edges: DataFrame) -> DataFrame:
    """Groups of two or more nodes that lead to each other along directed ``edges`` (src, dst).

    Returns (node, component) with component the smallest node of the group.  Every node
    first learns the smallest node that leads to it, its colour.  Nodes that lead back to
    their colour within it are one group.  The groups found are taken out, and the rest
    starts again.
    """
    left = _in_circles(edges.where("src != dst").select("src", "dst").distinct())
    groups = left.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    while left.limit(1).count():
        colours = _checkpoint(left.select(F.col("src").alias("node")).distinct().withColumn("colour", F.col("node")))
        moved = True
        while moved:
            best = left.join(colours, left["src"] == colours["node"]).groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("best"))
            new = F.least("colour", "best")
            step = _checkpoint(colours.join(best, "node", "left").select("node", new.alias("colour"), (new < F.col("colour")).alias("moved")))
            moved = step.where("moved").limit(1).count() > 0
            colours = step.select("node", "colour")
        of_src = colours.select(F.col("node").alias("src"), F.col("colour").alias("component"))
        of_dst = colours.select(F.col("node").alias("dst"), F.col("colour").alias("component"))
        inner = _checkpoint(left.join(of_src, "src").join(of_dst, ["dst", "component"]).select("src", "dst", "component"))
        frontier = found = _checkpoint(colours.where("node = colour").select("node", F.col("colour").alias("component")))
        while frontier.limit(1).count():
            back = inner.join(frontier.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"), "component").distinct()
            frontier = _checkpoint(back.join(found, "node", "left_anti"))
            found = _checkpoint(found.unionByName(frontier))
        several = found.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component")
        groups = _checkpoint(groups.unionByName(found.join(several, "component", "left_semi").select("node", "component")))
        gone = found.select("node")
        left = _in_circles(
            left.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst")
        )
    return groups


def shortest_hops(nodes: DataFrame, sources: DataFrame, links: DataFrame, members: DataFrame) -> DataFrame:
    """Breadth-first levels along directed links from ``sources`` (file_id).

    Returns (file_id, depth) for reachable files.
    """
    visited = _checkpoint(sources.select("file_id", F.lit(0).alias("depth")).distinct())
    frontier = visited
    level = 0
    while frontier.limit(1).count():
        level += 1
        reached_folders = links.join(frontier, "file_id").select("folder").distinct()
        new = (
            members.join(reached_folders, "folder")
            .select("file_id")
            .distinct()
            .join(visited, "file_id", "left_anti")
            .select("file_id", F.lit(level).alias("depth"))
        )
        frontier = _checkpoint(new)
        visited = _checkpoint(visited.unionByName(frontier))
    return visited
