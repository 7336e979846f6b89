"""Link graph jobs: PageRank, connected components, circles of links and depth from the home folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import graph
from pressroom.operators.links import graph_edges_by_folder
from pressroom.operators.ranking import join_spread
from pressroom.session import stored
from pressroom.sources import SiteTables

HOME_FOLDER = "pages"


def _graph(current: DataFrame):
    links, members = graph_edges_by_folder(current)
    nodes = current.select("file_id", "dir")
    return nodes, links, members


def ranks(current: DataFrame) -> DataFrame:
    nodes, links, members = _graph(current)
    return graph.pagerank(nodes, links, members)


def components(current: DataFrame) -> DataFrame:
    nodes, links, members = _graph(current)
    comp = graph.connected_components(nodes, links, members)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("file_id", "component", "size")


def cycles(current: DataFrame) -> DataFrame:
    """Groups of files that all lead to each other, with the number of edges that leave each group.

    A link leads to all files of a folder.  So circles are looked for among folders, of
    which there are far fewer: a file is in its folder's group if it links back into it.
    """
    nodes, links, members = _graph(current)
    placed = stored(links.join(nodes, "file_id"), "folder-links")
    found = graph.strong_components(placed.select(F.col("dir").alias("src"), F.col("folder").alias("dst")))
    component_of = lambda name: found.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group"))
    grouped = (
        join_spread(join_spread(placed, component_of("dir"), ["dir"], "left"), component_of("folder"), ["folder"], "left")
        .withColumn("component", F.coalesce("dir_group", "dir"))
        .withColumn("inside", F.col("component") == F.coalesce("folder_group", "folder"))
        .select("file_id", "dir", "folder", "component", "inside")
    )
    files = stored(grouped.where("inside").select("file_id", "dir", "component").distinct(), "cycle-files")
    groups = files.groupBy("component").agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("size")).where("size > 1")
    # A link's edges stay in the group where they lead to its own files.
    in_folder = members.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))
    in_group = files.groupBy(F.col("dir").alias("folder")).agg(F.count(F.lit(1)).alias("n_grouped"))
    sizes = in_folder.join(in_group, "folder", "left")
    leaving = F.col("n_files") - F.when(F.col("inside"), F.coalesce("n_grouped", F.lit(0))).otherwise(0)
    exits = (
        join_spread(grouped.join(files.select("file_id"), "file_id", "left_semi"), sizes, ["folder"])
        .groupBy("component").agg(F.sum(leaving).alias("n_exits"))
    )
    return join_spread(files, groups.join(exits, "component"), ["component"]).select("file_id", "group_id", "size", "n_exits")


def depth_from_home(current: DataFrame, home: str = HOME_FOLDER) -> DataFrame:
    nodes, links, members = _graph(current)
    sources = nodes.where((F.col("dir") == home) | F.col("dir").startswith(home + "/")).select("file_id")
    return graph.shortest_hops(nodes, sources, links, members).select("file_id", F.col("depth").cast("int"))


def link_graph_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranks(SiteTables(spark, base_dir).current)


def link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return components(SiteTables(spark, base_dir).current)


def link_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return cycles(SiteTables(spark, base_dir).current)


def link_depth_from_home(spark: SparkSession, base_dir: str) -> DataFrame:
    return depth_from_home(SiteTables(spark, base_dir).current)
