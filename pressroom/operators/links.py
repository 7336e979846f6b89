"""Markdown links of content files and the internal link graph.

Links are ``[text](target)`` and ``![alt](target)``; the target is read up
to ``)`` or white space.  An internal target starts with a single ``/``; it
points at a folder of the site after dropping its query, fragment and the
leading and trailing ``/``.

The link graph joins a file to every file of the folder it links to.  A
folder can hold a large share of the site, so the graph is never expanded
into file pairs: jobs work on the bipartite form (file -> folder links,
folder -> member files) and aggregate per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import internal_folder, is_internal_target, link_targets


def link_rows(current: DataFrame) -> DataFrame:
    """One row per link occurrence: ``file_id``, ``target`` as written."""
    return current.select("file_id", F.explode(link_targets("raw_text")).alias("target"))


def internal_folder_links(current: DataFrame) -> DataFrame:
    """Distinct (file_id, folder) pairs of internal links."""
    return (
        link_rows(current)
        .where(is_internal_target(F.col("target")))
        .select("file_id", internal_folder(F.col("target")).alias("folder"))
        .distinct()
    )


def folder_members(current: DataFrame) -> DataFrame:
    """(folder, file_id) for every current file, folder being its dir."""
    return current.select(F.col("dir").alias("folder"), "file_id")


def graph_edges_by_folder(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bipartite link graph restricted to folders that hold current files.

    Returns ``links`` (file_id, folder) and ``members`` (folder, file_id).
    A file links to each member of a linked folder except itself.
    """
    members = folder_members(current)
    links = internal_folder_links(current).join(members.select("folder").distinct(), "folder", "left_semi")
    return links, members
