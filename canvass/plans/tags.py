"""Tag co-occurrence clusters: tags of one organization that keep appearing together.

Two tags are joined when at least ``min_shared`` distinct responses carry both as
usable links; clusters are the connected groups of that relation. Pairs are formed
only among the tags of one response (a response carries a handful of tags), never
between responses, and only for tags carried by at least ``min_shared`` responses,
since no other tag can reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.components import connected_components
from canvass.operators.model import ORG
from canvass.plans.quality import distinct_response_links
from canvass.session import materialise
from canvass.sources.tables import SurveyTables, read_parquet_tables


def tag_cooccurrence_groups(tables: SurveyTables, min_shared: int = 20) -> DataFrame:
    """One row per tag with a usable link: organization_id, filter_id, group_id (the
    smallest tag id in its cluster) and group_size.

    Shared-response counts are exact: tags carried by fewer than ``min_shared``
    responses cannot reach the threshold and are dropped first, then the remaining
    links are joined to themselves on the unique response id. Each response thus
    yields the pairs of its own remaining tags, a number set by how many tags one
    response carries, not by how many responses a tag has, so a tag on most of an
    organization's responses adds no hot key. Pair counts combine map-side before the
    shuffle on (organization, tag pair).
    """
    links = materialise(distinct_response_links(tables).select("response_id", "filter_id", ORG), "tag_links")
    tag_sizes = links.groupBy(ORG, "filter_id").agg(F.count(F.lit(1)).alias("carriers"))
    frequent = tag_sizes.where(F.col("carriers") >= min_shared).select(ORG, "filter_id")
    candidates = links.join(F.broadcast(frequent) if tables.broadcastable("filters") else frequent, [ORG, "filter_id"], "left_semi")
    a = candidates.select("response_id", ORG, F.col("filter_id").alias("src"))
    b = candidates.select("response_id", ORG, F.col("filter_id").alias("dst"))
    pairs = a.join(b, ["response_id", ORG]).where(F.col("src") < F.col("dst"))
    edges = (
        pairs.groupBy(ORG, "src", "dst")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
    vertices = tag_sizes.select(F.col("filter_id").alias("vertex"))
    labels = connected_components(vertices, edges)
    out = tag_sizes.select(ORG, "filter_id").join(
        labels.select(F.col("vertex").alias("filter_id"), F.col("component").alias("group_id")), "filter_id"
    )
    sizes = out.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return out.join(sizes, "group_id").select(ORG, "filter_id", "group_id", "group_size")


def run_tag_cooccurrence_groups(spark: SparkSession, path: str) -> DataFrame:
    return tag_cooccurrence_groups(read_parquet_tables(spark, path))
