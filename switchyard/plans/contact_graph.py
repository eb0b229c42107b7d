"""Graph measures of the voice and SMS contact graph: connected groups of
numbers and PageRank influence.

Both are iterative DataFrame jobs: every round is a join of edges with the
current vertex values and a grouped aggregate, and the vertex table is
checkpointed to the cluster's checkpoint folder each round so lineage stays
short and a lost executor costs one round, not the whole history. Only
single numbers (a change count, a mass) reach the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.plans.traffic_analytics import CONTACT_TYPES, contact_edges
from switchyard.sources.tables import read_table
from switchyard.staging import Staging


def contact_vertices(traffic: DataFrame) -> DataFrame:
    """Every caller and non-null callee of voice and SMS records."""
    contacts = traffic.where(F.col("event_type").isin(*CONTACT_TYPES))
    ends = contacts.select(F.explode(F.array("caller_msisdn", "callee_msisdn")).alias("v"))
    return ends.where(F.col("v").isNotNull()).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component): the smallest vertex id reachable from each vertex.

    Min-label propagation over undirected edges, with pointer jumping (a
    vertex also takes its label's label) so long chains shrink quickly.
    Stops when a round changes no label.
    """
    staging = Staging(vertices.sparkSession, "components")
    both_ways = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    und = staging.write(edges.where(F.col("src") != F.col("dst")).select(F.inline(both_ways)).distinct())
    labels = staging.write(vertices.select("v", F.col("v").alias("label")))
    while True:
        from_neighbours = und.join(labels.withColumnRenamed("v", "a"), "a").select(
            F.col("b").alias("v"), "label")
        proposed = staging.write(labels.union(from_neighbours).groupBy("v").agg(F.min("label").alias("label")))
        of_label = proposed.select(F.col("v").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (proposed.join(of_label, "label", "left")
                  .select("v", F.least("label", F.coalesce("label_of_label", "label")).alias("label")))
        new_labels = staging.write(jumped)
        old = labels.select("v", F.col("label").alias("old_label"))
        changed = new_labels.join(old, "v").where(F.col("label") != F.col("old_label")).count()
        staging.discard(labels, proposed)
        labels = new_labels
        if changed == 0:
            break
    return labels.withColumnRenamed("v", "msisdn").withColumnRenamed("label", "component")


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add component_size by a grouped count joined back (one row per
    component on the small side; the giant component's key is split by
    adaptive skew handling)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("msisdn", "component", "component_size")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-7) -> DataFrame:
    """(msisdn, rank): the PageRank vector summing to 1.

    Edges are distinct pairs without self-loops; vertices without out-edges
    spread their rank evenly over all vertices. That share is the same for
    every vertex, so ranks are in proportion to scores of 1 plus ``damping``
    times what a vertex receives from its callers, whatever the share is.
    Only vertices with out-edges pass anything on: the rounds run over them
    and the edges between them, which stay where they are, and the others get
    their score from one last round. Power iteration stops when the largest
    relative change of any score is below ``tolerance``.
    """
    spark = vertices.sparkSession
    staging = Staging(spark, "pagerank")
    links = staging.write(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    out_degree = links.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    callers = staging.write(vertices.join(out_degree, "v").select("v", "deg", F.lit(1.0).alias("score")))
    between_callers = (links.join(callers.select(F.col("v").alias("dst")), "dst", "left_semi")
                       .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist())

    def received(links: DataFrame) -> DataFrame:
        shares = callers.select(F.col("v").alias("src"), (F.col("score") / F.col("deg")).alias("share"))
        return links.join(shares, "src").groupBy(F.col("dst").alias("v")).agg(F.sum("share").alias("received"))

    score = 1.0 + damping * F.coalesce(F.col("received"), F.lit(0.0))
    while True:
        scored = staging.write(callers.join(received(between_callers), "v", "left").select(
            "v", "deg", score.alias("score"), (F.abs(score - F.col("score")) / score).alias("change")))
        change = scored.agg(F.max("change")).first()[0]
        staging.discard(callers)
        callers = scored
        if change is None or change < tolerance:
            break
    between_callers.unpersist()
    scores = staging.write(vertices.join(received(links), "v", "left").select("v", score.alias("score")))
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select(F.col("v").alias("msisdn"), (F.col("score") / F.lit(total)).alias("rank"))


# --- jobs over a data folder ------------------------------------------------

def call_graph_components_report(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic = read_table(spark, data_dir, "sub_traffic")
    return with_component_sizes(connected_components(contact_vertices(traffic), contact_edges(traffic)))


def subscriber_pagerank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    traffic = read_table(spark, data_dir, "sub_traffic")
    return pagerank(contact_vertices(traffic), contact_edges(traffic))
