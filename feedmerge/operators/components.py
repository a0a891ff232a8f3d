"""Connected components of records linked through shared keys (emails, phones, ...).

``star_components`` labels the nodes of an edge list.  Each round hangs every node's
neighbours below the smallest node it knows, once over all neighbours and once over the
smaller ones, so a chain of n links shortens in about log(n) rounds instead of n.  Each
round is checkpointed to keep the lineage short, and the work ends when a round changes
nothing; there is no limit on rounds.

``connected_components`` starts from records and their link keys: a key ties each of its
records to the key's smallest record, so a key shared by millions of records gives one
edge a record and no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.sinks.workspace import ensure_checkpoint_dir


def star_components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` edges -> ``(node, label)``: each linked node with its component's smallest node.

    Nodes are of any comparable type.  Edges with a NULL end and self-links are ignored; a
    node without other links has no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    tree = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        both = tree.select(F.col("node").alias("hub"), F.col("label").alias("near")).unionByName(
            tree.select(F.col("label").alias("hub"), F.col("node").alias("near")))
        lowest = both.groupBy("hub").agg(F.min("near").alias("low")).select("hub", F.least("hub", "low").alias("low"))
        hung = (
            both.filter(F.col("near") > F.col("hub")).join(lowest, "hub")
            .select(F.col("near").alias("node"), F.col("low").alias("label")).distinct()
        )
        parents = hung.groupBy("node").agg(F.min("label").alias("low"))
        siblings = hung.join(parents, "node").filter(F.col("label") != F.col("low"))
        tree = (
            siblings.select(F.col("label").alias("node"), F.col("low").alias("label"))
            .unionByName(parents.select("node", F.col("low").alias("label"))).distinct().checkpoint()
        )
        now = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "label"))).first()
        if now == state:
            break
        state = now
    roots = tree.select(F.col("label").alias("node")).distinct()
    return tree.unionByName(roots.withColumn("label", F.col("node")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each record with the smallest record of its component.

    ``links`` holds ``(node, key)``: ``node`` is a comparable value (e.g. a struct of
    the record key) and ``key`` a link key, NULL for a record without links.  Returns
    ``(node, label)`` with one row per distinct node.
    """
    keyed = links.filter(F.col("key").isNotNull()).select("node", "key").distinct()
    first = keyed.groupBy("key").agg(F.min("node").alias("first"))
    labels = star_components(keyed.join(first, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))
    return (
        links.select("node").distinct().join(labels, "node", "left")
        .select("node", F.coalesce("label", "node").alias("label"))
    )
