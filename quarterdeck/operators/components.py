"""Connected components of rows that share keys.

Each row starts labelled with its own id. In every round a key takes the smallest label of
its rows and hands it to them and to the rows they pointed at before; then each label jumps
to its own label. Jumps double the distance covered, so long chains need few rounds. All
steps are aggregates that Spark combines map-side, so a key shared by a huge number of rows
is cheap. A round's labels are written as a reliable checkpoint, which keeps lineage short.
Joins merge sorted rows on both sides: after dropping wide columns Spark takes millions of
labels for few bytes and would send them all through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterdeck.sources.sinks import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``edges`` holds (node, key) pairs; nodes sharing a key are linked. Returns one row
    per node with ``component`` = the smallest node id in its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    links = pairs.where(F.col("key").isNotNull())
    labels = pairs.select("node", F.col("node").alias("label")).distinct()
    changed = True
    while changed:
        least = links.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("heard"))
        heard = links.join(least.hint("merge"), "key").groupBy("node").agg(F.min("heard").alias("heard"))
        told = (
            labels.join(heard.hint("merge"), "node")
            .select(F.explode(F.array("node", "label")).alias("node"), "heard")
            .groupBy("node").agg(F.min("heard").alias("heard"))
        )
        hooked = labels.join(told.hint("merge"), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("heard", "label")).alias("label"))
        target = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = hooked.join(target.hint("merge"), "label").select(
            "node", F.col("next").alias("label"), (F.col("next") < F.col("old")).alias("moved")).checkpoint()
        labels = jumped.select("node", "label")
        changed = not jumped.where("moved").isEmpty()
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
