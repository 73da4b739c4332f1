"""Parent-linked tables, such as projects and their sub-projects: subtrees, and an order in which parents come first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongbox.session import shared_root


def descendants(nodes: DataFrame, roots: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Every node reachable below each root through parent links, with its depth.

    ``roots`` has ``entity_id``. Each root is its own descendant at depth 0.
    The walk is a breadth-first search of joins on the child's parent: each
    round joins the new frontier with the child edges and drops pairs already
    found, so cycles and self-loops stop it and every (root, node) pair is
    reported once at its smallest depth. Each new level is checkpointed to the
    shared checkpoint folder, so lineage stays short, lost executors cost one
    level, and no level is ever rewritten; the number of rounds is the depth
    of the deepest subtree.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    edges = (
        nodes.where(F.col(parent_column).isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(parent_column).alias("__parent"), F.col(id_column).alias("__child"))
        .distinct()
    )
    known = nodes.select(F.col(id_column).alias("__node")).distinct()
    start = roots.select(F.col("entity_id").alias("root_id")).distinct().join(
        known, F.col("root_id") == F.col("__node"), "left_semi"
    )
    first = start.select("root_id", F.col("root_id").alias("node_id"), F.lit(0).alias("depth")).checkpoint()
    levels = [first]
    frontier = first
    depth = 0
    while True:
        depth += 1
        seen = levels[0].select("root_id", "node_id")
        for level in levels[1:]:
            seen = seen.unionAll(level.select("root_id", "node_id"))
        step = (
            frontier.join(edges, F.col("node_id") == F.col("__parent"))
            .select("root_id", F.col("__child").alias("node_id"))
            .distinct()
            .join(seen, ["root_id", "node_id"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    found = levels[0]
    for level in levels[1:]:
        found = found.unionAll(level)
    return found.select("root_id", F.col("node_id").alias(id_column), F.col("depth").cast("int"))


def parents_first(rows: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """``id_column, parent_column, batch, blocked_by``: when each row can be loaded if its parent must be there before.

    Rows without a parent, or that are their own, are batch 1; every other row
    comes in the batch after its parent's. Where the way up ends in an id that
    no row has, or in a cycle, ``batch`` is NULL and ``blocked_by`` is the missing id,
    or the smallest id of the cycle. Ids must be unique and not NULL.

    Each round doubles the distance that the rows still open look up, so a chain
    takes as many joins as the logarithm of its length. A round that settles no
    row shows that all rows left lead to cycles.
    """
    shared_root(rows.sparkSession)
    node, parent = F.col(id_column), F.col(parent_column)
    links = rows.select(node.alias("id"), parent.alias("up"))
    alone = F.col("up").isNull() | (F.col("up") == F.col("id"))
    known = links.select(F.col("id").alias("__known"))
    start = links.join(known, F.col("up") == F.col("__known"), "left").select(
        "id",
        F.when(~alone, F.col("up")).alias("at"),
        F.lit(1).alias("steps"),
        F.col("id").alias("lowest"),
        F.when(alone, 1).cast("int").alias("batch"),
        F.when(~alone & F.col("__known").isNull(), F.col("up")).alias("blocked_by"),
    ).checkpoint()
    settled = F.col("batch").isNotNull() | F.col("blocked_by").isNotNull()
    done, open_rows = start.where(settled), start.where(~settled)
    left, reach, cyclic = open_rows.count(), 1, False
    while left and not (cyclic and reach >= left):
        ahead = done.unionByName(open_rows).select(
            F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), F.col("lowest").alias("low"),
            F.col("batch").alias("its_batch"), F.col("blocked_by").alias("its_block"),
        )
        looked = open_rows.join(ahead, "at").select(
            "id", F.col("next").alias("at"), (F.col("steps") + F.when(F.col("its_batch").isNull(), F.col("more")).otherwise(0)).alias("steps"),
            F.least("lowest", "low").alias("lowest"), (F.col("its_batch") + F.col("steps")).cast("int").alias("batch"), F.col("its_block").alias("blocked_by"),
        ).checkpoint()
        done, open_rows, before = done.unionByName(looked.where(settled)), looked.where(~settled), left
        left, reach = open_rows.count(), 2 * reach
        cyclic = left == before
    # What is left stands on a cycle or leads to one; the row that it looks at is on it and has seen all of it.
    cycle = open_rows.select(F.col("id").alias("at"), F.col("lowest").alias("low"))
    blocked = open_rows.join(cycle, "at").select("id", F.lit(None).cast("int").alias("batch"), F.col("low").alias("blocked_by"))
    order = done.select("id", "batch", "blocked_by").unionByName(blocked)
    return links.join(order, "id").select(F.col("id").alias(id_column), F.col("up").alias(parent_column), "batch", "blocked_by")
