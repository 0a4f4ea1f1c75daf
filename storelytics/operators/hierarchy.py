"""Parent-pointer forests: categories and session restore chains.

Both the category tree and session restore links are forests stored as a
parent column. ``resolve_chains`` finds every node's root, depth and
(optionally) its path by pointer doubling: each round every node jumps to its
pointer's pointer, so a chain of length L resolves in about log2(L) rounds of
one self-join each, however long chains grow. A long chain never lands in one
task the way a per-chain window or a recursive walk would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.runtime import ensure_checkpoint_dir, materialize


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str,
                   name_col: str | None = None, sep: str = "/",
                   max_rounds: int = 70, checkpoint_every: int = 3) -> DataFrame:
    """Root, depth and path of every node of a parent-pointer forest.

    ``nodes`` has one row per node id. A parent that is NULL or names no node
    ends the walk. Returns ``id, root_id, depth, path`` (path only when
    ``name_col`` is given: names from the root down, joined by ``sep``). Nodes
    on a cycle, or leading into one, get NULL root, depth and path.

    Each round reads the previous state twice, so its plan doubles per round;
    the state is cached each round and checkpointed to the shared folder every
    ``checkpoint_every`` rounds, which bounds the plan and lets a lost
    executor recompute a few rounds, not all of them. One count per round
    detects convergence (the number of unresolved nodes stops falling).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                        (F.col(name_col) if name_col else F.lit(None).cast("string")).alias("seg"))
    known = base.select(F.col("id").alias("known_id"))
    state = (base.join(known, base["parent"] == known["known_id"], "left")
             .select("id", F.col("known_id").alias("ptr"),
                     F.when(F.col("known_id").isNull(), 0).otherwise(1).alias("dist"),
                     "seg", F.col("known_id").isNull().alias("done")))
    state = state.persist()
    previous = None
    for round_no in range(1, max_rounds + 1):
        pending = state.filter(~F.col("done")).count()
        if pending == 0 or pending == previous:
            break
        previous = pending
        target = state.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"),
                              F.col("dist").alias("t_dist"), F.col("seg").alias("t_seg"))
        j = state.join(target, state["ptr"] == target["t_id"], "left")
        reaches_root = F.col("t_id").isNotNull() & F.col("t_ptr").isNull()
        jump = ~F.col("done") & ~reaches_root
        nxt = j.select(
            "id",
            F.when(jump, F.col("t_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(jump, F.col("dist") + F.col("t_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(jump, F.concat_ws(sep, "t_seg", "seg")).otherwise(F.col("seg")).alias("seg"),
            (F.col("done") | reaches_root).alias("done"),
        )
        nxt = nxt.checkpoint(eager=True) if round_no % checkpoint_every == 0 else nxt.persist()
        state.unpersist()
        state = nxt
    # Keep the final state in the checkpoint folder and release the cache.
    final = state.checkpoint(eager=True)
    state.unpersist()
    state = final
    # The last round only marked nodes whose pointer is now a root as done.
    target = state.select(F.col("id").alias("t_id"), F.col("seg").alias("t_seg"))
    out = state.join(target, state["ptr"] == target["t_id"], "left")
    is_root = F.col("ptr").isNull()
    cols = [
        F.col("id"),
        F.when(is_root, F.col("id")).when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(is_root, F.lit(0)).when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    ]
    if name_col:
        cols.append(F.when(is_root, F.col("seg"))
                    .when(F.col("done"), F.concat_ws(sep, "t_seg", "seg")).alias("path"))
    return out.select(*cols)


def resolve_shallow_chains(nodes: DataFrame, id_col: str, parent_col: str,
                           name_col: str | None = None, sep: str = "/",
                           levels: int = 3) -> DataFrame:
    """``resolve_chains`` for forests that are normally shallow (category trees).

    Walks up ``levels`` parents with plain lookups against the node table (a
    plan that grows by one join per level, with no action per level), then
    one count checks that every node reached its root. If any did not (a
    deeper tree or a cycle), the general pointer-doubling walk answers
    instead, so the result is the same either way."""
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                        (F.col(name_col) if name_col else F.lit(None).cast("string")).alias("name"))
    known = base.select(F.col("id").alias("known_id"))
    valid = (base.join(known, base["parent"] == known["known_id"], "left")
             .select("id", F.col("known_id").alias("ptr"), "name"))
    lookup = valid.select(F.col("id").alias("a_id"), F.col("ptr").alias("a_ptr"),
                          F.col("name").alias("a_name"))
    frame = valid.select("id", "ptr", F.col("id").alias("top"), F.lit(0).alias("depth"),
                         F.col("name").alias("path"))
    for _ in range(levels):
        j = frame.join(lookup, frame["ptr"] == lookup["a_id"], "left")
        up = F.col("ptr").isNotNull()
        frame = j.select(
            "id",
            F.when(up, F.col("a_ptr")).alias("ptr"),
            F.when(up, F.col("a_id")).otherwise(F.col("top")).alias("top"),
            F.when(up, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(up, F.concat_ws(sep, "a_name", "path")).otherwise(F.col("path")).alias("path"))
    frame = materialize(frame, "shallow-chains")
    if not frame.filter(F.col("ptr").isNotNull()).isEmpty():
        return resolve_chains(nodes, id_col, parent_col, name_col, sep)
    cols = [F.col("id"), F.col("top").alias("root_id"), F.col("depth").cast("int").alias("depth")]
    if name_col:
        cols.append(F.col("path"))
    return frame.select(*cols)


def category_paths(categories: DataFrame) -> DataFrame:
    """Root id, depth and '/'-joined name path of every category."""
    r = resolve_shallow_chains(categories, "category_id", "parent_category_id", "category_name")
    return r.select(F.col("id").alias("category_id"), "root_id", "depth", "path")


def root_categories(categories: DataFrame) -> DataFrame:
    """category_id -> root_category (name of the root; NULL on a cycle)."""
    paths = category_paths(categories)
    names = categories.select(F.col("category_id").alias("root_id"),
                              F.col("category_name").alias("root_category"))
    return paths.join(names, "root_id", "left").select("category_id", "root_category")


def session_lineage(sessions: DataFrame) -> DataFrame:
    """Every session's restore-chain root, chain depth, and whether the device
    changed against its valid parent (NULL without one or with a NULL device)."""
    chains = resolve_chains(sessions, "session_id", "restored_from_session_id")
    parents = sessions.select(F.col("session_id").alias("parent_id"),
                              F.col("device_type").alias("parent_device"))
    s = sessions.select("session_id", "user_id", "device_type", "restored_from_session_id")
    with_parent = s.join(parents, s["restored_from_session_id"] == parents["parent_id"], "left")
    switched = (F.when(F.col("parent_id").isNull(), F.lit(None).cast("boolean"))
                .otherwise(F.col("device_type") != F.col("parent_device")))
    return (with_parent.join(chains, with_parent["session_id"] == chains["id"], "left")
            .select("session_id", "user_id", F.col("root_id").alias("root_session_id"),
                    "depth", switched.alias("device_switched")))
