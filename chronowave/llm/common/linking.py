"""Find connected components of the similarity graph within groups of any size.

Each task runs a breadth-first search over a block of members and emits one link per member rather
than all similar pairs. An oversized group is split into several blocks, and a few probe members
(flagged ``scout``) are replicated to all of them. The largest resulting component is the group's
core: its members are known to be connected and need no further comparison with each other. Only
the remaining non-core (``loose``) members are then compared against all other blocks. A very large
group of near-duplicates therefore takes linear work, and no connection is missed.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from chronowave.functions.hashing import random_bucket
from chronowave.llm.common.tasks import Columns, map_groups
from chronowave.operators.distribution import join_lookup, broadcast_if_small
from chronowave.sources.workspace import checkpoint

# Takes a member index and an array of candidate indices; returns a mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[list[bytes]], SimilarityPredicate]

_NUM_PROBES = 8
# A member with a larger payload occupies multiple slots in a block.
_BYTES_PER_SLOT = 4_096


def find_spanning_links(
    members: DataFrame, matcher: Matcher, block_size: int
) -> DataFrame:
    """Return ``(id, root)`` links with the same connectivity as the similar pairs within groups.

    ``members`` has columns ``group``, ``id`` and a binary ``payload``. ``matcher`` builds a
    similarity predicate from a block's payloads. Each task holds about two blocks of
    ``block_size`` members in memory.
    """
    members = checkpoint(members.select("group", "id", "payload"))
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"),
        ceil(F.sum(_payload_slots()) / block_size).alias("blocks"),
    )
    large_groups = checkpoint(
        group_sizes.filter((col("blocks") > 1) & (col("size") > _NUM_PROBES))
    )
    if large_groups.count() == 0:
        single_block = members.withColumns({"block": lit(0), **_default_block_flags()})
        return _search_blocks(single_block, matcher).select("id", "root")

    initial_links = checkpoint(
        _search_blocks(_assign_initial_blocks(members, large_groups), matcher)
    )
    block_pairs = _pair_blocks(
        initial_links.filter(col("payload").isNotNull()), block_size
    )
    return initial_links.unionByName(_search_blocks(block_pairs, matcher)).select(
        "id", "root"
    )


def _payload_slots() -> Column:
    return ceil(octet_length("payload") / _BYTES_PER_SLOT)


def _default_block_flags() -> dict[str, Column]:
    return {"scout": lit(False), "carry": lit(False)}


def _assign_initial_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Split large groups into blocks. ``carry`` retains a member's payload in its home block only."""
    num_blocks = coalesce("blocks", lit(1))
    home_block = random_bucket(num_blocks, "id")
    is_probe = coalesce(
        random_bucket(col("size"), "group", "id") < _NUM_PROBES, lit(False)
    )
    target_blocks = when(is_probe, sequence(lit(0), num_blocks - 1)).otherwise(
        array(home_block)
    )
    return (
        members.join(broadcast_if_small(large_groups), "group", "left")
        .withColumn("block", explode(target_blocks))
        .withColumns(
            {
                "scout": is_probe,
                "carry": (num_blocks > 1) & (col("block") == home_block),
            }
        )
        .drop("size", "blocks")
    )


def _pair_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of non-core members with every other block in its group."""
    component_sizes = members.groupBy("group", "root").agg(
        F.sum(_payload_slots()).alias("places")
    )
    block_layout = component_sizes.groupBy("group").agg(
        F.max(struct("places", "root"))["root"].alias("core"),
        ceil(F.max("places") / block_size).alias("core_blocks"),
        ceil((F.sum("places") - F.max("places")) / block_size).alias("loose_blocks"),
    )
    num_loose = col("loose_blocks")
    num_core = col("core_blocks")
    in_core = col("root") == col("core")
    home_block = when(in_core, num_loose + random_bucket(num_core, "id")).otherwise(
        random_bucket(num_loose, "id")
    )
    partner_blocks = sequence(
        lit(0), when(in_core, num_loose).otherwise(num_loose + num_core) - 1
    )
    pair_id = least(home_block, "partner") * (num_loose + num_core) + greatest(
        home_block, "partner"
    )
    return (
        join_lookup(members, block_layout.filter(num_loose > 0), ["group"], "inner")
        .withColumn("partner", explode(array_remove(partner_blocks, home_block)))
        .select("group", "id", "payload", pair_id.alias("block"))
        .withColumns(_default_block_flags())
    )


def _search_blocks(block_members: DataFrame, matcher: Matcher) -> DataFrame:
    def search_block(block: pa.RecordBatch) -> Columns:
        ids = block["id"].to_numpy()
        probes_first = np.lexsort((ids, ~block["scout"].to_numpy(zero_copy_only=False)))
        roots = _find_component_roots(
            probes_first, matcher(block["payload"].to_pylist())
        )
        payload = pc.if_else(block["carry"], block["payload"], None)
        return {
            "group": block["group"],
            "id": ids,
            "root": ids[roots],
            "payload": payload,
        }

    schema = "group long, id long, root long, payload binary"
    return map_groups(block_members, ["group", "block"], search_block, schema)


def _find_component_roots(
    unvisited: np.ndarray, is_similar: SimilarityPredicate
) -> np.ndarray:
    """Return each member's root: the first member of its component in ``unvisited`` order."""
    roots = np.arange(len(unvisited))
    while len(unvisited) > 1:
        component = [unvisited[0]]
        unvisited = unvisited[1:]
        for member in component:
            if len(unvisited) == 0:
                break
            is_neighbor = is_similar(member, unvisited)
            component.extend(unvisited[is_neighbor])
            unvisited = unvisited[~is_neighbor]
        roots[component] = component[0]
    return roots
