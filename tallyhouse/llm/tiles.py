"""Partition arbitrarily large similarity join cells into tiles that fit in a single task.

Each assignment places a cell member in a `tile` on the probe side (`probes`), the build side (`indexed`), or both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import named_columns
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.storage import materialize

# Two members can match only if the sum of their grades does not exceed this value.
GRADES = 32


def assign_overlapping_tiles(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign each member to up to two of its cell's `tiles` by hash. In a single-tile cell, this covers all pairs."""
    tile_ids_expr = "array_distinct(transform(array(1, 2), draw -> pmod(xxhash64(doc_id, cell, draw), tiles)))"
    return members.selectExpr(
        "cell",
        f"explode({tile_ids_expr}) AS tile",
        *passthrough_cols,
        "true AS probes",
        "true AS indexed",
    )


def assign_all_pairs_tiles(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign tiles so that every pair of members in a cell is compared once."""
    return _assign_block_pairs(
        members,
        "pmod(xxhash64(doc_id), tiles)",
        "sequence(0, tiles - 1)",
        passthrough_cols,
    )


def remaining_tiles(
    members: DataFrame, tile_weight: int, *passthrough_cols: str
) -> DataFrame:
    """Assign tiles covering every pair with compatible `grade`s, unless both have the cell's dominant `label`.

    Members are grouped by whether they have the dominant label (other labels first), then by grade. The groups
    are laid out by cumulative `weight` and split into blocks, so a member's candidates span at most two
    contiguous block ranges.
    """
    label_weights = members.groupBy("cell", "label").agg(
        *named_columns(weight="sum(weight)")
    )
    dominant_labels = label_weights.groupBy("cell").agg(
        *named_columns(main="max(struct(weight, label)).label")
    )
    flagged_members = materialize(
        salted_join(members, dominant_labels, ["cell"], ["doc_id"]).selectExpr(
            "*", "label = main AS is_main"
        )
    )
    start_expr = "sum(sum(weight)) OVER (PARTITION BY cell ORDER BY is_main, grade) - sum(weight)"
    group_ranges = flagged_members.groupBy("cell", "is_main", "grade").agg(
        *named_columns(start=start_expr, extent="sum(weight)")
    )
    cell_layouts = group_ranges.groupBy("cell").agg(
        *named_columns(kinds="collect_list(struct(is_main, grade, start, extent))")
    )

    member_group_expr = (
        "filter(kinds, kind -> kind.is_main = is_main AND kind.grade = grade)[0]"
    )
    block_expr = f"({member_group_expr}.start + pmod(xxhash64(doc_id), {member_group_expr}.extent)) div {tile_weight}"
    compatible_groups_expr = f"filter(kinds, kind -> NOT (kind.is_main AND is_main) AND kind.grade + grade <= {GRADES})"
    group_blocks_expr = f"sequence(kind.start div {tile_weight}, (kind.start + kind.extent - 1) div {tile_weight})"
    candidate_blocks_expr = f"array_distinct(flatten(transform({compatible_groups_expr}, kind -> {group_blocks_expr})))"
    return _assign_block_pairs(
        salted_join(flagged_members, cell_layouts, ["cell"], ["doc_id"]),
        block_expr,
        candidate_blocks_expr,
        passthrough_cols,
    )


def _assign_block_pairs(
    members: DataFrame,
    block_expr: str,
    candidate_blocks_expr: str,
    passthrough_cols: tuple[str, ...],
) -> DataFrame:
    """Assign each member to the tiles pairing its block with each candidate block. The lower block is the probe side."""
    return members.selectExpr(
        "*", f"{block_expr} AS block", f"explode({candidate_blocks_expr}) AS other"
    ).selectExpr(
        "cell",
        "shiftleft(least(block, other), 32) + greatest(block, other) AS tile",
        *passthrough_cols,
        "block <= other AS probes",
        "block >= other AS indexed",
    )
