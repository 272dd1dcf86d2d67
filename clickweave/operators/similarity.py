"""Set similarity join: find a few matches per set by exact Jaccard similarity, without an all-pairs comparison.

Uses prefix filtering: with items sorted rarest first, the first two items that similar sets share fall in a prefix of
both (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are therefore joined on
*signatures*: pairs of prefix items, which are far more selective than single items. Sets with the same signature are
hashed into small blocks. Each set probes a few blocks per signature, and more on each iteration, until it has enough
matches or has probed them all. Only candidate pairs whose *bitmaps* of hashed items allow enough overlap are shuffled
and compared item by item.

Every join is a sort-merge join. Spark would otherwise estimate these tables from their compressed size before any
explode, and build broadcasts on the driver that are hundreds of times larger than estimated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.operators.joins import join_lookup
from clickweave.operators.ranking import top_k_per_group
from clickweave.storage.folders import IterationCheckpoint, materialize, materialized

# The approximate number of sets per block, and the factor by which the total probed blocks grow per iteration.
BLOCK_SIZE = 16
GROWTH_FACTOR = 8

# Prevents floating-point error from rounding a whole-number overlap up to the next integer.
_EPSILON = 1e-9

# The 64-bit words of a set's bitmap.
_BITMAP_COLUMNS = tuple(f"bits_{word}" for word in range(4))


@materialized
def find_similar_sets(
    members: DataFrame,
    threshold: float,
    partners: int,
    min_size: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``owner``, ``other``, ``shared`` and ``jaccard`` for pairs with a similarity of at least ``threshold``.

    Each set gets ``partners`` matches, or all of its matches if it has fewer. ``members`` has one row per ``owner`` and
    ``item``, and is read twice.
    """
    item_counts = members.groupBy("item").agg(F.count("*").alias("owners"))
    item_ids = materialize(
        item_counts.withColumn("number", F.monotonically_increasing_id())
    )
    # Each set is one array of item IDs, rarest first. Its length is bounded by the number of distinct items.
    all_sets = materialize(
        join_lookup(members, item_ids.hint("merge"), "item")
        .groupBy("owner")
        .agg(
            F.expr("sort_array(collect_list((owners, item, number))).number AS items"),
            F.count("*").alias("size"),
        )
        .where(F.col("size") >= min_size)
    )
    # Cap identical sets: a few representatives provide enough matches for each other, their duplicates and other sets.
    sets = materialize(top_k_per_group(all_sets, ["items"], ["owner"], partners + 1))
    representatives = sets.where(F.col("position") <= partners).selectExpr(
        "items", "owner AS other"
    )
    duplicates = join_lookup(
        all_sets.join(sets.hint("merge"), "owner", "left_anti"),
        representatives.hint("merge"),
        "items",
    )
    matches = duplicates.selectExpr("owner", "other", "size AS shared", "1D AS jaccard")

    sets = sets.drop("position")
    signatures = _build_signatures(sets, threshold, min_size)
    shared_signatures = signatures.groupBy("signature").count().where("count > 1")
    signature_index = materialize(
        join_lookup(
            signatures, shared_signatures.hint("merge"), "signature"
        ).selectExpr(
            *signatures.columns,
            f"ceil(count / {block_size}) AS blocks",
            "pmod(xxhash64(owner), blocks) AS block",
        )
    )
    probes = signature_index
    start_offset = 0
    match_checkpoint = IterationCheckpoint()
    probe_checkpoint = IterationCheckpoint()
    while not probes.isEmpty():
        end_offset = max(start_offset, 1) * GROWTH_FACTOR
        candidates = _find_candidate_pairs(
            probes, signature_index, start_offset, end_offset, threshold
        )
        new_matches = _verified(candidates.distinct(), sets).where(
            F.col("jaccard") >= threshold
        )
        best_matches = match_checkpoint.store(
            _top_matches(
                matches.union(
                    _top_matches(new_matches, partners).drop("position")
                ).distinct(),
                partners,
            )
        )
        completed_owners = best_matches.where(F.col("position") == partners).hint(
            "merge"
        )
        probes = probe_checkpoint.store(
            probes.where(F.col("blocks") > end_offset).join(
                completed_owners, "owner", "left_anti"
            )
        )
        matches = best_matches.drop("position")
        start_offset = end_offset
    return matches


def _top_matches(matches: DataFrame, partners: int) -> DataFrame:
    return top_k_per_group(matches, ["owner"], [F.desc("jaccard"), "other"], partners)


def _with_bitmaps(sets: DataFrame) -> DataFrame:
    """Add the bitmap columns, setting one bit for the hash of each item in the set."""
    bit_index = f"pmod(hash(item), {64 * len(_BITMAP_COLUMNS)})"
    masks = {
        name: f"if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L)"
        for word, name in enumerate(_BITMAP_COLUMNS)
    }
    words = {
        name: F.expr(f"aggregate(items, 0L, (word, item) -> word | {mask})")
        for name, mask in masks.items()
    }
    return sets.withColumns(words)


def _build_signatures(sets: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Build each set's signatures. ``room`` is the maximum overlap if the signature's items are the first shared ones.

    A set small enough to match on one shared item also gets a single-item signature for each of its items.
    """
    min_overlap = f"ceil(greatest(size, (size + {min_size}) / {1 + threshold}D) * {threshold}D - {_EPSILON})"
    prefixes = _with_bitmaps(sets).selectExpr(
        "owner",
        "size",
        *_BITMAP_COLUMNS,
        f"{min_overlap} AS needed",
        "slice(items, 1, size - needed + 2) AS items",
    )
    second_items = prefixes.select("*", F.posexplode("items").alias("place", "second"))
    item_pairs = second_items.select(
        "*", F.expr("explode(slice(items, 1, place + int(needed <= 1))) AS first")
    )
    max_overlap = "if(first <=> second, 1, size - place + 1) AS room"
    return item_pairs.selectExpr(
        "xxhash64(first, second) AS signature",
        "owner",
        "size",
        max_overlap,
        *_BITMAP_COLUMNS,
    )


def _find_candidate_pairs(
    probes: DataFrame,
    signature_index: DataFrame,
    start_offset: int,
    end_offset: int,
    threshold: float,
) -> DataFrame:
    """Return pairs that could reach ``threshold``, searching ``[start_offset, end_offset)`` blocks past each probe's own."""
    offsets = f"sequence({start_offset}, least({end_offset}, blocks) - 1)"
    probe_side = probes.withColumn(
        "block",
        F.expr(f"explode(transform({offsets}, step -> (block + step) % blocks))"),
    )
    other_cols = (
        f"{name} AS other_{name}" for name in ("size", "room", *_BITMAP_COLUMNS)
    )
    index_side = signature_index.selectExpr(
        "signature", "block", "owner AS other", *other_cols
    )
    min_overlap = (F.col("size") + F.col("other_size")) * threshold / (
        1 + threshold
    ) - _EPSILON
    # Each bit that differs between two bitmaps implies an item that is in only one of the sets.
    hamming_distance = sum(
        F.expr(f"bit_count({name} ^ other_{name})") for name in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "room",
        "other_room",
        (F.col("size") + F.col("other_size") - hamming_distance) / 2,
    )
    candidates = join_lookup(
        probe_side, index_side.hint("merge"), ["signature", "block"]
    )
    return (
        candidates.where(max_overlap >= min_overlap)
        .where("owner <> other")
        .select("owner", "other")
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    other_sets = sets.toDF("other", "other_items", "other_size")
    joined_df = join_lookup(
        join_lookup(pairs, other_sets.hint("merge"), "other"),
        sets.hint("merge"),
        "owner",
    )
    return joined_df.selectExpr(
        "owner",
        "other",
        "bigint(size(array_intersect(items, other_items))) AS shared",
        "shared / (size + other_size - shared) AS jaccard",
    )
