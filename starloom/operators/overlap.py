"""Exact nearest neighbours by Jaccard similarity, without pairing up the items of busy members.

The items of an ordinary member, a bounded number, are paired up. Busy members become bits, 64 to a
word and busiest first, so that what two items share of them is counted by one AND. The ordinary
pairs and a few promising others give each item a floor: the similarity of its last neighbour so
far. That leaves the pairs that share only busy members. Such a pair is looked for at the last
member that it shares, and two rules prune it there without loss:

- Items with the same members up to that one differ only in size, and the smaller is at least as
  similar. So of each such *trail* the `count + 1` smallest items are enough.
- The bits up to that member bound the overlap, so pairs under the floor never leave the join.

Throughout, items are known by codes that sort as their ids do. Ordinary pairs are shuffled as lists
of such codes, and are unrolled only in the task that counts them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup_join
from starloom.operators.keyed import union_by_name, top_n_per_key
from starloom.operators.ordered import OrderedGroups, with_ordinal_codes
from starloom.operators.sizing import repartition_for_explode
from starloom.scratch import materialize, materialize_with_count, materialize_measured

# A member with more items than this is busy. The value changes the plan, never the result.
HOT_MEMBER_THRESHOLD = 1000
# Items that agree in their first or last so many busy members are tried first, to raise the floors.
_SEED_LENGTHS = (2, 3, 4, 6)
# The pairs of an item with more members than this are counted by many tasks instead of one.
_POPULAR_ABOVE = 10_000

_PAIR_COLUMNS = ["item", "size", "other", "other_size"]
_TRAIL_COLUMNS = ["trail_0", "trail_1"]


def top_k_by_jaccard(
    memberships: DataFrame,
    count: int,
    min_shared: int = 1,
    busy_above: int = HOT_MEMBER_THRESHOLD,
) -> DataFrame:
    """For rows of `item` and `member`, each item's `count` most similar other items.

    Returns `item`, `size`, `other`, `other_size`, `shared`, `similarity` and `rank_no`. Pairs
    with fewer than `min_shared` members in common are no neighbours; ties go to the smaller id.
    """
    edges, edge_count = materialize_with_count(
        memberships.select("item", "member").distinct()
    )
    items = materialize(_encode_items(edges, edge_count, min_shared))
    found = _compute_top_k(_with_degrees(edges, items), count, min_shared, busy_above)
    found = coded = materialize(found.drop("size", "other_size", "similarity"))
    for side, size in (("other", "other_size"), ("item", "size")):
        names = items.select("code", "id", col("size").cast("long")).toDF(
            side, "id", size
        )
        named = lookup_join(found, names, [side], "inner", keys_as_in=coded)
        found = named.withColumn(side, col("id")).drop("id")
    similarity = _jaccard_similarity(col("shared")).alias("similarity")
    return found.select(*_PAIR_COLUMNS, "shared", similarity, "rank_no")


def _compute_top_k(
    edges: DataFrame, count: int, min_shared: int, busy_above: int
) -> DataFrame:
    def nearest(pairs: DataFrame) -> DataFrame:
        enough = pairs.filter(col("shared") >= min_shared)
        scored = enough.withColumn("similarity", _jaccard_similarity(col("shared")))
        return top_n_per_key(scored, ["item"], [desc("similarity"), "other"], count)

    is_busy = col("activity") > busy_above
    edges, measured = materialize_measured(
        edges, busiest=F.max("activity"), met=F.sum(when(~is_busy, col("activity") - 1))
    )
    pair_count = (measured["met"] or 0) // 2
    lists = _collect_larger_items(
        repartition_for_explode(edges.filter(~is_busy), "member", pair_count)
    )
    if (measured["busiest"] or 0) <= busy_above:
        is_popular = col("size") > _POPULAR_ABOVE
        parts = [
            repartition_for_explode(lists.filter(~is_popular), "item", pair_count),
            lists.filter(is_popular),
        ]
        counted = union_by_name([_sum_shared_counts(_meetings(part)) for part in parts])
        return nearest(_symmetrize_pairs(counted, min_shared))

    masks = materialize(_build_bitmasks(edges.filter(is_busy)))
    tried = _sum_shared_counts(
        _meetings(lists).unionByName(_generate_seed_pairs(masks, count))
    )
    found = materialize(
        nearest(_symmetrize_pairs(_with_busy_members(tried, masks, edges), min_shared))
    )
    further = _sum_shared_counts(
        _pairs_above_lower_bound(masks, found, count, min_shared)
    )
    # A pair that is in both shares ordinary members too, and only `found` has counted those.
    pairs = found.select(*_PAIR_COLUMNS, "shared").unionByName(
        _with_busy_members(further, masks, edges)
    )
    return nearest(pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")))


def _encode_items(edges: DataFrame, edge_count: int, min_shared: int) -> DataFrame:
    """The `id`, `code` and `size` of each item that can take part in a pair."""
    sizes = edges.groupBy(col("item").alias("id")).agg(F.count("*").alias("size"))
    coded = with_ordinal_codes(
        materialize(sizes.filter(col("size") >= min_shared)), "id", "code"
    )
    narrow = "int" if edge_count < 2**30 else "long"
    return coded.select("id", col("code").cast(narrow), col("size").cast(narrow))


def _with_degrees(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Coded memberships that can take part in a pair, with `size` and `activity` counts."""
    activities = edges.groupBy("member").agg(F.count("*").alias("activity"))
    sized = lookup_join(edges.withColumnRenamed("item", "id"), items, ["id"], "inner")
    coded = sized.select(col("code").alias("item"), "member", "size")
    active = activities.filter(col("activity") > 1)
    return lookup_join(coded, active, ["member"], "inner", keys_as_in=edges)


def _collect_larger_items(edges: DataFrame) -> DataFrame:
    """For each membership, the member's items that follow its own by size, as two lists."""
    held = sort_array(collect_list(struct("size", "item"))).alias("held")
    lists = (
        edges.groupBy("member")
        .agg(held)
        .select("held.item", "held.size")
        .toDF(*_PAIR_COLUMNS[2:])
    )
    places = lists.select("*", posexplode("other").alias("at", "item"))
    later = [
        F.slice(name, col("at") + 2, F.size(name)).alias(name)
        for name in _PAIR_COLUMNS[2:]
    ]
    size = col("other_size")[col("at")].alias("size")
    return places.filter(col("at") + 1 < F.size("other")).select("item", size, *later)


def _meetings(lists: DataFrame) -> DataFrame:
    """Each pair once for each member that it shares, the smaller item first."""
    others = inline(arrays_zip("other", "other_size"))
    return lists.select("item", "size", others, lit(1).alias("shared"))


def _build_bitmasks(busy: DataFrame) -> DataFrame:
    """Per item and `word`: its `bits`, and the number and a digest of its members `before`."""
    members = busy.select(lit(0).alias("all"), "member", "activity").distinct()
    ordered = OrderedGroups.slicing_all(members, ["all"], [desc("activity"), "member"])
    places = ordered.numbered("place").rows.select(
        "member", (col("place") - 1).alias("place")
    )
    bit = _shift_bits("shiftleft", lit(1).cast("long"), col("place") % 64)
    words = (
        lookup_join(busy, places, ["member"], "inner")
        .groupBy("item", "size", F.floor(col("place") / 64).alias("word"))
        .agg(bit_or(bit).alias("bits"))
    )
    sums = {
        name: xxhash64(lit(name), "word", "bits").cast("decimal(28,0)")
        for name in _TRAIL_COLUMNS
    }
    in_order = OrderedGroups.slicing_hot(words, ["item"], ["word"])
    return in_order.with_preceding(sums={"before": bit_count("bits"), **sums}).rows


def _with_busy_members(
    pairs: DataFrame, masks: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add the busy members that each pair has in common to its `shared`."""
    own = masks.select("item", "word", "bits")
    worded = lookup_join(pairs, own, ["item"], keys_as_in=edges)
    both = worded.join(
        own.toDF("other", "word", "other_bits"), ["other", "word"], "left"
    )
    common = coalesce(
        F.sum(bit_count(col("bits").bitwiseAND(col("other_bits")))), lit(0)
    )
    return both.groupBy(*_PAIR_COLUMNS).agg((F.max("shared") + common).alias("shared"))


def _generate_seed_pairs(masks: DataFrame, count: int) -> DataFrame:
    """Each item with the smallest items that begin or end with the same busy members."""
    ends = [
        F.slice("members", at, length)
        for length in _SEED_LENGTHS
        for at in (1, -length)
    ]
    signed = (
        masks.withColumn("members", _set_bit_positions())
        .select(
            "item", "size", "word", explode(array_distinct(array(*ends))).alias("sign")
        )
        .filter(F.size("sign") > 0)
    )
    smallest = top_n_per_key(signed, ["word", "sign"], ["size", "item"], count + 1)
    pairs = lookup_join(
        signed, _select_as_other(smallest, "word", "sign"), ["word", "sign"], "inner"
    )
    return _symmetrize_pairs(pairs.withColumn("shared", lit(0)), 0).filter(
        _is_smaller_first()
    )


def _pairs_above_lower_bound(
    masks: DataFrame, found: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """The pairs that busy members alone may lift to the item's floor."""
    visits = materialize(
        masks.withColumn("bit", explode(_set_bit_positions()))
        .withColumn("up_to", _shift_bits("shiftleft", col("bits"), 63 - col("bit")))
        .withColumn(
            "onward", _shift_bits("shiftrightunsigned", col("bits"), col("bit"))
        )
        .withColumn("most", col("before") + bit_count("up_to"))
        .filter(col("most") >= min_shared)
    )
    member = ["word", "bit"]
    smallest = top_n_per_key(
        visits, [*member, *_TRAIL_COLUMNS, "up_to"], ["size", "item"], count + 1
    )
    listed = _select_as_other(
        smallest, *member, struct("before", "up_to", "onward").alias("its")
    )

    last = found.filter(col("rank_no") == count).select("item", "similarity")
    floor = coalesce("similarity", lit(0.0))
    asking = lookup_join(visits, last, ["item"]).filter(
        col("most") / col("size") >= floor
    )
    in_word = bit_count(col("up_to").bitwiseAND(col("its.up_to")))
    bound = least("before", "its.before") + in_word
    is_last_shared = col("onward").bitwiseAND(col("its.onward")) == 1
    may_count = (
        is_last_shared & (bound >= min_shared) & (_jaccard_similarity(bound) >= floor)
    )
    pairs = lookup_join(asking, listed, member, "inner", may_count, keys_as_in=visits)
    return pairs.filter(col("item") != col("other")).select(
        *_PAIR_COLUMNS, lit(0).alias("shared")
    )


def _select_as_other(rows: DataFrame, *more: Column | str) -> DataFrame:
    return rows.select(
        col("item").alias("other"), col("size").alias("other_size"), *more
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame, min_shared: int) -> DataFrame:
    mirrored = [
        col(old).alias(new)
        for old, new in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    ]
    directions = array(struct(*_PAIR_COLUMNS), struct(*mirrored))
    return pairs.filter(col("shared") >= min_shared).select(
        inline(directions), "shared"
    )


def _is_smaller_first() -> Column:
    size = col("size")
    other_size = col("other_size")
    return (size < other_size) | ((size == other_size) & (col("item") < col("other")))


def _jaccard_similarity(shared: Column) -> Column:
    return shared / (col("size") + col("other_size") - shared)


def _set_bit_positions() -> Column:
    return F.filter(sequence(lit(0), lit(63)), lambda bit: bit_get("bits", bit) == 1)


def _shift_bits(function: str, value: Column, places: Column) -> Column:
    return call_function(function, value, places.cast("int"))
