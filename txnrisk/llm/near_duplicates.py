"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Sets that share a blocking key (see `shingles.build_catalog`) are grouped into the cell of the smallest set hash with
that key, so a cluster of near-duplicates lands in a few cells however many keys it shares. Each cell is searched with a
signature tree, and a cell too large for one task is split into tiles. Sets that share some boilerplate, but too little
for their sizes, are pruned before any text is shuffled. No match is missed, and nothing is capped or sampled.

In all functions, a null text or one without words has an empty set, which matches nothing. Rows with null or duplicate
ids are each compared by their own text, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnrisk.errors import SettingsError
from txnrisk.llm.components import connected_components, map_to_components
from txnrisk.llm.frames import (
    broadcast_if_fits,
    document_key,
    pack_with_doc_key,
    limit_arrow_batch_size,
    materialize,
)
from txnrisk.llm.shingles import build_catalog, build_shingle_sets
from txnrisk.llm.signature_tree import SignatureTree

# Fixed weight added to each set's shingle count, so that the number of tiny sets per tile is also bounded.
_SET_OVERHEAD = 256
# Bit flags for a member's role in its cell. Two members that share a flag need not be compared in that cell.
_SETTLED, _FOLLOWER = 1, 2
_ROLES = 4


class JaccardJoin:
    """Matches documents whose sets of `width`-word shingles satisfy 100 * intersection >= `percent` * union.

    `tile_shingles` is the approximate number of shingles per tile; it does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        tile_shingles: int = 500_000,
    ) -> None:
        if not 50 < percent <= 100:
            raise SettingsError(
                "the similarity must be above 50 and at most 100 percent"
            )
        self._docs = docs
        self._width = width
        self._percent = percent
        self._tile_shingles = tile_shingles
        with limit_arrow_batch_size(docs.sparkSession):
            catalog = materialize(build_catalog(docs, width, percent))
        self._sets = catalog.select("doc_key", "doc_id", "set_key", "n_shingles")
        self._members = materialize(self._cell_members(catalog))
        representatives = broadcast_if_fits(
            materialize(self._members.select("doc_key", "set_key").distinct())
        )
        texts = docs.select(document_key().alias("doc_key"), "text").join(
            representatives, "doc_key"
        )
        self._texts = materialize(texts.select("set_key", "text").distinct())

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id`, the smallest id among documents with an identical set."""
        return self._sets.join(self._class_ids(), "set_key").select(
            "doc_id", "n_shingles", "class_id"
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair of `classes` once, as `first_id`, `second_id` and `jaccard`."""
        members = self._members.withColumns(
            {"component": col("set_key"), "is_settled": lit(False)}
        )
        matches = self._search(
            self._all_tile_pairs(members),
            _find_pairs_in_tiles,
            "first binary, second binary, jaccard double",
        )
        class_ids = self._class_ids()
        first, second = (
            class_ids.toDF(name, f"{name}_id") for name in ("first", "second")
        )
        with_ids = matches.distinct().join(first, "first").join(second, "second")
        ids = sort_array(array("first_id", "second_id"))
        return with_ids.select(
            ids[0].alias("first_id"), ids[1].alias("second_id"), "jaccard"
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.

        `component_id` is null if every id in the component is null.
        """
        labeled = self._labeled()
        component_ids = _totals(labeled, "component", component_id=F.min("doc_id"))
        return labeled.join(component_ids, "component").select(
            "doc_id", "n_shingles", "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id (nulls last) in each connected component, unchanged."""
        first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "doc_key"))[
            "doc_key"
        ]
        canonical_keys = materialize(
            self._labeled()
            .groupBy("component")
            .agg(first_key.alias("doc_key"))
            .select("doc_key")
        )
        return (
            pack_with_doc_key(self._docs)
            .dropDuplicates(["doc_key"])
            .join(canonical_keys, "doc_key", "semi")
            .select("row.*")
        )

    def _class_ids(self) -> DataFrame:
        return _totals(self._sets, "set_key", class_id=F.min("doc_id"))

    def _cell_members(self, catalog: DataFrame) -> DataFrame:
        """Assign sets to cells, returning (cell, set_key, doc_key, weight, leads).

        Sets are identified here by a short hash, `tag`. A collision only causes unnecessary comparisons.
        """
        tag = xxhash64("set_key").alias("tag")
        key_window = Window.partitionBy("key")
        by_rare_key = (
            catalog.select(tag, explode("rare_keys").alias("key"))
            .select(
                "tag",
                F.min("tag").over(key_window).alias("cell"),
                F.max("tag").over(key_window).alias("last"),
            )
            .filter("cell <> last")
            .select("cell", "tag", lit(True).alias("leads"))
        )
        candidates = by_rare_key.unionByName(
            self._met_by_prefix(catalog.select(tag, "n_shingles", "prefix"))
        )
        weight = (F.min("n_shingles") + _SET_OVERHEAD).alias("weight")
        sets = self._sets.groupBy("set_key").agg(
            F.min("doc_key").alias("doc_key"), weight
        )
        members = candidates.groupBy("cell", "tag").agg(F.max("leads").alias("leads"))
        return members.join(sets.select("*", tag), "tag").drop("tag")

    def _met_by_prefix(self, sets: DataFrame) -> DataFrame:
        """Return (cell, tag, leads) for each `prefix` shingle that could be the first one two matching sets share.

        This is prefix filtering with a positional filter. The overlap is at most the number of shingles from that
        position on, which gives a maximum size for the other set (`reach`). Each set must be within the other's limit,
        so the smaller one's limit is at least its own size; such a set is a leader. Any other set is a follower, and is
        dropped unless the shingle has a leader of compatible size.
        """
        size = col("n_shingles")
        max_match_size = col("reach")
        is_leader = col("leads")
        postings = (
            sets.select("tag", size, posexplode("prefix").alias("place", "key"))
            .withColumn(
                "reach",
                expr(
                    f"(n_shingles - place) * {100 + self._percent} div {self._percent}"
                )
                - size,
            )
            .withColumn("leads", max_match_size >= size)
        )
        leaders = postings.groupBy("key").agg(
            F.min(when(is_leader, col("tag"))).alias("cell"),
            F.min(when(is_leader, size)).alias("smallest"),
            F.max(when(is_leader, max_match_size)).alias("farthest"),
            (F.min("tag") != F.max("tag")).alias("is_shared"),
        )
        candidates = postings.join(
            materialize(leaders.filter("is_shared AND cell IS NOT NULL")), "key"
        )
        return candidates.filter(
            (max_match_size >= col("smallest")) & (size <= col("farthest"))
        ).select("cell", "tag", "leads")

    def _labeled(self) -> DataFrame:
        """Label each set with its `component`, without comparing all pairs in a large cluster of near-duplicates.

        The first pass searches each set in two random tiles of its cell. This fully covers single-tile cells and
        connects a large cluster in linear time. In multi-tile cells, a second pass compares the sets outside the
        largest component by weight against all others.
        """
        tile_counts = _totals(
            self._members, "cell", tiles=self._tile_count(col("weight"))
        )
        members = materialize(self._members.join(tile_counts, "cell")).withColumn(
            "component", col("set_key")
        )
        random_tile = explode(
            array_distinct(
                array(*(_assign_tile(col("tiles"), seed) for seed in range(2)))
            )
        )
        assignments = members.withColumn("tile", random_tile).withColumn(
            "other", col("tile")
        )
        mappings = [
            connected_components(
                self._search(
                    assignments,
                    _merge_components_in_tiles,
                    "first binary, second binary",
                )
            )
        ]

        multi_tile = materialize(
            map_to_components(members.filter("tiles > 1"), "component", mappings[0])
        )
        if not multi_tile.isEmpty():
            weights = multi_tile.groupBy("cell", "component").agg(
                F.sum("weight").alias("weight")
            )
            largest = _totals(
                weights,
                "cell",
                heaviest=F.max(struct("weight", "component"))["component"],
            )
            multi_tile = multi_tile.join(largest, "cell").withColumn(
                "is_settled", col("component") == col("heaviest")
            )
            edges = self._search(
                self._all_tile_pairs(materialize(multi_tile)),
                _merge_components_in_tiles,
                "first binary, second binary",
            )
            mappings.append(connected_components(edges))

        labeled = self._sets.withColumn("component", col("set_key"))
        for mapping in mappings:
            labeled = map_to_components(labeled, "component", mapping)
        return materialize(labeled)

    def _tile_count(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self._tile_shingles)

    def _all_tile_pairs(self, members: DataFrame) -> DataFrame:
        """Assign each member a `tile` by role, and replicate it for each `other` tile in its cell to compare against."""
        role, tiles = col("role"), col("tiles")
        role_flags = when(col("is_settled"), _SETTLED).otherwise(0) + when(
            col("leads"), 0
        ).otherwise(_FOLLOWER)
        members = members.select(
            "cell", "set_key", "component", "weight", role_flags.alias("role")
        )
        weights = (
            when(role == role_id, col("weight")).otherwise(0)
            for role_id in range(_ROLES)
        )
        tile_counts = _totals(
            members, "cell", tiles=array(*map(self._tile_count, weights))
        )

        def tiles_to_compare(other_role: int) -> Column:
            tile_ids = sequence(
                lit(other_role), _ROLES * tiles[other_role] - 1, lit(_ROLES)
            )
            return when(
                (role.bitwiseAND(other_role) == 0) & (tiles[other_role] > 0), tile_ids
            ).otherwise(array())

        return (
            members.join(tile_counts, "cell")
            .withColumn("tile", role + _ROLES * _assign_tile(tiles[role]))
            .withColumn("other", explode(concat(*map(tiles_to_compare, range(_ROLES)))))
        )

    def _search(
        self,
        assignments: DataFrame,
        search_fn: Callable[[int, int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `search_fn` to the texts of each pair of tiles."""
        rows = assignments.selectExpr(
            "cell",
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
            "tile",
            "set_key",
            "component",
        )
        tile_pairs = rows.join(self._texts, "set_key").groupBy("cell", "low", "high")
        width, percent = self._width, self._percent
        return tile_pairs.applyInArrow(
            lambda members: search_fn(width, percent, members), schema
        )


def _totals(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by `key` and materialize the result for joining back to `rows`.

    Spark splits a skewed join key only if both sides are reshuffled.
    """
    return materialize(
        rows.groupBy(key).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
    )


def _assign_tile(num_tiles: Column, seed: int = 0) -> Column:
    return pmod(xxhash64(lit(seed), "cell", "set_key"), num_tiles)


def _tree(
    rows: pa.Table, width: int, percent: int
) -> tuple[SignatureTree, list[np.ndarray]]:
    sets = build_shingle_sets(rows["text"].combine_chunks(), width)
    return (
        SignatureTree(
            sets,
            percent,
            None if rows["low"][0] == rows["high"][0] else rows["tile"].to_numpy(),
        ),
        sets,
    )


def _find_pairs_in_tiles(width: int, percent: int, rows: pa.Table) -> pa.Table:
    (tree, sets), set_keys = _tree(rows, width, percent), rows["set_key"].to_pylist()
    pairs = [
        (
            *sorted((set_keys[a], set_keys[b])),
            overlap / (len(sets[a]) + len(sets[b]) - overlap),
        )
        for a, b, overlap in tree.pairs()
    ]
    pair_type = pa.struct(
        {"first": pa.binary(), "second": pa.binary(), "jaccard": pa.float64()}
    )
    return pa.Table.from_struct_array(pa.array(pairs, pair_type))


def _merge_components_in_tiles(width: int, percent: int, rows: pa.Table) -> pa.Table:
    """Return edges linking each component in the tiles to the smallest component it is connected to."""
    component_keys, labels = np.unique(
        rows["component"].to_numpy(), return_inverse=True
    )
    merged = _tree(rows, width, percent)[0].merge(labels)
    endpoints = (
        pa.array(component_keys[indices[merged != labels]], pa.binary())
        for indices in (merged, labels)
    )
    return pa.table(list(endpoints), ["first", "second"])
