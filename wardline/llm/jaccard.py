"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sort shingles by document frequency. Two sets can only be similar if their prefixes (their few
   rarest shingles) overlap.
2. Group documents into equivalence classes: their sets are equal, or are similar, equally sized and differ only
   in shingles unique to one document. Copies are never compared pairwise, even if each has a unique marker.
3. Route the classes sharing a prefix shingle to its hub, a bucket keyed by their smallest representative id.
   Near-duplicates share most of their hubs, so a set is shuffled once per hub instead of once per shingle.
4. Split each hub into partitions of bounded size; each pair of partitions forms a tile. A task joins a tile on
   the hub's shingles, filters the candidates, and verifies each pair once (`prefix_join`).

When only the groups are needed, sets already known to be in the same group are not compared. This makes
the cost of a near-duplicate cluster linear in its size rather than quadratic.

Shingles are compared by hashes of 56 bits or more. Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from wardline.errors import RequestError
from wardline.llm.corpus import select_texts, to_utf8_bytes
from wardline.llm.prefix_join import Tile
from wardline.llm.tally import BlockedCorpus, DistributedCounter, totals
from wardline.llm.words import (
    WordSpans,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from wardline.operators.combine import join_lookup
from wardline.operators.components import connected_components
from wardline.sources.scratch import materialize

# Target number of sets per hub partition. Fewer fit if the sets are larger than `_TYPICAL_SHINGLE_COUNT`.
SETS_PER_PART = 256
_TYPICAL_SHINGLE_COUNT = 2048

# Counter collisions only overestimate shingle frequencies, which adds a little work but never drops a pair.
_SPARE_BITS = 7

_SETS_SCHEMA = (
    "doc_id long, n_shingles long, signature binary, prefix array<long>, shared binary"
)
_FOREST_SCHEMA = "signature binary, doc_id long, root long, n_links long"


@dataclass(frozen=True)
class JaccardJoin:
    """A self-join linking documents whose sets of `width`-word shingles have a similarity of at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words is a
    single shingle. Null and blank texts have no shingles and never match; neither do rows with a null id.
    Rows with duplicate ids are compared like any others, but form a single node in the similarity graph.
    """

    _sets: DataFrame
    _threshold: Fraction
    _part_sets: int

    @staticmethod
    def of(
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        part_sets: int = SETS_PER_PART,
    ) -> JaccardJoin:
        """Sort and materialize the shingle sets of `docs`. The threshold is exact to six decimal places."""
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if width < 1 or not 0 < exact_threshold <= 1:
            raise RequestError(
                "A Jaccard join needs a width of at least 1, and a threshold above 0 and at most 1."
            )
        blocks = BlockedCorpus.of(select_texts(docs))
        frequencies = DistributedCounter(
            blocks, partial(_count_shingles, width, blocks.hash_mask(_SPARE_BITS))
        )
        sets = blocks.map_with(
            frequencies.replies(),
            partial(_order_sets, width, exact_threshold),
            _SETS_SCHEMA,
        )
        return JaccardJoin(materialize(sets), exact_threshold, part_sets)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

        `component_id` is the smallest id in the document's connected component, including its own. `n_links`
        counts the other rows it matches. Tiles emit counts and a spanning forest instead of all pairs.
        """
        forest = materialize(
            self._in_tiles(
                self._in_parts(self._visits()), _build_spanning_forest, _FOREST_SCHEMA
            )
        )
        members = materialize(self._members())
        intra_class_links = members.groupBy("signature").agg(
            (count("*") - 1).alias("n_links")
        )
        link_counts = (
            forest.select("signature", "n_links")
            .union(intra_class_links)
            .groupBy("signature")
            .sum("n_links")
        )
        labelled = join_lookup(
            _with_component_ids(members, forest),
            link_counts.toDF("signature", "n_links"),
            "signature",
        )
        singletons = self._sets.where("signature is null").select(
            "doc_id", "n_shingles", "doc_id", lit(0)
        )
        return labelled.select("doc_id", "n_shingles", "component_id", "n_links").union(
            singletons
        )

    def groups(self) -> DataFrame:
        """Return `components` without `n_links`, which is much cheaper when there are many near-duplicates.

        Sets in a large hub are first compared against just one of its partitions, which connects most of each
        group. Each hub's largest group is then marked `settled`, and only the other sets are compared against all.
        """
        assignments = self._visits()
        # Pin the set whose id is the hub key to partition 0, so that partition is never empty.
        first_pass_columns = {
            "open_parts": lit(1),
            "part": expr("if(representative = hub, 0, part)"),
        }
        large_hubs = (
            self._in_parts(assignments)
            .where("parts > 1")
            .withColumns(first_pass_columns)
        )
        initial_roots = _find_component_roots(
            self._in_tiles(large_hubs, _build_spanning_forest, _FOREST_SCHEMA)
        )
        remaining_edges = self._in_tiles(
            self._in_parts(materialize(_mark_settled(assignments, initial_roots))),
            _build_spanning_forest,
            _FOREST_SCHEMA,
        )
        labelled = _with_component_ids(
            materialize(self._members()),
            initial_roots.union(remaining_edges.select(*initial_roots.columns)),
        )
        singletons = self._sets.where("signature is null").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return labelled.select("doc_id", "n_shingles", "component_id").union(singletons)

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives: `doc_id` <= `other_id`, `intersection` and `jaccard`."""
        assignments = self._in_parts(self._visits())
        pairs = self._in_tiles(
            assignments, _list_pairs, "a long, b long, intersection long, sizes long"
        )
        jaccard = "intersection / (sizes - intersection) as jaccard"
        return pairs.selectExpr(
            "least(a, b) as doc_id",
            "greatest(a, b) as other_id",
            "intersection",
            jaccard,
        )

    def membership(self) -> DataFrame:
        """Return each row's `doc_id` and `representative`, the smallest id in its equivalence class.

        All members of a class match each other and have the same similarity to any other document.
        """
        singletons = self._sets.where("signature is null").select("doc_id", "doc_id")
        return self._members().select("doc_id", "representative").union(singletons)

    def _classes(self) -> DataFrame:
        class_columns = [
            any_value(name).alias(name) for name in ("n_shingles", "prefix", "shared")
        ]
        by_signature = self._sets.where("signature is not null").groupBy("signature")
        return by_signature.agg(
            F.min("doc_id").alias("representative"),
            count("*").alias("copies"),
            *class_columns,
        )

    def _members(self) -> DataFrame:
        candidates = self._sets.where("signature is not null").select(
            "doc_id", "n_shingles", "signature"
        )
        return join_lookup(
            candidates,
            self._classes().select("signature", "representative"),
            "signature",
        )

    def _visits(self) -> DataFrame:
        """Assign classes to hubs, with the `positions` of each hub's prefix shingles that another class shares."""
        classes = self._classes()
        postings = classes.select(
            "signature",
            "representative",
            posexplode("prefix").alias("position", "shingle"),
        )
        hubs = postings.groupBy("shingle").agg(
            F.min("representative").alias("hub"), count("*").alias("classes")
        )
        assignments = (
            join_lookup(
                postings.drop("representative"),
                hubs.where("classes > 1"),
                "shingle",
                "inner",
            )
            .groupBy("signature", "hub")
            .agg(collect_list("position").alias("positions"))
            .join(
                classes.select("signature", "representative", "n_shingles"), "signature"
            )
        )
        return materialize(assignments).withColumn("settled", lit(False))

    def _in_parts(self, assignments: DataFrame) -> DataFrame:
        """Hash each row to a `part` among its hub's `parts`. Rows not `settled` go to the first `open_parts`."""

        def count_partitions(condition: Column) -> Column:
            load = F.sum(
                when(condition, greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT)))
            )
            return least(
                ceil(load / (_TYPICAL_SHINGLE_COUNT * self._part_sets)),
                count_if(condition),
            )

        is_settled = col("settled")
        open_parts = col("open_parts")
        signature_hash = xxhash64("signature")
        partition_counts = count_partitions(~is_settled).alias("open_parts"), (
            count_partitions(~is_settled) + count_partitions(is_settled)
        ).alias("parts")
        hubs = assignments.groupBy("hub").agg(*partition_counts).where(open_parts > 0)
        partition_id = when(
            is_settled, open_parts + pmod(signature_hash, col("parts") - open_parts)
        ).otherwise(pmod(signature_hash, open_parts))
        return (
            join_lookup(assignments, hubs, "hub", "inner")
            .withColumn("part", partition_id)
            .drop("settled")
        )

    def _in_tiles(
        self,
        assignments: DataFrame,
        tile_fn: Callable[[pa.Table, Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `tile_fn` to each pair of a hub's partitions where at least one is among the first `open_parts`."""
        threshold = self._threshold
        members = (
            assignments.join(
                self._classes().select("signature", "copies", "shared"), "signature"
            )
            .withColumn(
                "other",
                expr(
                    "explode(sequence(0, if(part < open_parts, parts, open_parts) - 1))"
                ),
            )
            .withColumns(
                {"low": least("part", "other"), "high": greatest("part", "other")}
            )
            .withColumns({"probe": expr("part = low"), "indexed": expr("part = high")})
        )
        tiles = members.drop("parts", "open_parts", "part", "other").groupBy(
            "hub", "low", "high"
        )
        return tiles.applyInArrow(
            lambda tile: tile_fn(tile, Tile(tile, threshold)), schema
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows of `docs` with the smallest id in their connected component, preserving all columns.

    Unmatched rows are kept. Exact duplicates of a component's retained row are reduced to one.
    """
    grouped = (
        JaccardJoin.of(docs, width, threshold)
        .groups()
        .where("doc_id is not null and n_shingles > 0")
    )
    id_counts = grouped.groupBy(
        "doc_id", expr("doc_id = component_id as stays")
    ).count()
    duplicate_ids = materialize(id_counts.where("not stays or count > 1").drop("count"))
    deduplicated = docs.join(
        duplicate_ids.where("stays"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        docs.limit(0)
        .unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))
        .unionByName(deduplicated)
    )


def _find_component_roots(forest: DataFrame) -> DataFrame:
    """Resolve (`doc_id`, `root`) edges to one row per linked id, with the root of its connected component."""
    edges = forest.selectExpr("doc_id as a", "root as b").where("a != b")
    return connected_components(edges).toDF("doc_id", "root")


def _with_component_ids(members: DataFrame, forest: DataFrame) -> DataFrame:
    roots = _find_component_roots(
        forest.select("doc_id", "root").union(
            members.select("doc_id", "representative")
        )
    )
    component_ids = join_lookup(
        roots, roots.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root"
    ).drop("root")
    return join_lookup(members, component_ids, "doc_id").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _mark_settled(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    """Mark rows with their hub's most frequent root as `settled`. Further links between them are redundant."""
    with_roots = join_lookup(
        assignments, roots.toDF("representative", "root"), "representative"
    )
    root_counts = with_roots.where("root is not null").groupBy("hub", "root").count()
    top_roots = root_counts.groupBy("hub").agg(
        F.max(struct("count", "root"))["root"].alias("commonest")
    )
    is_settled = expr("coalesce(root = commonest, false)")
    return (
        join_lookup(with_roots, top_roots, "hub")
        .withColumn("settled", is_settled)
        .select(*assignments.columns)
    )


def _shingle_sets(
    width: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted shingle hashes, each text's set as sorted indexes into them, and the set sizes."""
    words = WordSpans.of(to_utf8_bytes(block["text"]), lower=True)
    # Pad short texts to `width` tokens, so the whole text becomes a single shingle.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    tokens = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.counts + padding
    shingles = tokens
    for offset in range(1, width):
        shingles = combine_hashes(shingles[:-1], tokens[offset:])
    counts = np.maximum(lengths - width + 1, 0)
    hashes, indexes = np.unique(
        shingles[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)],
        return_inverse=True,
    )
    postings = np.sort(segment_ids(counts) << 32 | indexes)
    postings = postings[np.diff(postings, prepend=-1) != 0]
    return (
        hashes,
        postings.astype(np.int32),
        np.bincount(postings >> 32, minlength=len(block)),
    )


def _count_shingles(
    width: int, mask: np.uint64, block: pa.Table
) -> list[tuple[np.ndarray, np.ndarray]]:
    hashes, shingle_ids, _ = _shingle_sets(width, block)
    return [(hashes & mask, np.bincount(shingle_ids))]


def _order_sets(
    width: int, threshold: Fraction, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Build one `_SETS_SCHEMA` row per text. A text with no shared prefix shingle cannot match and gets only a size."""
    hashes, shingle_ids, sizes = _shingle_sets(width, block)
    frequencies = totals(replies)
    prefix_lengths = sizes + threshold.numerator * -sizes // threshold.denominator + 1
    shared_in_prefix = np.minimum(prefix_lengths, sizes) - segment_sums(
        frequencies[shingle_ids] == 1, sizes
    )
    is_candidate = (shared_in_prefix > 0) & block["doc_id"].is_valid().to_numpy()
    signatures, prefixes, shared = ([None] * len(block) for _ in range(3))
    for row, (start, end) in enumerate(pairwise(lengths_to_offsets(sizes))):
        if is_candidate[row]:
            doc_shingles = shingle_ids[start:end]
            shared_shingles = doc_shingles[frequencies[doc_shingles] > 1]
            signatures[row] = _set_signature(
                hashes[doc_shingles], hashes[shared_shingles], threshold
            )
            rarest_first = np.sort(
                _quantize_frequencies(frequencies[shared_shingles]) << 56
                | hashes[shared_shingles] >> 8
            )
            prefixes[row], shared[row] = (
                rarest_first[: shared_in_prefix[row]].view(np.int64),
                rarest_first.tobytes(),
            )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "signature": pa.array(signatures, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def _set_signature(
    all_hashes: np.ndarray, shared_hashes: np.ndarray, threshold: Fraction
) -> bytes:
    """Compute a set's equivalence class key, using only its size and shared shingles if those guarantee a match."""
    meets_threshold = threshold.denominator * len(
        shared_hashes
    ) >= threshold.numerator * (2 * len(all_hashes) - len(shared_hashes))
    return xxh3_128_digest(
        shared_hashes if meets_threshold else all_hashes, seed=len(all_hashes)
    )


def _quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to one byte: exact up to 128, then three steps per doubling."""
    return np.minimum(frequencies, 107 + 3 * np.log2(frequencies)).astype(np.uint64)


def _build_spanning_forest(members: pa.Table, tile: Tile) -> pa.Table:
    """Return each linked member's count of matching documents and smallest reachable id within this tile."""
    ids = members["representative"].to_numpy()
    copies = members["copies"].to_numpy()
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for member, neighbours, _ in tile.links():
        n_links[member] += copies[neighbours].sum()
        n_links[neighbours] += copies[member]
        roots_to_merge = np.append(roots[neighbours], roots[member])
        if roots_to_merge.min() != roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    forest = pa.table(
        {
            "signature": members["signature"],
            "doc_id": ids,
            "root": roots,
            "n_links": n_links,
        }
    )
    return forest.filter(n_links > 0)


def _list_pairs(members: pa.Table, tile: Tile) -> pa.Table:
    ids = members["representative"].to_numpy()
    sizes = members["n_shingles"].to_numpy()
    matches = [
        np.stack([np.full_like(neighbours, member), neighbours, overlaps])
        for member, neighbours, overlaps in tile.links()
    ]
    a, b, overlaps = np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1)
    return pa.table(
        {
            "a": ids[a],
            "b": ids[b],
            "intersection": overlaps,
            "sizes": sizes[a] + sizes[b],
        }
    )
