"""An exact Jaccard self-join on word shingles, using prefix filters with multiple global orderings (Rong et al., 2013).

Under any global ordering of shingles, two sufficiently similar sets have overlapping prefixes. The first
ordering generates candidate pairs. Candidates must also share a prefix shingle under every other ordering,
and only those that do are verified on their full sets. Only their texts are ever shuffled.

Identical sets are deduplicated before the join. Small shingle buckets emit their pairs directly. Hot buckets
never do: their documents are filtered and verified in tiles. No bucket is dropped or capped. Shingles are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    octet_length,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lotledger.graph.components import connected_components
from lotledger.llm.frames import named, materialize
from lotledger.llm.id_bitmaps import build_bitmap_filter, bitmap_anti_join
from lotledger.llm.shingles import (
    build_frequency_sketch,
    compute_shingle_sets,
    compute_sort_keys,
)
from lotledger.llm.tiles import (
    adjacent_blocks,
    compare_tiles,
    all_blocks,
    assign_blocks,
)
from lotledger.llm.words import lengths_to_offsets, concat_ranges, iter_text_batches
from lotledger.operators.relational import join_on, union_all

_SCANNED_COLUMNS = ("node", "partner", "cell", "needs", "key", "size", "reach")


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration. `words` and `threshold` determine which documents match; the rest only affect performance."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)
    orders: int = 3
    # The broadcast frequency sketch takes two bytes per ordering for each of its 2^bits cells.
    sketch_bits: int = 21
    # A shingle is a hot key if it appears in the prefixes of more documents than this.
    small_bucket: int = 32
    # Extends prefixes beyond the minimum length. Each extra shingle raises the prefix overlap of a true match
    # by one (Wang, Li and Feng, 2012), while coincidental candidates share just one shingle.
    extra_prefix: int = 2
    # Block capacity, in documents and in bytes of text.
    block_rows: int = 512
    block_bytes: int = 2**21

    def __post_init__(self):
        if not (
            self.words >= 1
            and 0 < self.threshold <= 1
            and self.orders >= 2
            and 6 <= self.sketch_bits <= 26
        ):
            raise ValueError(
                "Needs at least 1 word, 2 orders, a threshold in (0, 1] and 6 to 26 sketch bits"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        max_missing = (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )
        return max_missing + 1 + self.extra_prefix

    def reach(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the largest set size that can match a set of `size` when the two share `overlap` shingles."""
        return (
            overlap
            * (self.threshold.denominator + self.threshold.numerator)
            // self.threshold.numerator
            - size
        )


def _compute_prefixes(
    shingle_sets: list[np.ndarray],
    levels: np.ndarray,
    order: int,
    settings: JoinSettings,
) -> list[np.ndarray]:
    offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    keys = compute_sort_keys(np.concatenate(shingle_sets), levels, order)
    lengths = settings.prefix_length(np.diff(offsets))
    return [
        np.sort(keys[start:end])[:length]
        for start, end, length in zip(offsets, offsets[1:], lengths)
    ]


def _signatures(
    texts: DataFrame, levels: Broadcast, settings: JoinSettings
) -> DataFrame:
    """Compute the `size`, `digest` and prefixes of each document's shingle set.

    Orderings after the first truncate their keys to 32 bits, which can only add false positive candidates.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for text_batch in iter_text_batches(batch["text"]):
                shingle_sets = compute_shingle_sets(text_batch, settings.words)
                signatures = batch.slice(offset, len(text_batch)).drop_columns("text")
                signatures = signatures.append_column(
                    "size", pa.array(map(len, shingle_sets), pa.int32())
                )
                signatures = signatures.append_column(
                    "digest", pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
                )
                for order in range(settings.orders):
                    prefixes = _compute_prefixes(
                        shingle_sets, levels.value, order, settings
                    )
                    keys = np.concatenate(prefixes).astype(
                        np.int32 if order else np.int64
                    )
                    prefix_array = pa.ListArray.from_arrays(
                        lengths_to_offsets(list(map(len, prefixes))), keys
                    )
                    signatures = signatures.append_column(
                        f"prefix_{order}", prefix_array
                    )
                offset += len(text_batch)
                yield signatures

    secondary_fields = "".join(
        f", prefix_{order} array<int>" for order in range(1, settings.orders)
    )
    load = greatest(
        lit(1 / settings.block_rows), octet_length("text") / settings.block_bytes
    ).alias("load")
    schema = f"node long, load double, size int, digest binary, prefix_0 array<long>{secondary_fields}"
    return texts.select("node", load, "text").mapInArrow(compute_signatures, schema)


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    """Scan postings sorted by `key`, emitting (`node`, `partner`) pairs for small buckets and passing the rest through.

    Each pair carries its bucket's `cell` and, in `needs`, the number of buckets it must share. A positional filter
    drops the pair if the shingle occurs too late in either set to count towards that overlap. The first and last
    bucket of a batch may continue in another batch, so they are treated as hot buckets.
    """

    def build_batch(**columns: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(len(columns["node"]), pa.int64())
        return pa.record_batch(
            {name: columns.get(name, nulls) for name in _SCANNED_COLUMNS}
        )

    for batch in batches:
        key = batch["key"].to_numpy()
        node = batch["node"].to_numpy()
        size = batch["size"].to_numpy().astype(np.int64)
        max_match_size = settings.reach(
            size, size - (batch["position"].to_numpy() - settings.extra_prefix).clip(0)
        )
        bucket = lengths_to_offsets(key[1:] != key[:-1])
        offsets = lengths_to_offsets(np.bincount(bucket))
        bucket_size = np.diff(offsets)[bucket]
        is_hot = (
            (bucket_size > settings.small_bucket)
            | (bucket == 0)
            | (bucket == bucket[-1])
        )
        yield build_batch(node=node, key=key, size=size, reach=max_match_size).filter(
            is_hot
        )

        small_bucket_rows = np.flatnonzero(~is_hot & (bucket_size > 1))
        pair_counts = offsets[bucket[small_bucket_rows] + 1] - small_bucket_rows - 1
        left = np.repeat(small_bucket_rows, pair_counts)
        right = concat_ranges(small_bucket_rows + 1, pair_counts)
        may_match = (
            (size[left] <= max_match_size[right])
            & (size[right] <= max_match_size[left])
            & (node[left] != node[right])
        )
        left, right = left[may_match], right[may_match]
        larger_size = np.maximum(size[left], size[right])
        yield build_batch(
            node=np.minimum(node[left], node[right]),
            partner=np.maximum(node[left], node[right]),
            cell=np.minimum.reduceat(node, offsets[:-1])[bucket[left]],
            needs=1
            + settings.extra_prefix
            - (settings.prefix_length(larger_size) - larger_size).clip(0),
        )


class _OverlapCounter:
    """Computes intersection sizes between the sets in a collection."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(values) for values in sets])
        self._bounds = lengths_to_offsets(self.sizes)
        distinct, self._codes = np.unique(np.concatenate(sets), return_inverse=True)
        self._marks = np.zeros(len(distinct), bool)

    def count(self, one: int, others: np.ndarray) -> np.ndarray:
        """Return the overlap of set `one` with each set indexed by `others`. None of those sets may be empty."""
        probe_codes = self._codes[self._bounds[one] : self._bounds[one + 1]]
        sizes = self.sizes[others]
        self._marks[probe_codes] = True
        hits = self._marks[self._codes[concat_ranges(self._bounds[others], sizes)]]
        self._marks[probe_codes] = False
        return np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)


def _find_tile_edges(
    tile: pa.Table,
    second: int,
    levels: Broadcast,
    settings: JoinSettings,
    spanning: bool,
) -> pa.Table:
    """Return a tile's matching pairs. With `spanning`, skip pairs already connected by their `group` or earlier edges."""
    shingle_sets = [
        shingles
        for text_batch in iter_text_batches(tile["text"].combine_chunks())
        for shingles in compute_shingle_sets(text_batch, settings.words)
    ]
    full_counter = _OverlapCounter(shingle_sets)
    prefix_counters = [
        _OverlapCounter(_compute_prefixes(shingle_sets, levels.value, order, settings))
        for order in range(settings.orders)
    ]
    nodes = tile["node"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    sizes = full_counter.sizes
    max_match_size = settings.reach(sizes, sizes)

    edges = []
    for left in np.flatnonzero(sizes[: second or None]):
        may_match = (sizes <= max_match_size[left]) & (sizes[left] <= max_match_size)
        may_match[: max(second, left + 1)] = False
        # Start with a small batch: in a dense cluster, the first match connects a document to all the others.
        pending, batch_size = np.flatnonzero(may_match), 4
        while len(pending := pending[groups[pending] != groups[left]]):
            candidates = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 16
            for prefix_counter in prefix_counters:
                candidates = candidates[prefix_counter.count(left, candidates) > 0]
            overlaps = full_counter.count(left, candidates)
            is_match = sizes[candidates] <= settings.reach(sizes[left], overlaps)
            for right, overlap in zip(candidates[is_match], overlaps[is_match]):
                if groups[right] != groups[left]:
                    edges.append(
                        (
                            *sorted(nodes[[left, right]]),
                            overlap / (sizes[left] + sizes[right] - overlap),
                        )
                    )
                    if spanning:
                        groups[groups == groups[right]] = groups[left]
    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, edge)) for edge in edges], schema
    )


class JaccardJoin:
    """Finds near duplicates among documents with integer ids. Candidates are generated eagerly on construction.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    shingles, or its whole word sequence if that is shorter than one shingle. A document with no words or a null
    id matches nothing. Rows that share an id count as one document, which matches if any of its texts does.
    """

    def __init__(
        self,
        docs: DataFrame,
        settings: JoinSettings = JoinSettings(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._docs = docs
        self._settings = settings
        self._id_column = id_column
        self._text_column = text_column
        texts_df = docs.select(
            named(id_column).cast("long").alias("node"),
            named(text_column).alias("text"),
        )
        sketch = build_frequency_sketch(
            texts_df, settings.words, settings.orders, settings.sketch_bits
        )
        self._levels = docs.sparkSession.sparkContext.broadcast(sketch)
        self._signatures = materialize(_signatures(texts_df, self._levels, settings))

        valid_df = self._signatures.filter(col("node").isNotNull() & (col("size") > 0))
        digest_groups_df = valid_df.groupBy("digest").agg(
            F.min("node").alias("a"), F.max("node").alias("last")
        )
        duplicates_df = join_on(
            valid_df, digest_groups_df.filter(col("a") < col("last")), ["digest"]
        )
        self._copies = materialize(
            duplicates_df.filter(col("node") != col("a")).select("digest", "a", "node")
        )

        cells_df = self._cells(
            bitmap_anti_join(valid_df, self._copies, "node", "digest"), valid_df
        )
        self._members = materialize(
            join_on(
                cells_df,
                valid_df.groupBy("node").agg(F.max("load").alias("load")),
                ["node"],
            )
        )
        self._texts = materialize(
            texts_df.filter(
                col("node").isNotNull() & build_bitmap_filter(self._members, "node")
            ).distinct()
        )

    def _cells(self, distinct_sets_df: DataFrame, valid_df: DataFrame) -> DataFrame:
        """Return (`cell`, `node`) assignments such that every pair that passes all filters shares a cell."""
        postings_df = distinct_sets_df.select(
            "node", "size", posexplode("prefix_0").alias("position", "key")
        )
        sorted_df = postings_df.repartitionByRange("key", "node").sortWithinPartitions(
            "key"
        )
        schema = ", ".join(f"{name} long" for name in _SCANNED_COLUMNS)
        scanned_df = materialize(
            sorted_df.mapInArrow(
                partial(_scan_buckets, settings=self._settings), schema
            )
        )

        grouped_pairs = scanned_df.filter(col("partner").isNotNull()).groupBy(
            "node", "partner"
        )
        overlaps_df = grouped_pairs.agg(
            F.min("cell").alias("cell"),
            (F.count("*") >= F.min("needs")).alias("is_enough"),
        )
        pairs_df = materialize(overlaps_df.filter("is_enough"))
        secondary_columns = [
            f"prefix_{order}" for order in range(1, self._settings.orders)
        ]
        is_paired = build_bitmap_filter(
            pairs_df.select("node").union(pairs_df.select("partner")), "node"
        )
        prefixes_df = (
            valid_df.filter(is_paired)
            .select("node", struct(*secondary_columns))
            .distinct()
        )
        for side in ("node", "partner"):
            pairs_df = join_on(pairs_df, prefixes_df.toDF(side, f"of_{side}"), [side])
        shares_prefix = (
            arrays_overlap(f"of_node.{name}", f"of_partner.{name}")
            for name in secondary_columns
        )
        candidates_df = pairs_df.filter(reduce(and_, shares_prefix))
        pair_members_df = candidates_df.select(
            "cell", explode(array("node", "partner")).alias("node")
        )

        hot_postings_df = scanned_df.filter(col("key").isNotNull()).drop("cell")
        buckets_df = hot_postings_df.groupBy("key").agg(
            F.min("node").alias("cell"),
            F.max("node").alias("last"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        may_match = (col("least_size") <= col("reach")) & (
            col("size") <= col("most_reach")
        )
        hot_members_df = join_on(
            hot_postings_df, buckets_df.filter(col("cell") < col("last")), ["key"]
        ).filter(may_match)
        return pair_members_df.union(hot_members_df.select("cell", "node")).distinct()

    def _verify(
        self, members_df: DataFrame, partner_blocks: Column, spanning: bool
    ) -> DataFrame:
        find_edges = partial(
            _find_tile_edges,
            levels=self._levels,
            settings=self._settings,
            spanning=spanning,
        )
        member_texts_df = join_on(members_df, self._texts, ["node"])
        return compare_tiles(
            member_texts_df,
            partner_blocks,
            find_edges,
            "a long, b long, similarity double",
        )

    def _labels(self) -> DataFrame:
        """Return the connected `component` of every matched `node`.

        Adjacent blocks are compared first, which connects a dense cluster of any size in linear time. In a large
        cell, only the members outside its largest component then need to be compared against all members.
        """
        members_df = materialize(assign_blocks(self._members))
        adjacent_edges_df = self._verify(
            members_df.withColumn("group", col("node")),
            adjacent_blocks(),
            spanning=True,
        )
        edge_dfs = [self._copies.select("a", col("node").alias("b")), adjacent_edges_df]
        labels_df = connected_components(union_all(edge_dfs))

        large_cells_df = members_df.filter(col("blocks") > 2).select("cell", "node")
        if large_cells_df.isEmpty():
            return labels_df
        labelled_df = join_on(
            join_on(large_cells_df, self._members, ["cell", "node"]),
            labels_df,
            ["node"],
            "left",
        )
        grouped_df = materialize(
            labelled_df.select(
                "cell", "node", "load", coalesce("component", "node").alias("group")
            )
        )
        group_sizes_df = grouped_df.groupBy("cell", "group").count()
        largest_groups_df = group_sizes_df.groupBy("cell").agg(
            max_by("group", struct("count", "group")).alias("largest")
        )
        reassigned_df = assign_blocks(
            join_on(grouped_df, largest_groups_df, ["cell"]),
            is_settled=col("group") == col("largest"),
        )
        extra_edges_df = self._verify(reassigned_df, all_blocks(), spanning=True)
        return (
            labels_df
            if extra_edges_df.isEmpty()
            else connected_components(union_all([*edge_dfs, extra_edges_df]))
        )

    def copies(self) -> DataFrame:
        """Return each id whose shingle set duplicates a smaller id's, with the smallest such id as `representative`."""
        return self._copies.select(
            col("node").alias(self._id_column), col("a").alias("representative")
        ).distinct()

    def links(self) -> DataFrame:
        """Return every matching pair `a` < `b` with its `similarity`, excluding the exact duplicates in `copies`.

        The output is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating all pairs.
        """
        members_df = assign_blocks(self._members).withColumn("group", col("node"))
        edges_df = self._verify(members_df, all_blocks(), spanning=False)
        return edges_df.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))

    def components(self) -> DataFrame:
        """Return each input row's id, `n_shingles` and `component_id`, the smallest id in its connected component."""
        return join_on(
            self._signatures.select("node", "size"), self._labels(), ["node"], "left"
        ).select(
            col("node").alias(self._id_column),
            col("size").cast("long").alias("n_shingles"),
            coalesce("component", "node").alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id in each component.

        Ties between rows that share an id go to the first text in byte order. All rows with a null id are kept.
        """
        node = named(self._id_column).cast("long").alias("node")
        sort_key = struct(
            named(self._text_column), xxhash64(struct("*").cast("string"))
        ).alias("order")
        rows_df = self._docs.select(node, struct("*").alias("row"), sort_key)
        dropped_ids_df = (
            self._labels().filter(col("node") != col("component")).select("node")
        )
        id_counts_df = (
            self._signatures.filter(col("node").isNotNull()).groupBy("node").count()
        )
        duplicate_ids_df = materialize(
            id_counts_df.filter(col("count") > 1).select("node")
        )

        deduplicated_df = bitmap_anti_join(
            rows_df, dropped_ids_df.union(duplicate_ids_df), "node"
        ).select("row")
        if not duplicate_ids_df.isEmpty():
            tied_rows_df = join_on(
                rows_df,
                duplicate_ids_df.subtract(dropped_ids_df),
                ["node"],
                "left_semi",
            )
            deduplicated_df = deduplicated_df.union(
                tied_rows_df.groupBy("node")
                .agg(min_by("row", "order").alias("row"))
                .select("row")
            )
        return deduplicated_df.select("row.*")
