"""Cluster near-duplicate documents by word-shingle Jaccard similarity, using bottom-k sketches.

1. Sketching: hash all shingles with one hash function and use each document's k smallest hashes
   as its sketch. Documents with identical shingle sets are collapsed to one representative.
2. Indexing: build an inverted index of sketch values. Similar sketches share most values, so each
   is indexed only under its rarest ones (prefix filtering). This prevents common phrases from
   creating long posting lists.
3. Candidate generation: emit all pairs from short posting lists. In long lists, pair each member
   only with the most central one (the leader), so a large duplicate cluster takes linear work.
4. Verification: prune pairs whose union sketch shows them to be clearly dissimilar, then verify
   the rest against the full shingle sets.
5. Exact fallback: a member that did not match a long list's leader may still match another member.
   These few are compared exactly, in bounded tiles that return a spanning forest instead of pairs.

Sets of up to k shingles fit entirely in their sketch and are handled exactly. For larger sets, each
filter's margin gives a false negative rate of about one in a million for pairs at the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemap.functions.joins import prepare_skew_join
from tastemap.llm.arrays import (
    rebatch_by_bytes,
    build_list_array,
    find_run_starts,
    hash_word_windows,
    hash_words,
)
from tastemap.llm.components import connected_components
from tastemap.llm.tables import broadcast_if_small, deduplicate_by_key
from tastemap.sources.workspace import materialize, scratch_scope, spread

MARGIN_DEVIATIONS = 5.0
SHORT_LIST = 8
# Target shingle count for each side of a tile, and the per-document overhead in shingles.
TILE_SHINGLES, DOCUMENT_WEIGHT = 500_000, 500
COLUMNS_AT_ONCE = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_size: int = 128,
) -> DataFrame:
    """Cluster ``doc_id, text`` rows, returning ``n_shingles``, ``component_id`` and ``kept`` per id.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``
    after ASCII lowercasing. ``component_id`` is the smallest id in the connected component, and
    that document is marked ``kept``. Shingles are compared by their 64-bit hashes.

    A text with fewer than ``shingle_words`` words is treated as one shingle. Null texts and texts
    without words have no shingles and never match. Rows with a null id are dropped, and duplicate
    ids resolve to the text that sorts last. Texts are not truncated, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _DuplicateSearch(texts, shingle_words, min_percent, sketch_size).classes()


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    sketch_size: int = 128,
) -> DataFrame:
    """Return the row that :func:`cluster_near_duplicates` keeps per cluster, with all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    with scratch_scope(docs.sparkSession) as persist:
        clusters = _DuplicateSearch(
            docs, shingle_words, min_percent, sketch_size
        ).classes()
        duplicates = persist(clusters.filter("NOT kept").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicates), docs.doc_id == duplicates.doc_id, "left_anti"
    )


def build_shingle_sets(
    texts: DataFrame, shingle_words: int, sketch_size: int | None = None
) -> DataFrame:
    """Compute each document's ``n_shingles``, full-set ``digest`` and sorted hash ``values``.

    If ``sketch_size`` is given, ``values`` is truncated to that many of the smallest hashes.
    """

    def iter_shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        rows, word_hashes = hash_words(pc.ascii_lower(batch["text"]))
        starts, shingles = hash_word_windows(rows, word_hashes, shingle_words)
        word_bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        shingle_bounds = np.searchsorted(starts, word_bounds)
        for row in range(len(batch)):
            values = shingles[shingle_bounds[row] : shingle_bounds[row + 1]]
            if not len(values) and word_bounds[row] < word_bounds[row + 1]:
                doc_word_hashes = word_hashes[word_bounds[row] : word_bounds[row + 1]]
                values = np.array(
                    [xxhash.xxh3_64_intdigest(doc_word_hashes)], np.uint64
                )
            values = np.sort(values.view(np.int64))
            yield values[find_run_starts(values)]

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            shingle_sets = list(iter_shingle_sets(batch))
            sketches = [values[:sketch_size] for values in shingle_sets]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(values) for values in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(values) for values in shingle_sets
                    ],
                    "values": build_list_array(
                        list(map(len, sketches)), np.concatenate(sketches)
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, values array<long>"
    return texts.mapInArrow(sketch_batches, schema)


class _DuplicateSearch:
    def __init__(
        self, docs: DataFrame, shingle_words: int, min_percent: int, sketch_size: int
    ):
        if shingle_words < 1 or sketch_size < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "Sizes must be positive, and the similarity from 1 to 100 percent."
            )
        self._texts = docs.select(F.col("doc_id").cast("long"), "text")
        self._words = shingle_words
        self._percent = min_percent
        self._k = sketch_size
        self._sketches = materialize(
            build_shingle_sets(spread(self._texts), shingle_words, sketch_size)
        )

    def classes(self) -> DataFrame:
        members = self._with_first_copy()
        duplicate_ids = members.filter(F.col("doc_id") != F.col("first_copy")).select(
            "doc_id"
        )
        unique_sketches = self._sketches.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
        postings = self._inverted_lists(unique_sketches)

        roots = connected_components(self._links(self._candidates(postings)))
        unresolved = self._unsettled(postings.filter(F.col("size") > SHORT_LIST), roots)
        if not unresolved.isEmpty():
            shingle_sets = unresolved.join(
                self._full_sets(unresolved.select("doc_id")), "doc_id"
            )
            roots = connected_components(
                _find_edges_in_tiles(shingle_sets, self._percent).union(roots)
            )

        labeled = members.join(roots, F.col("first_copy") == F.col("node"), "left")
        component_id = F.coalesce("root", "first_copy")
        return labeled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )

    def _with_first_copy(self) -> DataFrame:
        """Map each document to the smallest id with the same shingle set, or to itself if empty."""
        non_empty = self._sketches.filter(F.col("n_shingles") > 0)
        canonical_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("first"))
        joined = self._sketches.drop("values").join(
            prepare_skew_join(canonical_ids), "digest", "left"
        )
        canonical_id = F.coalesce("first", "doc_id").alias("first_copy")
        return materialize(joined.select("doc_id", "n_shingles", canonical_id))

    def _fewest_retained(self, fraction: Column, population: Column) -> Column:
        """Return a lower confidence bound on the sketch values in a given ``fraction`` of a set."""
        sample_size = F.least(population, F.lit(self._k))
        population_correction = (population - sample_size) / F.greatest(
            population - 1, F.lit(1)
        )
        stddev = F.sqrt(
            sample_size
            * fraction
            * F.greatest(1 - fraction, F.lit(0.0))
            * population_correction
        )
        return sample_size * fraction - MARGIN_DEVIATIONS * stddev - 1e-9

    def _largest_partner(self, size: Column) -> Column:
        return F.floor(size * 100 / self._percent)

    def _fewest_shared(self, size: Column) -> Column:
        """Return a lower bound on the sketch overlap between a set of this size and any match.

        The bound increases with the other set's size, then decreases once that set's sketch drops
        more of the shared values. The minimum is therefore at the smallest or largest match size.
        """
        threshold = F.lit(self._percent / 100)
        max_size = self._largest_partner(size)
        return F.least(
            self._fewest_retained(threshold, size),
            self._fewest_retained(threshold, max_size),
        )

    def _inverted_lists(self, sketches: DataFrame) -> DataFrame:
        """Build the inverted index, keeping only posting lists with at least two members.

        Returns ``value, member, size, leader, fewest_shingles, most_shingles``. Each member is a
        document whose ``n_left`` counts this sketch value plus its more frequent ones. That is an
        upper bound on the overlap of two sketches whose rarest shared value is this one.
        """
        postings = sketches.select("doc_id", F.explode("values").alias("value"))
        doc_frequencies = postings.groupBy("value").count().filter(F.col("count") > 1)
        by_frequency_desc = F.sort_array(
            F.collect_list(F.struct("count", "value")), asc=False
        )
        shared = (
            postings.join(
                prepare_skew_join(doc_frequencies).hint("shuffle_hash"), "value"
            )
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(by_frequency_desc["value"].alias("values"))
            .join(sketches.select("doc_id", "n_shingles"), "doc_id")
        )
        min_overlap = self._fewest_shared(F.col("n_shingles"))
        shared = shared.withColumn(
            "first", F.greatest(F.ceil(min_overlap), F.lit(1)).cast("int")
        )
        rarest_values = F.posexplode(F.slice("values", F.col("first"), self._k)).alias(
            "at", "value"
        )
        n_left = F.col("first") + F.col("at")
        n_rarer = F.least("n_shingles", F.lit(self._k)) - n_left
        member = F.struct(
            n_rarer.alias("n_rarer"), "doc_id", "n_shingles", n_left.alias("n_left")
        )
        index = shared.select("doc_id", "n_shingles", "first", rarest_values)
        index = materialize(index.select("value", member.alias("member")))

        list_stats = index.groupBy("value").agg(
            F.count("*").alias("size"),
            F.min("member").alias("leader"),
            F.min("member.n_shingles").alias("fewest_shingles"),
            F.max("member.n_shingles").alias("most_shingles"),
        )
        return materialize(
            index.join(prepare_skew_join(list_stats.filter(F.col("size") > 1)), "value")
        )

    def _may_match(
        self, size: Column, other_size: Column, max_overlap: Column
    ) -> Column:
        """Check whether sets of these sizes can match with a sketch overlap up to ``max_overlap``."""
        max_size = F.greatest(size, other_size)
        min_intersection = (size + other_size) * self._percent / (100 + self._percent)
        sizes_compatible = 100 * F.least(size, other_size) >= self._percent * max_size
        return sizes_compatible & (
            max_overlap >= self._fewest_retained(min_intersection / max_size, max_size)
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs ``a < b`` from posting lists, filtered by size and overlap."""
        is_short = F.col("size") <= SHORT_LIST
        short_lists = (
            postings.filter(is_short)
            .groupBy("value")
            .agg(F.collect_list("member").alias("all"))
        )
        exploded = short_lists.select("all", F.posexplode("all").alias("at", "member"))
        other_member = F.explode(F.slice("all", F.col("at") + 2, SHORT_LIST)).alias(
            "other"
        )
        leader_pairs = postings.filter(~is_short).select("member", "leader")
        member_pairs = exploded.select("member", other_member).union(leader_pairs)

        ids = F.col("member.doc_id"), F.col("other.doc_id")
        sizes = F.col("member.n_shingles"), F.col("other.n_shingles")
        max_overlap = F.least("member.n_left", "other.n_left")
        candidates = member_pairs.filter(
            (ids[0] != ids[1]) & self._may_match(*sizes, max_overlap)
        )
        pairs = candidates.select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
        return materialize(pairs.distinct())

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Prune pairs by their union sketch's Jaccard estimate, then verify the rest exactly."""
        total_size = F.col("n_a") + F.col("n_b")
        intersection = F.array_intersect("values_a", "values_b")
        union_sketch = F.slice(
            F.sort_array(F.array_union("values_a", "values_b")), 1, self._k
        )
        jaccard_estimate = F.size(
            F.array_intersect(union_sketch, intersection)
        ) / F.size(union_sketch)
        max_union_size = F.floor(total_size * 100 / (100 + self._percent))
        min_overlap = self._fewest_retained(F.lit(self._percent / 100), max_union_size)
        pair_sketches = _join_shingle_sets(
            pairs, _filter_by_doc_ids(self._sketches, _explode_pair_ids(pairs))
        )
        candidates = pair_sketches.filter(
            jaccard_estimate * F.least(max_union_size, F.lit(self._k)) >= min_overlap
        )
        candidates = materialize(candidates.select("a", "b"))

        is_match = (100 + self._percent) * F.size(intersection).cast(
            "long"
        ) >= self._percent * total_size
        return (
            _join_shingle_sets(
                candidates, self._full_sets(_explode_pair_ids(candidates))
            )
            .filter(is_match)
            .select("a", "b")
        )

    def _full_sets(self, ids: DataFrame) -> DataFrame:
        return materialize(
            build_shingle_sets(_filter_by_doc_ids(self._texts, ids), self._words)
        )

    def _unsettled(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Return ``group, doc_id, root, is_outsider`` for members of lists that may have missed edges.

        ``is_outsider`` flags a member that is outside its leader's component but could match a set
        within the list's size range. As in :meth:`_fewest_shared`, only the endpoints of that range
        need checking. Posting lists whose leaders share a component form one group.
        """

        def with_root(df: DataFrame, struct_col: str, output_col: str) -> DataFrame:
            doc_id = F.col(f"{struct_col}.doc_id")
            joined = df.join(
                roots.toDF("node", "found"), doc_id == F.col("node"), "left"
            )
            return joined.withColumn(output_col, F.coalesce("found", doc_id)).drop(
                "node", "found"
            )

        size = F.col("member.n_shingles")
        max_overlap = F.col("member.n_left")
        min_size = F.greatest("fewest_shingles", F.ceil(size * self._percent / 100))
        max_size = F.least("most_shingles", self._largest_partner(size))
        is_candidate = self._may_match(size, min_size, max_overlap) | self._may_match(
            size, max_size, max_overlap
        )
        is_outsider = (is_candidate & (F.col("root") != F.col("group"))).alias(
            "is_outsider"
        )
        labeled = with_root(with_root(postings, "member", "root"), "leader", "group")
        labeled = materialize(
            labeled.select("value", "group", "member.doc_id", "root", is_outsider)
        )
        unresolved_lists = prepare_skew_join(
            labeled.filter("is_outsider").select("value").distinct()
        )
        members = labeled.join(unresolved_lists, "value").groupBy(
            "group", "doc_id", "root"
        )
        return materialize(members.agg(F.max("is_outsider").alias("is_outsider")))


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def _filter_by_doc_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(ids), "doc_id", "left_semi")


def _join_shingle_sets(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    shingle_sets = shingle_sets.select("doc_id", "n_shingles", "values")
    with_set_a = pairs.join(shingle_sets.toDF("a", "n_a", "values_a"), "a")
    return with_set_a.join(shingle_sets.toDF("b", "n_b", "values_b"), "b")


def _find_edges_in_tiles(members: DataFrame, min_percent: int) -> DataFrame:
    """Compare each group's ``is_outsider`` rows with all of its members, one tile at a time.

    Returns a reduced set of edges between roots, with the same connectivity as all matching pairs.
    """
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT) / TILE_SHINGLES
    grid_sizes = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_outsider"), weight))).alias("n_rows"),
        F.ceil(F.sum(weight)).alias("n_columns"),
    )
    members = members.join(materialize(grid_sizes), "group")

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        return df.select(
            F.col("group").alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.col(f"n_{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)).alias(
                replicate_axis
            ),
            *(F.col(name).alias(name) for name in ("root", "values")),
        ).groupBy("group", "row", "column")

    def find_tile_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        is_similar = _similarity_mask(left["values"], right["values"], min_percent)
        return _spanning_forest(
            is_similar, left["root"].to_numpy(), right["root"].to_numpy()
        )

    outsider_tiles = group_by_tile(members.filter("is_outsider"), "row", "column")
    return outsider_tiles.cogroup(group_by_tile(members, "column", "row")).applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _similarity_mask(
    left: pa.ChunkedArray, right: pa.ChunkedArray, min_percent: int
) -> np.ndarray:
    """Flag left/right set pairs that meet the Jaccard threshold by multiplying indicator matrices."""
    sizes = [
        pc.list_value_length(sets).to_numpy().astype(np.int64) for sets in (left, right)
    ]
    values = [pc.list_flatten(sets) for sets in (left, right)]
    shared = pc.unique(values[0].filter(pc.is_in(values[0], pc.unique(values[1]))))
    indices = [pc.index_in(side, shared).fill_null(-1).to_numpy() for side in values]

    def build_indicator_block(side: int, start: int) -> np.ndarray:
        block = np.zeros(
            (len(sizes[side]), min(COLUMNS_AT_ONCE, len(shared) - start)), np.float32
        )
        in_block = (indices[side] >= start) & (indices[side] < start + COLUMNS_AT_ONCE)
        block[
            np.repeat(np.arange(len(block)), sizes[side])[in_block],
            indices[side][in_block] - start,
        ] = 1
        return block

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), COLUMNS_AT_ONCE):
        intersection_sizes += (
            build_indicator_block(0, start) @ build_indicator_block(1, start).T
        )
    return (100 + min_percent) * intersection_sizes >= min_percent * (
        sizes[0][:, None] + sizes[1]
    )


def _spanning_forest(
    adjacency: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> pa.Table:
    """Return one edge from each id to the smallest id reachable through the adjacency matrix."""
    rows, columns = np.nonzero(adjacency)
    endpoints = rows, columns + len(left_ids)
    ids = np.concatenate([left_ids, right_ids])
    labels = ids.copy()
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        np.minimum.at(labels, endpoints[0], labels[endpoints[1]])
        np.minimum.at(labels, endpoints[1], labels[endpoints[0]])
    return pa.table({"a": labels[labels < ids], "b": ids[labels < ids]})
