"""Exact Jaccard similarity self-join of documents in the metric space of their shingle sets.

Unrelated texts are all at distance 1 from each other, so pivots sampled from the whole corpus would
replicate every document to every window. The initial pivots therefore come from prefix filtering:

1. Two linked sets must share one of their rarest shingles (their prefix). For each prefix shingle,
   the most central set with that prefix shingle is the pivot, and the rest join the pivot's region.
2. A member within the radius of its pivot is linked to it. Only the remaining members, the
   *queries* (flagged by ``seeks``), can change the connected components, so a large cluster of
   near-duplicates costs one comparison per member. The same holds for a large cluster of templated
   documents, whose unique shingles already rule out links.
3. A region that is too large for one task is partitioned into Voronoi cells around new pivots, and
   members near a boundary are replicated using triangle-inequality windows. This is applied
   recursively, first across the cluster and then within each task. A region that Voronoi
   partitioning cannot shrink is split into tiles.

Shingles are compared by their 64-bit hashes. Candidates are never capped or sampled.
"""

import hashlib
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hourmill.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    lookup_sorted,
    parent_indices,
)
from hourmill.llm.blocks import BLOCK_BYTES, map_reduce_blocks
from hourmill.llm.components import connected_components
from hourmill.llm.frames import (
    materialise_and_count,
    map_batches,
    row_key,
    settle,
    store,
)
from hourmill.llm.metric_space import N_PIVOTS, USEFUL_SHARE, JaccardSpace, Region
from hourmill.operators.joins import salted_join

_SET_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, largest_partner long, digest binary, "
    "centrality double, rarest array<long>, text binary"
)
_LINK_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "partner_id": pa.int64(), "similarity": pa.float64()}
)
_MEMBER_COLUMNS = (
    "region",
    "set_no",
    "doc_id",
    "weight",
    "text",
    "seeks",
    "parent_weight",
)

# Fixed overhead that each member adds to a region's weight, on top of its shingle count.
_MEMBER_WEIGHT = 64


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_shingles: int = 400_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``row_key`` for every row.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``percent`` percent, and ``component_id`` is
    the smallest id in the connected component. Each task joins about ``region_shingles`` shingles
    at a time.

    Null texts and texts without words are never linked. Rows with a null id are not linked either,
    and their component is null. Rows that share an id form a single node of the graph.
    """
    space = JaccardSpace(shingle_words, percent)
    set_metadata = _compute_set_metadata(docs, space, block_bytes)
    links = _find_links(set_metadata, space, region_shingles, spanning=True).drop(
        "similarity"
    )
    components = connected_components(links.toDF("a", "b")).withColumnRenamed(
        "node", "doc_id"
    )
    return set_metadata.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        "row_key",
    )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_shingles: int = 400_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the edges of the similarity graph underlying ``jaccard_components``.

    Each row has a ``doc_id``, a smaller ``partner_id`` and their ``similarity``. Documents with
    identical sets are represented by the smallest id, and the others are linked only to it. All
    links between distinct sets are returned, so a large cluster of near-duplicates yields many rows.
    """
    space = JaccardSpace(shingle_words, percent)
    links = _find_links(
        _compute_set_metadata(docs, space, block_bytes),
        space,
        region_shingles,
        spanning=False,
    )
    id_columns = ("doc_id", "partner_id")
    ordered_links = links.withColumns(
        dict(zip(id_columns, (greatest(*id_columns), least(*id_columns))))
    )
    return ordered_links.where(col("doc_id") != col("partner_id")).distinct()


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per ``jaccard_components`` component: the smallest id, with all its columns.

    Texts without words and rows with a null id belong to no cluster and are retained. Rows with
    the same id and text are deduplicated.
    """
    components = jaccard_components(docs, **options)
    representative_keys = (
        components.where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("doc_id", when(col("doc_id").isNull(), col("row_key")))
        .agg(F.min("row_key").alias("first_key"))
        .select(col("first_key").alias("row_key"))
    )
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    return (
        keyed_docs.join(representative_keys, "row_key", "semi")
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _compute_set_metadata(
    docs: DataFrame, space: JaccardSpace, block_bytes: int
) -> DataFrame:
    if space.shingle_words < 1 or not 0 < space.percent <= 100:
        raise ValueError("a shingle needs a word, and percent must be from 1 to 100")
    return settle(
        map_reduce_blocks(
            docs, partial(_ShingleSetBlock, space), np.add, _SET_SCHEMA, block_bytes
        )
    )


def _find_links(
    set_metadata: DataFrame, space: JaccardSpace, max_weight: int, spanning: bool
) -> DataFrame:
    """Return all links or, if ``spanning``, only enough to form the same connected components."""
    linkable = set_metadata.where(col("digest").isNotNull() & col("doc_id").isNotNull())
    set_aggs = [
        first(name).alias(name)
        for name in set_metadata.drop("doc_id", "row_key", "digest").columns
    ]
    sets = linkable.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *set_aggs)
    sets = settle(sets.withColumn("set_no", monotonically_increasing_id()))
    representatives = sets.select("digest", col("doc_id").alias("partner_id"))
    duplicate_links = settle(
        salted_join(linkable.select("digest", "doc_id"), representatives, ["digest"])
    )

    pivot_scores = settle(_compare_with_pivots(sets, space))
    regions = _split_large_regions(
        _select_candidate_members(pivot_scores, sets, space, spanning),
        space,
        max_weight,
    )
    tiles = _tiles(regions, max_weight).groupBy("region", "row", "column")
    join_tile = _spanning_links if spanning else _find_tile_links
    return (
        tiles.applyInArrow(
            lambda tile: join_tile(space, tile), from_arrow_schema(_LINK_SCHEMA)
        )
        .union(pivot_scores.where("linked").select("doc_id", "pivot_id", "similarity"))
        .union(duplicate_links.select("doc_id", "partner_id", lit(1.0)))
    )


class _ShingleSetBlock:
    """Computes the prefix of each set in a block: rare shingles of which a match must share one."""

    def __init__(self, space: JaccardSpace, rows: pa.Table) -> None:
        self._space, self._rows = space, rows
        self.keys, self._sizes = space.sets(rows["text"].to_pylist())
        self.values = np.ones(len(self.keys), np.int64)

    def conclude(self, doc_freqs: np.ndarray) -> pa.Table:
        sizes = self._sizes
        offsets = counts_to_offsets(self._sizes)
        set_indices = parent_indices(self._sizes)
        max_missing = sizes * (100 - self._space.percent) // 100
        n_singletons = np.bincount(set_indices[doc_freqs == 1], minlength=len(sizes))
        # A match can lack at most ``max_missing`` shingles, including those unique to this set.
        prefix_lengths = np.where(
            sizes > 0, np.maximum(max_missing + 1 - n_singletons, 0), 0
        )
        digests = [None] * len(sizes)
        prefixes = [self.keys[:0]]
        centrality = np.zeros(len(sizes))
        for i in np.flatnonzero(prefix_lengths):
            set_slice = slice(offsets[i], offsets[i + 1])
            by_frequency = self.keys[set_slice][
                np.argsort(doc_freqs[set_slice], kind="stable")
            ]
            prefixes.append(by_frequency[n_singletons[i] : max_missing[i] + 1])
            digests[i] = hashlib.blake2b(self.keys[set_slice], digest_size=16).digest()
            centrality[i] = np.log(doc_freqs[set_slice]).mean()
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "row_key": self._rows["row_key"],
                "n_shingles": sizes,
                "largest_partner": self._space.largest_partner(
                    sizes, sizes - n_singletons
                ),
                "digest": pa.array(digests, pa.binary()),
                "centrality": centrality,
                "rarest": to_list_array(
                    np.concatenate(prefixes).view(np.int64), prefix_lengths
                ),
                "text": self._rows["text"].take(
                    pa.array(range(len(sizes)), mask=prefix_lengths == 0)
                ),
            }
        )


def _compare_with_pivots(sets: DataFrame, space: JaccardSpace) -> DataFrame:
    """Compute each set's similarity to the pivots of its prefix shingles, one region per pivot."""
    postings = sets.select("set_no", "centrality", explode("rarest").alias("shingle"))
    most_central = F.max(struct("centrality", "set_no")).set_no
    shingle_pivots = (
        postings.groupBy("shingle")
        .agg(most_central.alias("region"), F.count("*").alias("n"))
        .where(col("n") > 1)
    )
    members = salted_join(
        postings.drop("centrality"), shingle_pivots.drop("n"), ["shingle"]
    )
    members = settle(
        members.drop("shingle").where(col("set_no") != col("region")).distinct()
    )
    pivots = sets.select("set_no", "doc_id", "text").toDF("region", "pivot_id", "pivot")
    pairs = salted_join(members, pivots, ["region"]).join(sets, "set_no")
    passthrough_columns = [
        "region",
        "set_no",
        "doc_id",
        "pivot_id",
        "n_shingles",
        "largest_partner",
    ]

    def compute_similarity(batch: pa.RecordBatch) -> pa.RecordBatch:
        pivots = batch["pivot"].dictionary_encode()
        member_sets, pivot_sets = (
            _build_shingle_sets(space, texts)
            for texts in (batch["text"], pivots.dictionary)
        )
        pivot_sets = [pivot_sets[i] for i in pivots.indices.to_pylist()]
        intersection_sizes = np.array(
            [len(lookup_sorted(a, b)[0]) for a, b in zip(pivot_sets, member_sets)]
        )
        union_sizes = (
            np.array([len(a) + len(b) for a, b in zip(pivot_sets, member_sets)])
            - intersection_sizes
        )
        scored = batch.select(passthrough_columns).append_column(
            "similarity", pa.array(intersection_sizes / union_sizes)
        )
        return scored.append_column(
            "linked", pa.array(space.links(intersection_sizes, union_sizes))
        )

    schema = (
        "".join(f"{name} long, " for name in passthrough_columns)
        + "similarity double, linked boolean"
    )
    return map_batches(
        pairs.select(*passthrough_columns, "text", "pivot"), compute_similarity, schema
    )


def _build_shingle_sets(space: JaccardSpace, texts: pa.Array) -> list[np.ndarray]:
    hashes, sizes = space.sets(texts.to_pylist())
    return [hashes[start:end] for start, end in pairwise(counts_to_offsets(sizes))]


def _select_candidate_members(
    pivot_scores: DataFrame, sets: DataFrame, space: JaccardSpace, spanning: bool
) -> DataFrame:
    """Select the members that could be part of a link that is still needed, and flag the queries.

    Every such link has an endpoint that still needs links. Its smaller endpoint must also be able
    to match a set of its own size. In each region, the smaller of these two groups is used as the
    queries.
    """
    needs_links = ~col("linked") if spanning else lit(True)
    can_match_same_size = col("largest_partner") >= col("n_shingles")
    region_stats = pivot_scores.groupBy("region").agg(
        F.max(when(needs_links, col("similarity"))).alias("rim"),
        F.min("n_shingles").alias("smallest"),
        (count_if(needs_links) <= count_if(can_match_same_size)).alias("wanted_seek"),
    )
    return (
        salted_join(pivot_scores, region_stats.dropna(), ["region"])
        .where(col("similarity") <= col("rim") + space.radius)
        .where(col("largest_partner") >= col("smallest"))
        .join(sets.select("set_no", "text"), "set_no")
        .withColumn(
            "seeks",
            when(col("wanted_seek"), needs_links).otherwise(can_match_same_size),
        )
        .withColumn("weight", col("n_shingles") + _MEMBER_WEIGHT)
        .withColumn("parent_weight", lit(2**62))
        .select(*_MEMBER_COLUMNS)
    )


def _split_large_regions(
    members: DataFrame, space: JaccardSpace, max_weight: int
) -> DataFrame:
    """Split regions above ``max_weight`` into Voronoi cells until they fit or stop shrinking."""
    total_weight, finished = col("total"), []
    should_split = (total_weight > max_weight) & (
        total_weight <= USEFUL_SHARE * col("parent_weight")
    )
    while True:
        members = store(members)
        region_weights = members.groupBy("region").agg(
            F.sum("weight").alias("total"),
            F.sum(when(col("seeks"), col("weight"))).alias("seeking"),
            F.count("*").alias("n_members"),
        )
        weighted = salted_join(
            members, region_weights.where("seeking > 0 and n_members > 1"), ["region"]
        )
        weighted, n_to_split = materialise_and_count(settle, weighted, should_split)
        finished.append(weighted.where(~should_split))
        if not n_to_split:
            return reduce(DataFrame.union, finished)
        members = _assign_voronoi_cells(
            weighted.where(should_split).withColumn("parent_weight", total_weight),
            space,
        )


def _assign_voronoi_cells(members: DataFrame, space: JaccardSpace) -> DataFrame:
    """Replicate each member to every window containing it; it is a query only in its own cell."""
    sample_hash = xxhash64("region", "set_no")
    pivots = (
        members.where("seeks")
        .groupBy("region", pmod(sample_hash, N_PIVOTS))
        .agg(min_by("text", sample_hash).alias("text"))
        .groupBy("region")
        .agg(array_sort(collect_list("text")).alias("pivots"))
    )
    members = members.select(*_MEMBER_COLUMNS)

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        regions, replicas = batch["region"].to_numpy(), []
        for region in np.unique(regions):
            rows = batch.filter(regions == region)
            texts = rows["text"].to_pylist() + rows["pivots"][0].as_py()
            member_and_pivot_indices = np.split(np.arange(len(texts)), [rows.num_rows])
            nearest_pivots, windows = Region(space, texts).cells(
                *member_and_pivot_indices
            )
            row_indices, cells = np.nonzero(windows)
            rows = (
                rows.drop_columns("pivots")
                .take(row_indices)
                .append_column("cell", pa.array(cells))
            )
            replicas.append(
                rows.append_column(
                    "at_home", pa.array(cells == nearest_pivots[row_indices])
                )
            )
        return pa.concat_batches(replicas)

    schema = f"{members.schema.toNullable().toDDL()}, cell long, at_home boolean"
    return (
        map_batches(salted_join(members, pivots, ["region"]), assign_cells, schema)
        .withColumns(
            {"region": xxhash64("region", "cell"), "seeks": expr("seeks and at_home")}
        )
        .select(*_MEMBER_COLUMNS)
    )


def _tiles(members: DataFrame, max_weight: int) -> DataFrame:
    """Split each region into a grid of tiles covering all query-member pairs, usually one tile."""
    n_rows, n_columns = (ceil(col(name) / max_weight) for name in ("seeking", "total"))
    row, column = (pmod(xxhash64("set_no"), count) for count in (n_rows, n_columns))
    column_tiles = transform(sequence(lit(0), n_rows - 1), lambda i: array(i, column))
    row_tiles = transform(sequence(lit(0), n_columns - 1), lambda i: array(row, i))
    tiles = when(col("seeks"), array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return members.withColumn("tile", explode(tiles)).select(
        "region",
        col("tile")[0].alias("row"),
        col("tile")[1].alias("column"),
        (col("seeks") & (col("tile")[0] == row)).alias("seeks"),
        "doc_id",
        "text",
    )


def _find_tile_links(space: JaccardSpace, tile: pa.Table) -> pa.Table:
    region = Region(space, tile["text"].to_pylist())
    ids = tile["doc_id"].to_numpy()
    links = region.links(np.arange(len(ids)), tile["seeks"].to_numpy())
    batches = [
        pa.record_batch([ids[a], ids[b], similarity], _LINK_SCHEMA)
        for a, b, similarity in links
    ]
    return pa.Table.from_batches(batches, _LINK_SCHEMA)


def _spanning_links(space: JaccardSpace, tile: pa.Table) -> pa.Table:
    """Link each member to the root of its connected component, with a null similarity."""
    region = Region(space, tile["text"].to_pylist())
    ids = tile["doc_id"].to_numpy()
    root_ids = ids[region.components(tile["seeks"].to_numpy())]
    return pa.table([ids, root_ids, pa.nulls(len(ids))], _LINK_SCHEMA).filter(
        ids != root_ids
    )
