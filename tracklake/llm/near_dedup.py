"""Near-duplicate document clustering using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one *node*, indexed by each (coordinate, value) pair.
2. Prefix filtering: posting lists are sorted by length. Two nodes with enough collisions must share a list in
   their *prefixes* (the first few lists of each), so the long lists of common phrases are never joined.
3. Prefix lists with the same most central node, the *hub*, are merged into one neighbourhood and split into
   blocks of bounded size. Within a block, collisions are counted and edges are verified on the full shingle sets.
4. The hub is replicated to all its blocks, so a large cluster of near duplicates is connected in linear time.
   Only members left outside the largest component are then compared with all other blocks, tile by tile. This
   preserves connectivity without enumerating every pair in a cluster.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tracklake.llm.arrays import map_text_chunks
from tracklake.llm.corpus import wrap_with_row_key, row_key
from tracklake.llm.minhash import SimilarityConfig, find_tile_edges, sign
from tracklake.operators.graphs import connected_components
from tracklake.operators.joins import lookup_join
from tracklake.sources.scratch import ScratchTable, materialize

DOCUMENTS_PER_BLOCK = 250

# Documents with more shingles than this count proportionally more toward a block's capacity.
_SHINGLES_PER_DOCUMENT = 2000


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null ids sort
    last. If different texts share that id, only one is kept; rows with the same id and text get the same
    result. Texts that are null or have no words never match. ``block_size`` is the number of documents per
    block; it controls task size and does not affect the result.
    """
    return _with_canonical_keys(documents, similarity, block_size).selectExpr(
        "key.doc_id AS doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return the original rows kept by ``near_duplicate_groups``, deduplicated by id and text."""
    key_counts = (
        _with_canonical_keys(documents, similarity, block_size)
        .where("key = keeper")
        .groupBy("key")
        .count()
    )
    canonical_keys = ScratchTable(key_counts, most=F.max("count"))
    rows = wrap_with_row_key(documents).join(canonical_keys.frame, "key", "left_semi")
    has_duplicates = (canonical_keys.aggregates["most"] or 0) > 1
    return (rows.dropDuplicates(["key"]) if has_duplicates else rows).select(
        "document.*"
    )


def _with_canonical_keys(
    documents: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its component as ``keeper``."""
    texts = documents.select(row_key(), "text")
    signatures = materialize(
        _compute_signatures(
            texts,
            "key",
            similarity,
            "n_shingles bigint, digest binary, signature array<bigint>",
        )
    )
    by_digest = signatures.where("n_shingles > 0").groupBy("digest", "n_shingles")
    nodes = by_digest.agg(
        F.min("key").alias("key"), first("signature").alias("signature")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    prefixes = materialize(_build_prefixes(nodes, similarity.min_collisions))
    candidates = texts.join(prefixes.select("key", "node"), "key").dropDuplicates(
        ["node"]
    )
    shingle_sets = materialize(
        _compute_signatures(
            candidates,
            "node",
            similarity,
            "signature array<bigint>, shingles array<bigint>",
        )
    )
    members = ScratchTable(
        _build_neighbourhoods(prefixes, block_size), blocks=F.max("blocks")
    )

    components = connected_components(
        _find_edges(_intra_block_tiles(members.frame), shingle_sets, similarity)
    )
    labelled = _relabel(
        nodes.select("digest", "key", col("node").alias("label")), components
    )
    if (members.aggregates["blocks"] or 0) > 1:
        multi_block_members = _relabel(
            members.frame.where("blocks > 1").withColumn("label", col("node")),
            components,
        )
        cross_block_edges = _find_edges(
            _cross_block_tiles(materialize(multi_block_members)),
            shingle_sets,
            similarity,
        )
        labelled = _relabel(labelled, connected_components(cross_block_edges))

    labelled = materialize(labelled)
    canonical_keys = lookup_join(
        labelled, labelled.groupBy("label").agg(F.min("key").alias("keeper")), "label"
    )
    joined = signatures.join(
        canonical_keys.select("digest", "keeper"), "digest", "left"
    )
    return joined.select("key", "n_shingles", coalesce("keeper", "key").alias("keeper"))


def _compute_signatures(
    texts: DataFrame, key_col: str, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    signature_struct = map_text_chunks(partial(sign, similarity=similarity), schema)
    return texts.select(key_col, signature_struct.alias("signed")).select(
        key_col, "signed.*"
    )


def _build_prefixes(nodes: DataFrame, min_collisions: int) -> DataFrame:
    """Return nodes with enough shared postings to match, with their ``prefix`` and centrality score (``central``)."""
    postings = nodes.select("node", explode("signature").alias("posting"))
    shared_postings = materialize(
        postings.groupBy("posting").agg(count("*").alias("length")).where("length > 1")
    )
    sorted_postings = sort_array(collect_list(struct("length", "posting")))[
        "posting"
    ].alias("lists")
    node_postings = (
        postings.join(shared_postings, "posting")
        .groupBy("node")
        .agg(sorted_postings, F.sum("length").alias("central"))
    )
    prefix = F.slice("lists", 1, size("lists") - min_collisions + 1).alias("prefix")
    candidates = node_postings.where(size("lists") >= min_collisions).select(
        "node", "central", prefix
    )
    return candidates.join(nodes.select("node", "key", "n_shingles"), "node")


def _build_neighbourhoods(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Return (``hub``, ``node``) pairs with the node's block fraction (``room``) and the hub's block count (``blocks``)."""
    block_fraction = (
        greatest(col("n_shingles") / _SHINGLES_PER_DOCUMENT, lit(1.0)) / block_size
    )
    postings = prefixes.select(
        "node",
        "central",
        block_fraction.alias("room"),
        explode("prefix").alias("posting"),
    )
    hub = F.max(struct("central", "node"))["node"].alias("hub")
    hubs = (
        postings.groupBy("posting")
        .agg(hub, count("*").alias("length"))
        .where("length > 1")
    )
    members = materialize(
        lookup_join(postings, hubs, "posting").select("hub", "node", "room").distinct()
    )
    return lookup_join(
        members, members.groupBy("hub").agg(ceil(F.sum("room")).alias("blocks")), "hub"
    )


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to each."""
    block_ids = when(col("node") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_hash_block_id("blocks"))
    )
    tiled = members.withColumn("row", explode(block_ids))
    return tiled.selectExpr(
        "hub",
        "row",
        "row AS column",
        "node",
        "node AS label",
        "true AS probe",
        "true AS target",
    )


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing blocks of members outside a neighbourhood's largest component with all of its blocks."""
    component_sizes = members.groupBy("hub", "label").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    disconnected = materialize(
        lookup_join(members, largest_components, ["hub", "label"], "left_anti")
    )
    grid_sizes = materialize(
        disconnected.groupBy("hub").agg(ceil(F.sum("room")).alias("rows"))
    )

    def assign_tiles(
        side: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        roles = lit(is_probe).alias("probe"), lit(not is_probe).alias("target")
        return side.join(grid_sizes, "hub").select(
            "hub", row.alias("row"), column.alias("column"), "node", "label", *roles
        )

    probes = assign_tiles(
        disconnected, _hash_block_id("rows"), explode(_all_block_ids("blocks")), True
    )
    return probes.unionByName(
        assign_tiles(
            members, explode(_all_block_ids("rows")), _hash_block_id("blocks"), False
        )
    )


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _find_edges(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    percent = similarity.percent
    min_collisions = similarity.min_collisions
    grouped = tiles.join(shingle_sets, "node").groupBy("hub", "row", "column")
    return grouped.applyInArrow(
        lambda tile: find_tile_edges(tile, percent, min_collisions),
        "source bigint, target bigint",
    )


def _relabel(labelled: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.selectExpr("node AS label", "label AS component")
    joined = lookup_join(labelled, label_mapping, "label", "left")
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
