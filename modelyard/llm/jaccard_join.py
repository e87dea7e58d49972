"""Near-duplicate detection using an exact Jaccard self-join of word shingle sets with rarest-first prefix filtering.

1. Prune documents whose prefix shingles are all unique to them, as they cannot match. This removes most documents.
2. Deduplicate identical sets into one node. Sort each node's shingles by node frequency, rarest first.
3. Compare each node with its hub, the most central node that shares one of its prefix shingles. This connects a
   large group of near duplicates with one comparison per node.
4. Partition nodes into blocks of bounded size. A join on prefix shingles finds the blocks each node must probe, where
   the remaining pairs are filtered and verified once. Tasks return a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.arrow import group_into_lists
from modelyard.llm.components import connected_components
from modelyard.llm.corpus import (
    DOC_KEY,
    key_columns,
    key_documents,
    build_result_schema,
    settle,
    materialize_lookup,
    select_texts,
    exclude_documents,
)
from modelyard.llm.prefix_index import (
    PrefixIndex,
    RankedSet,
    JaccardThreshold,
    ranked_sets,
)
from modelyard.llm.shards import runs, iter_shards
from modelyard.llm.shingles import (
    SHINGLE_BITS,
    compute_shingle_stats,
    compute_shingle_sets,
)

BLOCK_SHINGLES = 1 << 18


def find_similar_groups(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest `doc_id` in its connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct sequences of `width`
    words, compared by 57-bit hash; a shorter text is one shingle, and a text with no words matches nothing. Two
    documents are linked if their Jaccard similarity is at least `similarity`. Null `doc_id` values sort last.

    `count_links` adds `n_links`, the number of documents directly linked to each one. This also requires verifying
    pairs that are already connected, so runtime is quadratic in the size of a group of distinct near duplicates.
    """
    grouped = _assign_groups(docs, width, similarity, count_links, block_shingles)
    link_cols = ["n_links"] if count_links else []
    return grouped.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", *link_cols
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each group from `find_similar_groups`.

    Documents with no words are kept. Rows with the same id and text are deduplicated.
    """
    grouped = _assign_groups(docs, width, similarity, False, BLOCK_SHINGLES)
    duplicates = grouped.filter(
        "NOT (first.doc_id <=> doc_id AND first.text_hash = text_hash)"
    )
    return exclude_documents(key_documents(docs).dropDuplicates(DOC_KEY), duplicates)


def _assign_groups(
    docs: DataFrame,
    width: int,
    similarity: float,
    count_links: bool,
    block_shingles: int,
) -> DataFrame:
    if width < 1 or not 0.001 <= similarity <= 1:
        raise ValueError(
            "the width must be positive and the similarity between 0.001 and 1"
        )
    threshold = JaccardThreshold(
        *Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    )
    shingled = _shingle_documents(docs, width, threshold)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    by_digest = shingled.filter("digest IS NOT NULL").groupBy("digest")
    unique_sets = settle(
        by_digest.agg(
            F.min("row").alias("node"), _count_uses(), F.min(sort_key).alias("first")
        ),
        "classes",
    )

    sets = shingled.selectExpr("row AS node", "size", "shingles").join(
        unique_sets.select("node", "uses"), "node"
    )
    nodes = _join_hubs(_rank_shingles(sets, threshold), threshold)
    block_links = settle(
        _join_blocks(nodes, threshold, count_links, block_shingles), "block-links"
    )
    hub_matches = nodes.filter("joined AND node != hub")
    edges = (
        block_links.filter("a != b")
        .select("a", "b")
        .unionByName(hub_matches.selectExpr("node AS a", "hub AS b"))
    )

    components = unique_sets.join(connected_components(edges), "node", "left")
    components = components.withColumn("component", F.coalesce("component", "node"))
    canonical = components.groupBy("component").agg(
        F.min("first").alias("first"), _count_uses()
    )
    results = materialize_lookup(canonical, ["component"], "firsts").attach(
        components.drop("first"), {"first": "first"}
    )
    lookup_cols = {"first": "first"}
    if count_links:
        hub_links = hub_matches.selectExpr(
            "stack(2, node, hub_uses, hub, uses) AS (node, links)"
        )
        all_links = block_links.selectExpr("a AS node", "links").unionByName(hub_links)
        degrees = all_links.groupBy("node").agg(F.sum("links").alias("links"))
        results = results.join(degrees, "node", "left").withColumn(
            "n_links", F.expr("coalesce(links, 0) + uses - 1")
        )
        lookup_cols["n_links"] = "n_links"
    grouped = materialize_lookup(results, ["digest"], "groups").attach(
        shingled.drop("shingles"), lookup_cols
    )
    singleton_defaults = {"first": sort_key, "n_links": F.lit(0)}
    return grouped.withColumns(
        {name: F.coalesce(name, singleton_defaults[name]) for name in lookup_cols}
    )


def _count_uses() -> Column:
    return F.count("*").alias("uses")


def _join_on_shingle(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Join a table with one row per shingle. With both sides materialized, Spark can split skewed partitions."""
    return rows.join(settle(table, "by-shingle").hint("merge"), "shingle")


def _shingle_documents(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return each document's set `size` and `row` id, plus `shingles` and their `digest` if it could have a match."""
    rows = select_texts(docs, "doc_id", *key_columns())
    stats = compute_shingle_stats(rows.drop("doc_id"), width)
    singletons = stats.filter(
        ~threshold.allows_any(F.col("size") - F.col("own"), F.col("size"))
    )
    singletons = settle(
        singletons.groupBy(*DOC_KEY).agg(F.max("size").alias("size")), "unlinked"
    )
    pruned = rows.join(singletons.hint("merge"), DOC_KEY, "left").withColumn(
        "text", F.expr("if(size IS NULL, text, '')")
    )
    passthrough_cols = pruned.drop("text").columns

    def shingle_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches):
            sets = group_into_lists(
                *compute_shingle_sets(shard["text"], width), len(shard)
            )
            arrays = np.split(sets.values.to_numpy(), sets.offsets.to_numpy()[1:-1])
            digests = pa.array(
                [xxhash.xxh3_128_digest(arr) if len(arr) else None for arr in arrays],
                pa.binary(),
            )
            yield pa.record_batch(
                {name: shard[name] for name in passthrough_cols}
                | {"shingles": sets, "digest": digests}
            )

    schema = build_result_schema(pruned, "shingles array<long>, digest binary")
    derived_cols = {
        "size": F.coalesce("size", F.size("shingles")),
        "row": F.monotonically_increasing_id(),
    }
    return settle(
        pruned.mapInArrow(shingle_shards, schema).withColumns(derived_cols), "members"
    )


def _rank_shingles(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return nodes with enough `shared` shingles to match, with each shingle's log frequency packed above its hash."""
    exploded = settle(sets, "sets").select(
        "node", "size", "uses", F.explode("shingles").alias("shingle")
    )
    with_counts = _join_on_shingle(
        exploded,
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("nodes"))
        .filter("nodes > 1"),
    )
    rank = F.shiftleft(F.ceil(F.log2("nodes")), SHINGLE_BITS) + F.col("shingle")
    ranked = with_counts.groupBy("node", "size", "uses").agg(
        F.sort_array(F.collect_list(rank)).alias("shared")
    )
    return settle(
        ranked.filter(
            threshold.allows_any(F.size("shared").cast("long"), F.col("size"))
        ),
        "ranked-sets",
    )


def _explode_prefixes(
    sets: DataFrame, threshold: JaccardThreshold, *passthrough_cols: str
) -> DataFrame:
    """Explode each node's prefix into one row per `shingle`. `rest` counts the node's shingles from that one onward."""
    length = F.expr(
        f"int(size(shared) + 1 - ({threshold.part} * size + {threshold.whole - 1}) div {threshold.whole})"
    )
    prefix = F.posexplode(F.slice("shared", 1, length)).alias("place", "shingle")
    projected = sets.select(
        "node",
        "size",
        *passthrough_cols,
        F.size("shared").cast("long").alias("n_shared"),
        "shared",
    )
    return (
        projected.select("*", prefix)
        .drop("shared")
        .withColumn("rest", F.expr("n_shared - place"))
    )


def _join_hubs(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Add each node's `hub` and whether the two match (`joined`). Drop nodes that share no prefix shingle."""
    # Edits introduce rare shingles, so the most central near duplicate is the one with the most frequent shingles.
    rarity = F.expr(
        f"-aggregate(shared, 0L, (total, rank) -> total + shiftright(rank, {SHINGLE_BITS})) / size"
    )
    prefixes = _explode_prefixes(
        sets.withColumn("rarity", rarity), threshold, "rarity"
    ).select("node", "rarity", "shingle")
    shingle_hubs = prefixes.groupBy("shingle").agg(
        F.min(F.struct("rarity", "node")).alias("leader"), _count_uses()
    )
    candidate_hubs = _join_on_shingle(prefixes, shingle_hubs.filter("uses > 1"))
    node_hubs = settle(
        candidate_hubs.groupBy("node").agg(F.min("leader")["node"].alias("hub")), "hubs"
    )

    hub_counts = node_hubs.groupBy("hub").agg(_count_uses())
    hub_sets = hub_counts.join(
        sets.selectExpr("node AS hub", "size", "shared", "uses AS copies"), "hub"
    )
    lookup_cols = {"hub_size": "size", "hub_shared": "shared", "hub_uses": "copies"}
    pairs = materialize_lookup(hub_sets, ["hub"], "hub-sets").attach(
        sets.join(node_hubs, "node"), lookup_cols
    )
    overlap = F.size(F.array_intersect("shared", "hub_shared")).cast("long")
    matches_hub = (F.col("node") == F.col("hub")) | threshold.allows(
        overlap, F.col("size"), F.col("hub_size")
    )
    return settle(
        pairs.select(
            "node",
            "size",
            "uses",
            "shared",
            "hub",
            "hub_uses",
            matches_hub.alias("joined"),
        ),
        "nodes",
    )


def _join_blocks(
    nodes: DataFrame,
    threshold: JaccardThreshold,
    count_links: bool,
    block_shingles: int,
) -> DataFrame:
    """Return edges from `a` to `b`, plus self-loops whose `links` column counts the node's linked documents."""
    hub_stats = nodes.groupBy("hub", "joined").agg(
        _count_uses(), F.ceil(F.sum("size") / block_shingles).alias("blocks")
    )
    with_counts = materialize_lookup(hub_stats, ["hub", "joined"], "loads").attach(
        nodes, {"blocks": "blocks"}
    )
    block_nodes = with_counts.withColumn(
        "block", F.xxhash64("hub", "joined", F.pmod(F.xxhash64("node"), "blocks"))
    )

    # Nodes that match the same hub are already connected, so they only need comparing when counting links.
    cluster_id = F.when(
        F.col("joined") & F.lit(not count_links), F.col("hub")
    ).otherwise(-1 - F.col("node"))
    prefixes = settle(
        _explode_prefixes(
            block_nodes.withColumn("clan", cluster_id), threshold, "block", "clan"
        ),
        "prefixes",
    )
    size = F.col("size")
    remaining = F.col("rest")
    posting = F.col("stop")
    candidates = _join_on_shingle(
        prefixes, _build_block_index(prefixes, threshold)
    ).withColumn("stop", F.explode("stops"))
    can_match = (posting["size"] <= size) & threshold.allows(
        F.least(remaining, posting["rest"]), size, posting["size"]
    )
    candidates = candidates.filter(
        ~posting["clan"].eqNullSafe(F.col("clan")) & can_match
    )
    probes = settle(
        candidates.select("node", F.explode("stop.blocks").alias("block")).distinct(),
        "visits",
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in runs(batches, "block"):
            for rows in _join_block(block_batches, threshold, count_links):
                if rows:
                    yield pa.record_batch(
                        list(np.array(rows, np.int64).T), ["a", "b", "links"]
                    )

    columns = ["block", "uses", *RankedSet._fields]
    probed_nodes = block_nodes.join(
        probes.select("block").distinct(), "block", "left_semi"
    )
    build_side = probed_nodes.select(*columns, F.lit(False).alias("visits"))
    probe_side = nodes.join(probes, "node").select(
        *columns, F.lit(True).alias("visits")
    )
    partitioned = (
        build_side.unionByName(probe_side)
        .repartition("block")
        .sortWithinPartitions("block", "visits")
    )
    return partitioned.mapInArrow(join_partition, "a long, b long, links long")


def _build_block_index(prefixes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build an inverted index from shingle to blocks, grouped by cluster (`clan`) with min `size` and max `rest`.

    A node is only probed by nodes at least as large, so its index prefix can be shorter than its probe prefix.
    """
    is_indexed = threshold.allows(F.col("rest"), F.col("size"), F.col("size"))
    indexed = prefixes.withColumns(
        {name: F.when(is_indexed, F.col(name)) for name in ("size", "rest", "clan")}
    )
    bounds = [F.min("size").alias("size"), F.max("rest").alias("rest")]
    single_cluster_id = F.when(F.min("clan") == F.max("clan"), F.min("clan")).alias(
        "clan"
    )
    blocks = indexed.groupBy("shingle", "block").agg(
        single_cluster_id, *bounds, _count_uses()
    )
    indexed_block = F.when(F.col("size").isNotNull(), F.col("block"))
    total_uses = F.sum("uses").alias("uses")
    clusters = blocks.groupBy("shingle", "clan").agg(
        *bounds, F.collect_list(indexed_block).alias("blocks"), total_uses
    )
    postings = F.collect_list(F.struct("clan", "size", "rest", "blocks")).alias("stops")
    return clusters.groupBy("shingle").agg(postings, total_uses).filter("uses > 1")


def _join_block(
    batches: Iterator[pa.RecordBatch], threshold: JaccardThreshold, count_links: bool
) -> Iterator[list[tuple]]:
    """Index a block's build-side rows, which must arrive first, then stream its probe-side rows against the index."""
    build_sets, build_counts, index = [], [], None
    for batch in batches:
        build_batch = batch.filter(pc.invert(batch["visits"]))
        probe_batch = batch.filter(batch["visits"])
        build_sets += ranked_sets(build_batch)
        build_counts += build_batch["uses"].to_pylist()
        if index is None and len(probe_batch):
            index = PrefixIndex(build_sets, threshold)
            doc_counts = np.array(build_counts)
            roots = index.nodes.copy()
            degrees = np.zeros_like(doc_counts)
        rows = []
        for probe, probe_doc_count in zip(
            ranked_sets(probe_batch), probe_batch["uses"].to_pylist()
        ):
            matches = index.verify(probe, index.candidates(probe))
            matched_roots = np.unique(roots[matches]).tolist()
            rows += [(probe.node, root, 0) for root in matched_roots]
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
            if count_links and matched_roots:
                degrees[matches] += probe_doc_count
                rows.append((probe.node, probe.node, doc_counts[matches].sum()))
        yield rows
    if count_links and index is not None:
        yield list(zip(index.nodes, index.nodes, degrees))
