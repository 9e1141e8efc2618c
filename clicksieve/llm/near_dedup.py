"""Near-duplicate document clustering with MinHash LSH.

1. Exact duplicates collapse into one *node*, so each distinct text is compared only once.
2. Nodes are hashed into MinHash buckets. Each bucket generates a star of candidate edges, from its
   hub to every other member: ``n - 1`` edges rather than all pairs.
3. Candidates are verified on the full shingle sets, and matching nodes form connected components.
4. A star misses matches between members that are not similar to its hub. Where a bucket still spans
   several components, an exact prefix filter finds all remaining matches between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.frames import (
    content_hash,
    materialize,
    text_of,
    unique_column_name,
    with_struct_fields,
    join_lookup,
    with_row_ids,
)
from clicksieve.llm.minhash import MinHash
from clicksieve.llm.workers import text_udf
from clicksieve.operators.graph import connected_components
from clicksieve.operators.skew import lookup_join, prefilter_by_keys, tiled_join

_NODES_PER_TILE = 64


def mark_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size is a single shingle. A text without words matches nothing, not even its duplicates.
    ``kept`` is true when the row's id equals its component id, including for duplicate rows. The
    component id is null only if all ids in the component are null.
    """
    group_col = unique_column_name(docs, "group")
    texts = _cluster_texts(docs, minhash, doc_id, text)
    lookup = texts.select(
        "digest", F.struct("n_shingles", "component_id").alias(group_col)
    )
    n_shingles = F.col(f"{group_col}.n_shingles")
    component = F.when(n_shingles > 0, F.col(f"{group_col}.component_id")).otherwise(
        F.col(doc_id)
    )
    fields = F.struct(
        n_shingles.alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col(doc_id)).alias("kept"),
    )
    return with_struct_fields(
        join_lookup(docs, content_hash(text_of(text)), lookup), fields
    ).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id per cluster, plus all rows without words."""
    texts = _cluster_texts(docs, minhash, doc_id, text)
    has_duplicates = (F.col("n_shingles") > 0) & (
        F.col("is_linked") | (F.col("copies") > 1)
    )
    duplicates = materialize(texts.filter(has_duplicates))
    digest_col = unique_column_name(docs, "digest")
    canonical_id_col = unique_column_name(docs, "keeper")
    hashed = docs.withColumn(digest_col, content_hash(text_of(text)))
    candidates, unique_docs = prefilter_by_keys(
        hashed, F.col(digest_col), duplicates.select("digest")
    )
    duplicate_keys = duplicates.select(F.col("digest").alias(digest_col))
    representatives = duplicates.filter("leads").select(
        "digest", F.col("component_id").alias(canonical_id_col)
    )
    deduplicated = (
        join_lookup(candidates, F.col(digest_col), representatives)
        .filter(F.col(canonical_id_col).eqNullSafe(F.col(doc_id)))
        .drop(canonical_id_col)
        .dropDuplicates([digest_col])
    )
    false_positives = lookup_join(candidates, duplicate_keys, [digest_col], "left_anti")
    return unique_docs.union(false_positives).union(deduplicated).drop(digest_col)


def _cluster_texts(
    docs: DataFrame, minhash: MinHash, doc_id: str, text: str
) -> DataFrame:
    """Assign each distinct text a ``component_id``; ``leads`` flags the representative text."""
    texts = docs.select(F.col(doc_id).alias("first_id"), text_of(text).alias("text"))
    texts = texts.withColumn("digest", content_hash(F.col("text")))
    nodes = _build_nodes(texts, minhash)
    members = _find_shared_buckets(nodes)
    shingle_sets = _compute_shingle_sets(
        texts, nodes.join(members, "node", "left_semi"), minhash
    )
    roots = connected_components(
        materialize(_verify_edges(_build_star_edges(members), shingle_sets, minhash))
    )
    candidates = _find_cross_group_candidates(
        _find_unresolved_nodes(members, roots).join(shingle_sets, "node"), minhash
    )
    group_edges = _verify_edges(candidates, shingle_sets, minhash).select("groups.*")
    merged = connected_components(materialize(group_edges))

    group_roots = merged.select(F.col("node").alias("group"), "root")
    clustered = _with_group(nodes.drop("buckets"), roots)
    clustered = lookup_join(clustered, group_roots, ["group"], "left")
    clustered = clustered.withColumn("group", F.coalesce("root", "group"))
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    representatives = (
        clustered.groupBy("group")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("texts"))
        .filter(F.col("texts") > 1)
    )
    return lookup_join(clustered, representatives, ["group"], "left").select(
        "digest",
        "n_shingles",
        "copies",
        F.isnotnull("leader").alias("is_linked"),
        F.coalesce("leader.first_id", "first_id").alias("component_id"),
        (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
    )


def _build_nodes(texts: DataFrame, minhash: MinHash) -> DataFrame:
    signature_udf = text_udf(
        texts.sparkSession, minhash.signatures, "n_shingles long, buckets array<long>"
    )
    distinct_texts = (
        with_struct_fields(texts, signature_udf(F.col("text")))
        .groupBy("digest")
        .agg(
            F.min("first_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("buckets").alias("buckets"),
        )
    )
    return with_row_ids(distinct_texts, "node")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size`` for buckets with more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    shared_buckets = materialize(bucket_sizes.filter(F.col("size") > 1))
    candidates, _ = prefilter_by_keys(
        members, F.col("bucket"), shared_buckets.select("bucket")
    )
    return materialize(lookup_join(candidates, shared_buckets, ["bucket"]))


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute full shingle sets for ``nodes``. Rereading texts is cheaper than storing all sets."""
    row_key = F.xxhash64("digest", "first_id")
    node_keys = materialize(nodes.select("digest", "node", row_key.alias("first_copy")))
    candidates, _ = prefilter_by_keys(texts, row_key, node_keys.select("first_copy"))
    matched = lookup_join(
        candidates, node_keys, ["digest"], where=row_key == F.col("first_copy")
    )
    shingles_udf = text_udf(texts.sparkSession, minhash.shingle_sets, "array<long>")
    node_texts = matched.select("node", "text").dropDuplicates(["node"])
    return materialize(
        node_texts.select("node", shingles_udf(F.col("text")).alias("shingles"))
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build candidate edges from each bucket's hub to its other members.

    The hub is the member with the largest sum of bucket sizes. That is usually the original text
    of a duplicate cluster, so the bands pick the same hub and produce the same edges.
    """
    hub_scores = members.groupBy("node").agg(F.sum("size").alias("company"))
    hubs = (
        members.join(hub_scores, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node"))["node"].alias("hub"))
    )
    spokes = lookup_join(members, hubs, ["bucket"], where=F.col("node") != F.col("hub"))
    return spokes.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the edges whose nodes ``a`` and ``b`` meet the Jaccard similarity threshold."""
    with_a = lookup_join(edges, shingle_sets.toDF("a", "set_a"), ["a"])
    with_both = lookup_join(with_a, shingle_sets.toDF("b", "set_b"), ["b"])
    overlap = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    total_size = F.size("set_a").cast("long") + F.size("set_b")
    is_similar = (100 + minhash.percent) * overlap >= minhash.percent * total_size
    return with_both.filter(is_similar).select(*edges.columns)


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.select(*rows.columns, F.coalesce("root", "node").alias("group"))


def _spans_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("spans_groups")


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``node`` and ``group`` for buckets where the star edges may have missed a match."""
    candidates = _with_group(members.filter(F.col("size") > 2), roots)
    mixed_buckets = (
        candidates.groupBy("bucket").agg(_spans_groups()).filter("spans_groups")
    )
    return (
        lookup_join(candidates, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "group")
        .distinct()
    )


def _find_cross_group_candidates(
    shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` from different ``groups``, with no false negatives.

    The rarest shingle shared by two similar sets is in both prefixes. Each shingle's largest
    group is never self-joined, so a cluster of duplicates adds no pairs.
    """
    prefixes = _select_prefix_shingles(shingle_sets, minhash)
    shingle_stats = (
        prefixes.groupBy("shingle", "group")
        .agg(F.count("*").alias("holders"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("holders", "group"))["group"].alias("largest"),
            F.min("size").alias("least_size"),
        )
    )
    can_match = (F.col("group") != F.col("largest")) & (
        F.col("least_size") <= F.col("room")
    )
    probe_prefixes = lookup_join(
        prefixes, shingle_stats, ["shingle"], "left_semi", can_match
    )
    node_struct = F.struct("node", "group", "size", "room")
    size_filter = (F.col("a.size") <= F.col("b.room")) & (
        F.col("b.size") <= F.col("a.room")
    )
    pairs = tiled_join(
        probe_prefixes.select("shingle", node_struct.alias("a")),
        prefixes.select("shingle", node_struct.alias("b")),
        "shingle",
        size_filter & (F.col("a.group") != F.col("b.group")),
        _NODES_PER_TILE,
    )
    a, b = F.least("a", "b"), F.greatest("a", "b")
    groups = F.struct(a["group"].alias("a"), b["group"].alias("b")).alias("groups")
    return pairs.select(a["node"].alias("a"), b["node"].alias("b"), groups).distinct()


def _select_prefix_shingles(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Select shingles that could be the rarest one shared with a similar node in another group.

    The overlap is then at most the number of shingles from that one onward, which gives an upper
    bound, ``room``, on the other set's size (Xiao et al., "Efficient similarity joins for near
    duplicate detection", 2008).
    """
    exploded = materialize(shingle_sets).select(
        "node",
        "group",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), _spans_groups()
    )
    shared_shingles = lookup_join(
        exploded, shingle_counts.filter("spans_groups"), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    overlap = F.col("overlap")
    size = F.col("size")
    percent = minhash.percent
    max_match_size = F.floor((100 + percent) * overlap / percent) - size
    return materialize(
        shared_shingles.withColumn(
            "overlap", F.row_number().over(frequency_window).cast("long")
        )
        .filter(100 * overlap >= percent * size)
        .select("shingle", "node", "group", "size", max_match_size.alias("room"))
    )
