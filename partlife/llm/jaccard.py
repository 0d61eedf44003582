"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

Texts with the same set size and prefix form one group (Bouros, Ge and Mamoulis, 2012). Group pairs
are pruned by prefix, size and position filters before being expanded into member pairs, which are
verified against their full shingle sets.

A cluster of a million near duplicates has half a trillion matching pairs, but only a million edges
are needed to connect it, so the join runs in two passes. The first compares each group with one hub
per prefix shingle, which takes linear work and connects most of a cluster. The second checks all
pairs that pass the filters and are not yet connected. An edge is therefore skipped only if it
cannot change the connected components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.llm.shingles import build_ordered_shingle_sets
from partlife.operators.graph.groups import find_connected_components
from partlife.operators.keyed import lookup
from partlife.session import get_shuffle_partitions
from partlife.storage.scratch import discard, materialize, materialize_with_metric

_TILE_SIDE = 256


def similarity_classes(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its cluster's minimum id).

    A document's shingle set holds the distinct `width`-word n-grams of its full `text`, with A-Z
    lowercased and words split on ASCII whitespace. Shorter texts produce a single shingle. Two
    documents are connected if the Jaccard similarity of their sets is at least `threshold`.
    Shingles are compared by 64-bit hashes.

    A text that is null or has no words has an empty set and matches nothing. Every input row
    produces an output row, including duplicates. A null id is never chosen as a cluster's
    representative. Other columns are ignored.
    """
    doc_digests, clusters = _cluster_documents(documents, _as_ratio(threshold), width)
    component_ids = clusters.groupBy("label").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup(
        doc_digests, lookup(clusters, component_ids, ["label"]), ["digest"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, component_id) AS component_id",
    )


def similar_pairs(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and each document's exact-duplicate membership.

    Pairs are (`doc_id`, `other_id`, `similarity`), using the minimum document id of each text.
    Membership is (`doc_id`, `representative_id`). Shingling, matching and edge cases follow
    `similarity_classes`, which is much cheaper when only the clusters are needed.
    """
    ratio = _as_ratio(threshold)
    doc_digests, texts = _deduplicate_texts(documents, ratio, width)
    sets = texts.filter("group IS NOT NULL")
    representatives = _with_min_doc_id(texts, doc_digests)
    pairs = _cross_component_pairs(sets.withColumn("label", F.col("text_id")), ratio)
    edges = _verified(pairs, sets, ratio)
    for side in ("one", "other"):
        ids = representatives.select("text_id", "least_id").toDF(side, f"{side}_id")
        edges = lookup(edges, ids, [side], "inner")
    edges = edges.selectExpr(
        "least(one_id, other_id) AS doc_id",
        "greatest(one_id, other_id) AS other_id",
        "similarity",
    )
    members = lookup(doc_digests, representatives, ["digest"])
    return edges, members.selectExpr("doc_id", "least_id AS representative_id")


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    Exactly one row is kept per cluster. Null ids sort last, duplicate rows are kept once, and
    different texts sharing an id are treated separately. Each document with no words forms its own
    cluster.
    """
    doc_digests, clusters = _cluster_documents(documents, _as_ratio(threshold), width)
    min_key_expr = (
        "min((least_id IS NULL, (least_id AS doc_id, digest) AS name)).name AS name"
    )
    min_keys = (
        clusters.filter("size > 0")
        .groupBy("label")
        .agg(F.expr(min_key_expr))
        .select("name")
    )
    empty_docs = lookup(
        doc_digests, clusters.filter("size = 0").select("digest"), ["digest"], "semi"
    )
    keys_to_keep = materialize(
        min_keys.union(empty_docs.distinct().selectExpr("(doc_id, digest)"))
    )
    discard(clusters)
    row_key = F.struct("doc_id", _digest(F.col("text")))
    keyed_rows = documents.select(row_key.alias("name"), F.struct("*").alias("row"))
    return (
        keyed_rows.dropDuplicates(["name"])
        .join(keys_to_keep, "name", "semi")
        .select("row.*")
    )


def _cluster_documents(
    documents: DataFrame, ratio: Fraction, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `digest`, and each digest's `size`, `least_id` and cluster `label`."""
    doc_digests, texts = _deduplicate_texts(documents, ratio, width)
    sets = texts.filter("group IS NOT NULL")

    labelled = _label_components(
        sets, _verified(_seed_candidate_pairs(sets, ratio), sets, ratio)
    )
    labelled = materialize(labelled.drop("digest", "shared"))
    seed_labels = labelled.select("text_id", "label")
    edges = _verified(_cross_component_pairs(labelled, ratio), sets, ratio)
    for side in ("one", "other"):
        edges = lookup(edges, seed_labels.toDF(side, f"{side}_label"), [side], "inner")
    merged = find_connected_components(
        edges.selectExpr("one_label AS node", "other_label AS parent")
    )
    final_labels = lookup(
        seed_labels, merged.toDF("label", "merged"), ["label"]
    ).selectExpr("text_id", "coalesce(merged, label) AS label")

    clusters = materialize(
        _with_min_doc_id(texts, doc_digests)
        .join(final_labels, "text_id", "left")
        .select(
            "digest", "size", "least_id", F.coalesce("label", "text_id").alias("label")
        )
    )
    discard(texts, labelled)
    return doc_digests, clusters


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16).alias(
        "digest"
    )


def _as_ratio(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_texts(
    documents: DataFrame, ratio: Fraction, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's text `digest`, and the ordered shingle set of each distinct text."""
    text = F.coalesce("text", F.lit(""))
    documents = documents.select("doc_id", text.alias("text"), _digest(F.col("text")))
    doc_digests, total_bytes = materialize_with_metric(
        documents.selectExpr("doc_id", "digest", "octet_length(text) AS bytes"),
        F.sum("bytes"),
    )
    texts = materialize(
        build_ordered_shingle_sets(documents, total_bytes or 0, width, ratio)
    )
    return doc_digests.drop("bytes"), texts.withColumn("shared_size", F.size("shared"))


def _with_min_doc_id(texts: DataFrame, doc_digests: DataFrame) -> DataFrame:
    min_ids = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("least_id"))
    return texts.select("digest", "text_id", "size").join(min_ids, "digest")


def _label_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `label`, the id of a representative text in the same connected component of `edges`."""
    labels = find_connected_components(
        edges.selectExpr("one AS node", "other AS parent")
    )
    return sets.join(labels.toDF("text_id", "label"), "text_id", "left").withColumn(
        "label", F.coalesce("label", "text_id")
    )


def _build_group_postings(sets: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Return each text's group `leader`, and one posting per group and prefix `shingle`.

    A posting's `entry` holds the leader, the set size and `rest`, the number of shingles from this
    position onward. `rest` is an upper bound on any overlap that starts at this shingle.
    """
    group_aggs = [
        F.first(name).alias(name) for name in ("size", "shared_size", "prefix")
    ]
    groups = sets.groupBy(*keys).agg(F.min("text_id").alias("leader"), *group_aggs)
    members = lookup(
        sets.select("text_id", *keys), groups.select("leader", *keys), keys, "inner"
    )
    postings = groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("entry", F.expr("struct(leader, size, shared_size - place AS rest)"))
    return members.select("text_id", "leader"), postings


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, ratio: Fraction
) -> Column:
    union_size = size + other_size - overlap
    return overlap.cast("long") * ratio.denominator >= union_size * ratio.numerator


def _passes_position_filter(left_col: str, right_col: str, ratio: Fraction) -> Column:
    """Check the position filter, which implies the size filter.

    Matching pairs always pass at their first common shingle.
    """
    left, right = F.col(left_col), F.col(right_col)
    return _meets_threshold(
        F.least(left["rest"], right["rest"]), left["size"], right["size"], ratio
    )


def _seed_candidate_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair members with their group leader, and leaders with the hub of each prefix shingle.

    A shingle's hub is the group containing it with the smallest fraction of unique content, which
    makes it the most likely source of the others.
    """
    members, postings = _build_group_postings(sets, "group")
    hub = F.expr(
        "max_by(entry, (shared_size / size, entry.rest / size, leader)) AS hub"
    )
    hubs = (
        postings.groupBy("shingle")
        .agg(hub, F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    hub_pairs = (
        lookup(postings.select("shingle", "entry"), hubs, ["shingle"], "inner")
        .filter(_passes_position_filter("entry", "hub", ratio))
        .selectExpr("entry.leader AS one", "hub.leader AS other")
    )
    return hub_pairs.union(members).filter("one != other").distinct()


def _cross_component_pairs(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return all pairs of texts with different labels whose groups pass the filters.

    In a matching pair, the first common shingle occurs early enough in the smaller set to pass the
    position filter against a set of equal size, so only these early postings go on the probe side.
    Postings with a shingle's most frequent label are separated and never joined to each other.
    To handle skew from frequent shingles, both sides are salted into slices, and each tile (a pair
    of slices) gets its own join key.
    """
    members, postings = _build_group_postings(sets, "group", "label")
    is_early = _passes_position_filter("entry", "entry", ratio).alias("is_early")
    postings = postings.select("shingle", "label", "entry", is_early)
    multi_label_shingles = (
        postings.groupBy("shingle", "label")
        .agg(F.count("*").alias("holders"), F.count_if("is_early").alias("early"))
        .groupBy("shingle")
        .agg(
            F.expr("max_by(label, (holders, label)) AS major_label"),
            F.expr("max(holders) AS major"),
            F.expr("sum(holders) - max(holders) AS minor"),
            F.expr("sum(early) AS early"),
        )
        .filter("minor > 0 AND early > 0")
    )
    postings = materialize(lookup(postings, multi_label_shingles, ["shingle"], "inner"))

    def num_slices(count_expr: str) -> str:
        return f"ceil({count_expr} / {_TILE_SIDE})"

    partner_count = "IF(among_major, major, minor)"
    probe_targets = F.expr("IF(label = major_label, array(false), array(false, true))")
    probe_side = (
        postings.filter("is_early")
        .withColumn("among_major", F.explode(probe_targets))
        .selectExpr(
            "shingle",
            "among_major",
            f"pmod(xxhash64(entry.leader), {num_slices('early')}) AS seeker_slice",
            f"explode(sequence(0, {num_slices(partner_count)} - 1)) AS partner_slice",
            "label",
            "entry",
        )
    )
    index_side = postings.withColumn(
        "among_major", F.expr("label = major_label")
    ).selectExpr(
        "shingle",
        "among_major",
        f"explode(sequence(0, {num_slices('early')} - 1)) AS seeker_slice",
        f"pmod(xxhash64(entry.leader), {num_slices(partner_count)}) AS partner_slice",
        "label AS partner_label",
        "entry AS partner",
    )
    join_keys = ["shingle", "among_major", "seeker_slice", "partner_slice"]
    # Tiles are small but can be compute-heavy, so fix the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    pairs = (
        probe_side.repartition(num_partitions, *join_keys)
        .join(index_side.repartition(num_partitions, *join_keys), join_keys)
        .filter("label != partner_label")
        .filter("(entry.size, entry.leader) < (partner.size, partner.leader)")
        .filter(_passes_position_filter("entry", "partner", ratio))
        .selectExpr("entry.leader AS one_leader", "partner.leader AS other_leader")
        .distinct()
    )
    for side in ("one", "other"):
        pairs = lookup(
            pairs, members.toDF(side, f"{side}_leader"), [f"{side}_leader"], "inner"
        )
    return pairs.select("one", "other")


def _verified(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the pairs (`one`, `other`) that meet the threshold, with their `similarity`."""
    pairs = materialize(pairs)
    for side in ("one", "other"):
        full_sets = sets.select("text_id", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = lookup(pairs, full_sets, [side], "inner")
    overlap = F.size(F.array_intersect("one_shared", "other_shared"))
    sizes = F.col("one_size"), F.col("other_size")
    similarity = (overlap / (sum(sizes) - overlap)).alias("similarity")
    return pairs.filter(_meets_threshold(overlap, *sizes, ratio)).select(
        "one", "other", similarity
    )
