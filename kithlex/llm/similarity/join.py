"""Near-duplicate detection using the connected components of a Jaccard similarity join."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.documents import ROW_KEY
from kithlex.llm.similarity import sets, tiles
from kithlex.llm.similarity.cliques import clique_links
from kithlex.llm.similarity.components import component_labels
from kithlex.llm.similarity.threshold import Threshold
from kithlex.llm.tasks import materialize, materialize_result
from kithlex.operators.skew import HotKeys

# Target number of sets per indexed block.
BLOCK_SIZE = 256

# Groups with more rows than this are treated as hot keys and joined across several tasks.
_LARGE_GROUP = 256

_SET_COLUMNS = ("size", "shared", "n_prefix", "home_at", "district_at")


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.75,
    count_links: bool = False,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Two rows are linked if the Jaccard similarity of their sets of `width`-word shingles is at
    least `similarity`. A text with fewer words forms a single shingle. A null or blank text has
    no shingles and no links. Long texts are never truncated. Duplicate rows are linked like any
    other copies, and `component_id` is null only if every id in the group is null. Empty input
    returns no rows.

    `count_links` adds `n_links`, the number of rows linked to each row. Finding the groups takes
    roughly linear time, as does counting links among highly similar rows. A less similar row
    must be compared with its entire group.
    """
    find_groups = partial(
        _find_duplicate_groups,
        docs,
        width,
        Threshold.of(similarity),
        count_links,
        block_size,
    )
    groups, _ = materialize_result(docs.sparkSession, find_groups)
    return groups.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        *["n_links"] * count_links,
    )


def keep_one_of_each_group(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the minimum id per `near_duplicates` group.

    Rows with the same id and text are deduplicated even if they contain no words.
    """
    find_groups = partial(
        _find_duplicate_groups, docs, width, Threshold.of(similarity), False, BLOCK_SIZE
    )
    groups, _ = materialize_result(docs.sparkSession, find_groups)
    representatives = groups.where(
        "doc_id <=> first.doc_id AND key_hash = first.key_hash"
    )
    keys = representatives.selectExpr("coalesce(doc_id, 0) AS key_id", "key_hash")
    retained_docs = documents.nest_with_row_key(docs).join(keys, ROW_KEY, "semi")
    return retained_docs.dropDuplicates(ROW_KEY).select("row.*")


def _find_duplicate_groups(
    docs: DataFrame,
    width: int,
    threshold: Threshold,
    count_links: bool,
    block_size: int,
) -> DataFrame:
    """Return each row's profile, `n_links` and `first`, the key of its group's representative."""
    profiles, _ = materialize(sets.build_profiles(docs, width, threshold))
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key_hash")
    members, metrics = materialize(
        profiles.where("n_prefix IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *(F.first(name).alias(name) for name in _SET_COLUMNS),
        )
        .withColumn("node", F.xxhash64(F.monotonically_increasing_id())),
        most_copies=F.max("copies"),
    )
    find_links = _find_all_links if count_links else _find_connecting_links
    links, n_edges = find_links(members, threshold, block_size)
    summaries = _summarize_sets(
        members.select("digest", "node", "copies", "first"), links, n_edges
    )
    doc_profiles = profiles.select("doc_id", "key_hash", "digest", "size", "n_prefix")
    hot_digests = HotKeys.find(
        members, ["digest"], "copies", _LARGE_GROUP, metrics["most_copies"] or 0
    )
    singletons = doc_profiles.where("n_prefix IS NULL").withColumns(
        {"first": sort_key, "n_links": F.lit(0)}
    )
    return hot_digests.join(
        doc_profiles.where("n_prefix IS NOT NULL"), summaries, ["digest"]
    ).unionByName(singletons)


def _find_all_links(
    members: DataFrame, threshold: Threshold, block_size: int
) -> tuple[DataFrame, int]:
    """Count every link exactly once, skipping the search within each known clique (`family`)."""
    links = clique_links(members, threshold, block_size)
    if links is None:
        return _find_cross_family_links(members, None, threshold, block_size)
    initial_links, n_initial_edges = _materialize_links(links)
    families = initial_links.selectExpr("node", "root AS family")
    cross_links, n_cross_edges = _find_cross_family_links(
        members, families, threshold, block_size
    )
    return initial_links.union(cross_links), n_initial_edges + n_cross_edges


def _find_connecting_links(
    members: DataFrame, threshold: Threshold, block_size: int
) -> tuple[DataFrame, int]:
    """Find enough links to connect every group, skipping pairs in an already connected `family`."""
    sampled_links = tiles.search_large_clusters(members, threshold, block_size)
    if sampled_links is None:
        return _find_cross_family_links(members, None, threshold, block_size)
    initial_links, n_initial_edges = _materialize_links(sampled_links)
    labels = component_labels(initial_links, n_initial_edges).toDF("node", "family")
    large_families = (
        labels.groupBy("family")
        .count()
        .where(F.col("count") > tiles.small_bucket_limit(block_size))
    )
    hot_families = HotKeys.find(
        large_families, ["family"], load="count", above=_LARGE_GROUP
    )
    families = hot_families.join(labels, large_families, ["family"], "semi")
    cross_links, n_cross_edges = _find_cross_family_links(
        members, families, threshold, block_size
    )
    return initial_links.union(cross_links), n_initial_edges + n_cross_edges


def _find_cross_family_links(
    members: DataFrame,
    families: DataFrame | None,
    threshold: Threshold,
    block_size: int,
) -> tuple[DataFrame, int]:
    """Find all links except those between nodes in the same `family`."""
    if families is None:
        members = members.withColumn("family", F.lit(None).cast("long"))
    else:
        members = members.join(families, "node", "left")
    return _materialize_links(tiles.search_all(members, threshold, block_size))


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `links` and return the table and its edge count, excluding self-loops."""
    table, metrics = materialize(links, n_edges=F.expr("count_if(node != root)"))
    return table, metrics["n_edges"]


def _summarize_sets(members: DataFrame, links: DataFrame, n_edges: int) -> DataFrame:
    """Return `digest`, `first` and `n_links` for each distinct set that may have a match."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled, _ = materialize(
        members.join(component_labels(links, n_edges), "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(label, node) AS label",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    representatives = labelled.groupBy("label").agg(F.min("first").alias("first"))
    hot_labels = HotKeys.find(labelled, ["label"], above=_LARGE_GROUP)
    return hot_labels.join(labelled.drop("first"), representatives, ["label"]).drop(
        "label"
    )
