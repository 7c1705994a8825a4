"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., "FS-Join", 2017).

The global shingle ordering is partitioned into fragments, which splits each set into segments. The overlap of two
sets is computed per range of fragments and summed per pair. Together with the set sizes this gives the similarity, so
no task needs both sets in full. `shingle_sets` segments the sets, and `jaccard_candidates` generates candidate pairs.

Texts are split into words on ASCII spaces, with A-Z lower-cased. A text with fewer words than a shingle yields one
shingle. A null, empty or wordless text has an empty set and no links. The threshold is inclusive.
Every input row, including duplicates, produces an output row; rows with the same id but different texts are separate
documents. Documents with null ids are linked as usual, but non-null ids take precedence as the group id. Empty input
produces no rows; other columns are ignored.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starmart.functions.numbers import total
from starmart.llm.batches import sanitize_utf8, limit_arrow_batch_size
from starmart.llm.jaccard_candidates import (
    generate_representative_pairs,
    generate_remaining_pairs,
)
from starmart.llm.shingle_sets import find_common_shingles, find_candidate_sets, profile
from starmart.operators.frames import unique_column_name
from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup_join
from starmart.session import default_settings, shuffle_partitions
from starmart.sources.scratch import materialize

# Each step materializes its result, so its shuffle files can be cleaned up as soon as it finishes.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SET_KEY_COLUMNS = ["key", "size"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and partitioning settings for the join.

    `fragment_shingles` and `n_segments` do not affect the result. A fragment holds about `fragment_shingles` shingles,
    each using roughly 100 bytes of task memory; scale it with executor memory. A pair's overlap is computed over
    `n_segments` ranges of fragments.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragment_shingles: int = 3_000_000
    n_segments: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.fragment_shingles, self.n_segments) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the counts must be positive, and the threshold above 0 and at most 1"
            )


@dataclass(frozen=True)
class _Corpus:
    """The `document`, `key` and `size` of every input row, and the candidate sets for the join."""

    members: DataFrame
    sets: DataFrame
    threshold: Fraction
    n_segments: int

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their `overlap` and `union`."""

        def explode_segments(side: str) -> DataFrame:
            exploded = posexplode("segments").alias("fragment", f"{side}_segment")
            return self.sets.select(
                col("node").alias(side), col("size").alias(f"{side}_size"), exploded
            )

        # Both joins use equivalent join keys, so they share one shuffle of the segments.
        by_fragment = pairs.withColumn(
            "fragment", explode(lit(list(range(self.n_segments))))
        )
        joined = by_fragment.join(
            explode_segments("right"), ["right", "fragment"]
        ).join(explode_segments("left"), ["left", "fragment"])
        partial_overlap = F.size(array_intersect("left_segment", "right_segment"))
        overlaps = joined.groupBy("left", "right", "left_size", "right_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        union = col("left_size") - col("overlap") + col("right_size")
        links = overlaps.filter(
            col("overlap") * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return materialize(
            links.select("left", "right", "overlap", union.alias("union")), "links"
        )

    def spanning_links(self) -> DataFrame:
        """Return links that preserve the connected components, skipping only pairs a representative already connects."""
        representative_links = self.links_among(
            generate_representative_pairs(self.sets)
        )
        representatives = representative_links.groupBy(col("right").alias("node")).agg(
            F.min("left").alias("hub")
        )
        labelled_sets = (
            self.sets.drop("segments")
            .join(representatives, "node", "left")
            .withColumn("label", coalesce("hub", "node"))
        )
        remaining_links = self.links_among(
            generate_remaining_pairs(
                materialize(labelled_sets, "labelled"), self.threshold
            )
        )
        return representative_links.unionByName(remaining_links).select("left", "right")

    def first_documents(self) -> DataFrame:
        """Return the smallest document key of each non-empty set as `first`."""
        return (
            self.members.filter("size > 0")
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(F.min("document").alias("first"))
        )

    def classify(self, classes: DataFrame) -> DataFrame:
        """Look up each member's `first` document in `classes` by set key, defaulting to the member itself."""
        classified = lookup_join(
            self.members, materialize(classes, "classes"), _SET_KEY_COLUMNS
        )
        return classified.withColumn("first", coalesce("first", "document"))

    def components(self) -> DataFrame:
        """Return the members with the `first` document of their connected component."""
        node_components = connected_components(self.spanning_links())
        set_roots = self.sets.join(node_components, "node", "left").select(
            *_SET_KEY_COLUMNS, coalesce("component", "node").alias("root")
        )
        first_per_set = materialize(
            self.first_documents().join(set_roots, _SET_KEY_COLUMNS, "left"), "rooted"
        )
        matched = first_per_set.filter("root IS NOT NULL")
        unmatched = first_per_set.filter("root IS NULL")
        first_per_root = materialize(
            matched.groupBy("root").agg(F.min("first").alias("first")), "smallest"
        )
        return self.classify(
            matched.drop("first")
            .join(first_per_root, "root")
            .unionByName(unmatched)
            .drop("root")
        )


def _document_key(doc_id: str, text: str) -> Column:
    """Build the key that identifies documents and sorts them by id (nulls last), then by text hash."""
    id_column = col(doc_id)
    return struct(
        id_column.isNull().alias("unnamed"),
        id_column.alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def _select_memberships(classified: DataFrame, group_column: str) -> DataFrame:
    size = col("size").cast("long").alias("n_shingles")
    return classified.select(
        col("document.id").alias("doc_id"), size, col("first.id").alias(group_column)
    )


@contextmanager
def _prepare_corpus(
    documents: DataFrame, doc_id: str, text: str, settings: JoinSettings
) -> Iterator[_Corpus]:
    """Build the corpus in two passes without shuffling the texts. The first finds set sizes and common shingles."""
    spark = documents.sparkSession
    shingle_words = settings.shingle_words
    size_metrics = Observation()
    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    texts = documents.select(
        _document_key(doc_id, text).alias("document"), sanitize_utf8(text).alias("text")
    )
    with default_settings(spark, _SPARK_CONF), limit_arrow_batch_size(spark):
        profiled = materialize(
            profile(texts, shingle_words).observe(
                size_metrics, total("size").alias("n")
            ),
            "profile",
        )
        n_partitions = max(
            shuffle_partitions(spark),
            -(-size_metrics.get["n"] // settings.fragment_shingles),
        )
        sets = find_candidate_sets(
            texts,
            find_common_shingles(profiled),
            shingle_words,
            threshold,
            n_partitions,
            settings.n_segments,
        )
        yield _Corpus(
            profiled.drop("common"),
            materialize(sets, "sets"),
            threshold,
            settings.n_segments,
        )


def find_similar_components(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
    with _prepare_corpus(documents, doc_id, text, settings) as corpus:
        return _select_memberships(corpus.components(), "component_id")


def find_similar_pairs(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the member documents of each set.

    Pairs have `left_id`, `right_id`, `overlap` and `similarity`. Members have `doc_id`, `n_shingles` and
    `representative_id`, the smallest id with the same set. The number of pairs is quadratic in the size of a
    near-duplicate cluster; `find_similar_components` avoids that cost.
    """
    with _prepare_corpus(documents, doc_id, text, settings) as corpus:
        links = corpus.links_among(
            generate_remaining_pairs(
                corpus.sets.withColumn("label", col("node")), corpus.threshold
            )
        )
        node_documents = materialize(
            corpus.sets.select("node", *_SET_KEY_COLUMNS).join(
                corpus.first_documents(), _SET_KEY_COLUMNS
            ),
            "named",
        )
        for side in ("left", "right"):
            links = links.join(
                node_documents.select(
                    col("node").alias(side), col("first").alias(f"{side}_first")
                ),
                side,
            )
        sorted_ids = sort_array(array("left_first", "right_first"))["id"]
        similarity = (col("overlap") / col("union")).alias("similarity")
        pairs = links.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "overlap",
            similarity,
        )
        return pairs, _select_memberships(
            corpus.classify(corpus.first_documents()), "representative_id"
        )


def with_link_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other rows each row is linked to, to the members from `find_similar_pairs`.

    Groups of duplicates are counted by size and never expanded into pairs. Rows are identified by id here, so an id
    must not appear with different texts. A group with only null ids gets null and adds nothing to other counts.
    """
    key = "representative_id"
    group_sizes = materialize(
        members.filter("n_shingles > 0").groupBy(key).agg(count("*").alias("n_rows")),
        "copies",
    )
    directions = (("left_id", "right_id"), ("right_id", "left_id"))
    edges = array(
        *(struct(col(src).alias("own"), col(dst).alias(key)) for src, dst in directions)
    )
    neighbours = lookup_join(
        materialize(pairs.select(inline(edges)), "ends"), group_sizes, [key], "inner"
    )
    link_counts = (
        group_sizes.union(neighbours.select("own", "n_rows"))
        .groupBy(key)
        .agg((F.sum("n_rows") - 1).alias("n_links"))
    )
    members_with_counts = lookup_join(
        members, materialize(link_counts, "link-counts"), [key]
    )
    return members_with_counts.select(
        *members.columns, expr("if(n_shingles > 0, n_links, 0) AS n_links")
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns, deduplicated by id and text."""
    with _prepare_corpus(documents, doc_id, text, settings) as corpus:
        classified = corpus.components()
    key = unique_column_name("document", documents)
    duplicate_keys = (
        classified.filter(col("document") != col("first"))
        .select(col("document").alias(key))
        .distinct()
    )
    # Cast to the stored key's exact type so that the join reuses the deduplication shuffle.
    keyed = documents.withColumn(
        key, _document_key(doc_id, text).cast(duplicate_keys.schema[key].dataType)
    )
    return keyed.dropDuplicates([key]).join(duplicate_keys, key, "left_anti").drop(key)
