"""Near-duplicate clustering using an exact Jaccard self-join with grouped prefix filtering.

Shingles are sorted by ascending document frequency. Two similar sets must share a shingle in their
prefixes. Sets with the same size and prefix pass the same filters, so they are processed as one
group (Bouros, Ge and Mamoulis, 2012). Groups are joined on prefix shingles and pruned by length and
positional filters before being expanded into candidate document pairs for verification.

A cluster of a million near-duplicates has half a trillion edges, but a million suffice to connect
it. Groups are therefore first compared only with a pivot from their posting lists. The exhaustive
join runs last and only across components, since edges within a component are redundant.

Joins on shingles, groups and pivots use materialized tables so that adaptive query execution (AQE)
can split skewed partitions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from storylake.llm.documents import select_texts_with_unique_ids
from storylake.llm.runtime import working_tables
from storylake.llm.shingles import find_shared_shingles, count_shingles
from storylake.operators.components import connected_components
from storylake.sources.scratch import Materializer, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Up to this many candidate pairs per posting, the exhaustive join costs no more than a pivot round.
PAIRS_PER_POSTING = 8
# Also stop iterating when a round resolves less than this fraction of the remaining pairs.
MIN_PROGRESS = 0.1
SHINGLES_PER_FILE = 2**19


class SimilarPairs(NamedTuple):
    """Edges between distinct sets (``links``) and the documents with each set (``members``)."""

    links: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each document becomes a set
    of ``width``-word shingles, hashed to 64 bits; a shorter text is a single shingle. Documents
    match if their Jaccard similarity is at least ``threshold_percent``. Null and blank texts have
    an empty set and never match. Texts are not truncated, and ids are deduplicated with
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns no rows.
    """
    with working_tables(documents.sparkSession) as store:
        prefix_join, sizes, sets, representatives = _prepare_prefix_join(
            documents, width, threshold_percent, store
        )
        edges = prefix_join.deciding_links(sets, representatives).union(
            _assign_representatives(sets, representatives)
        )
        components = connected_components(
            edges.toDF("src", "dst"), prefix_join.store
        ).toDF("doc_id", "root")
        component_ids = prefix_join.store(
            components.groupBy("root").agg(F.min("doc_id").alias("name"))
        )
        result = sizes.join(
            components.join(component_ids, "root"), "doc_id", "left"
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("name", "doc_id").alias("component_id"),
        )
        return materialize(result)


def find_similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold_percent: int = SIMILARITY_PERCENT,
) -> SimilarPairs:
    """Find all matching pairs, as in ``cluster_near_duplicates``, with exact duplicates collapsed.

    Documents with identical sets use their smallest id as the ``representative``. ``members`` gives
    it for each ``doc_id`` with enough shared shingles to possibly match. ``links`` holds pairs of
    representatives (``doc_id`` < ``other``) and their ``similarity``, and can grow quadratically.
    """
    with working_tables(documents.sparkSession) as store:
        prefix_join, _, sets, representatives = _prepare_prefix_join(
            documents, width, threshold_percent, store
        )
        edges = prefix_join.all_links(sets, representatives)
        members = _assign_representatives(sets, representatives)
        return SimilarPairs(materialize(edges), materialize(members))


def _prepare_prefix_join(
    documents: DataFrame, width: int, threshold_percent: int, store: Materializer
) -> tuple["_GroupedPrefixJoin", DataFrame, DataFrame, DataFrame]:
    """Return the join, all set sizes, the candidate sets and a representative per distinct set."""
    if not 0 < threshold_percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    texts = select_texts_with_unique_ids(documents)
    sizes = store(count_shingles(texts, width))
    shared_shingles = store(
        find_shared_shingles(texts, width, sizes.agg(F.sum("size")).first()[0] or 0)
    )
    # Downstream tables are much smaller; the session's partition count would write many tiny files.
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_files = max(parallelism, shared_shingles.count() // SHINGLES_PER_FILE)
    prefix_join = _GroupedPrefixJoin(
        threshold_percent, lambda df: store(df.coalesce(num_files))
    )
    sets = prefix_join.ordered_sets(shared_shingles, sizes)
    representatives = sets.groupBy("identity", "group").agg(
        F.min("doc_id").alias("doc_id")
    )
    return prefix_join, sizes, sets, prefix_join.store(representatives)


def _assign_representatives(sets: DataFrame, representatives: DataFrame) -> DataFrame:
    lookup = representatives.select("identity", col("doc_id").alias("representative"))
    return sets.join(lookup, "identity").select("doc_id", "representative")


def _select_pivot(turn: int) -> Column:
    """Build an aggregate that picks the ``early`` posting to compare the rest of its list with.

    Round 0 picks the set with the lowest fraction of unique shingles, as it is closest to the
    cluster's original document. Later rounds pick pseudo-randomly by hash.
    """
    score = col("group.shared") / col("size") if turn == 0 else lit(0.0)
    tiebreaker = xxhash64("head", lit(turn))
    candidate = struct(
        score.alias("merit"), tiebreaker.alias("lot"), "head", "size", "rest"
    )
    return F.max(when(col("early"), candidate)).alias("leader")


@dataclass(frozen=True)
class _GroupedPrefixJoin:
    percent: int
    store: Materializer

    def ordered_sets(self, shared_shingles: DataFrame, sizes: DataFrame) -> DataFrame:
        """Return documents that could match, with their shared ``shingles`` sorted rarest first.

        Shingles unique to a document would sort first, so they are only counted in ``size``.
        Documents with identical sets have the same ``identity``.
        """
        frequencies = self.store(
            shared_shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
        )
        sorted_shingles = sort_array(collect_list(struct("uses", "shingle")))["shingle"]
        num_shared = F.size("shingles")
        size = col("size")
        min_overlap = floor((size * self.percent + 99) / 100)
        identity_cols = "shingles", when(num_shared < size, col("doc_id"))
        return self.store(
            shared_shingles.join(frequencies, "shingle")
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(sorted_shingles.alias("shingles"))
            .join(sizes, "doc_id")
            .filter(num_shared >= min_overlap)
            .withColumn(
                "prefix",
                F.slice("shingles", 1, (num_shared - min_overlap + 1).cast("int")),
            )
            .withColumn("shared", num_shared)
            .withColumn(
                "group", struct(xxhash64("prefix").alias("hash"), "size", "shared")
            )
            .withColumn(
                "identity",
                struct(*(xxhash64(lit(seed), *identity_cols) for seed in (1, 2))),
            )
        )

    def all_links(self, sets: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return all verified pairs of ``representatives``, both within and across groups."""
        members = representatives.select(
            "doc_id", "group", col("group").alias("component")
        )
        component_cols = {"component": col("group"), "outsider": lit(True)}
        entries = self._postings(sets, members).withColumns(component_cols)
        same_group = members.join(
            representatives.select("group", col("doc_id").alias("other")), "group"
        )
        intra_group_pairs = same_group.filter(col("doc_id") < col("other")).drop(
            "group"
        )
        pairs = self._remaining_pairs(entries, members).unionByName(intra_group_pairs)
        return self._verified(pairs, sets).select(
            least("doc_id", "other").alias("doc_id"),
            greatest("doc_id", "other").alias("other"),
            "similarity",
        )

    def deciding_links(self, sets: DataFrame, representatives: DataFrame) -> DataFrame:
        """Return a subset of edges (``doc_id``, ``other``) that preserves the connected components.

        Members with the same ``component`` are known to be connected; others may be connected too.
        """
        members = representatives.select(
            "doc_id", "group", col("doc_id").alias("component")
        )
        postings = self._postings(sets, members)
        pair_budget = PAIRS_PER_POSTING * postings.count()
        prev_num_pairs = inf
        edge_dfs = []
        for turn in count(1):
            edge_dfs.append(
                self.store(self._verified(self._leader_pairs(postings, members), sets))
            )
            members = self._followed(members, edge_dfs[-1])
            entries = self._undecided(postings, members, turn)
            num_pairs = entries.filter("outsider").agg(F.sum("listed")).first()[0] or 0
            if (
                num_pairs <= pair_budget
                or num_pairs > (1 - MIN_PROGRESS) * prev_num_pairs
            ):
                break
            postings = entries.select(postings.columns).distinct()
            prev_num_pairs = num_pairs
        edge_dfs.append(self._verified(self._remaining_pairs(entries, members), sets))
        return reduce(
            DataFrame.union, (edges.select("doc_id", "other") for edges in edge_dfs)
        )

    def _postings(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Build the inverted index, with one posting per group and prefix shingle.

        ``rest`` counts the shingles from this position onward. The smaller set of a pair must match
        within an even shorter prefix, flagged by ``early``. Postings that fail the positional
        filter even against the smallest ``early`` set in their list are dropped.
        """
        heads = (
            members.groupBy("group")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id")
        )
        position, size = col("pos"), col("size")
        remaining = col("shared") - position
        exploded = sets.join(heads, "doc_id").select("*", posexplode("prefix"))
        postings = exploded.select(
            col("col").alias("shingle"),
            "group",
            col("doc_id").alias("head"),
            "size",
            remaining.alias("rest"),
            get("prefix", position - 1).alias("previous"),
            self._enough(remaining, size, size).alias("early"),
        )
        by_shingle = postings.filter("early").groupBy("shingle")
        list_stats = by_shingle.agg(
            F.min("size").alias("smallest"), _select_pivot(turn=0)
        )
        can_match = self._enough(col("rest"), size, least(size, "smallest"))
        return self.store(
            postings.join(self.store(list_stats), "shingle").filter(can_match)
        )

    def _leader_pairs(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Pair each member with its best pivot's ``head``, then with its own group's ``head``."""
        max_overlap = least("rest", "leader.rest")
        eligible_pivot = when(
            self._enough(max_overlap, col("size"), col("leader.size")), col("leader")
        )
        heads = array_distinct(
            array_compact(array(F.max(eligible_pivot)["head"], "head"))
        )
        group_pivots = self.store(
            postings.groupBy("group", "head").agg(heads.alias("heads"))
        )
        ranked_pivots = posexplode("heads").alias("choice", "other")
        return members.join(group_pivots, "group").select(
            "doc_id", "component", ranked_pivots
        )

    def _followed(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Propagate labels one step: each component with an edge takes its best target's label."""
        targets = members.select(
            col("doc_id").alias("other"), col("component").alias("name")
        )
        best_label = F.min(struct("choice", "name"))["name"].alias("name")
        new_labels = self.store(
            edges.join(targets, "other").groupBy("component").agg(best_label)
        )
        return self.store(
            members.join(new_labels, "component", "left").select(
                "doc_id", "group", coalesce("name", "component").alias("component")
            )
        )

    def _undecided(
        self, postings: DataFrame, members: DataFrame, turn: int
    ) -> DataFrame:
        """Return postings whose list spans multiple components, once per component in their group.

        ``listed`` is the list's length; ``outsider`` flags rows outside its largest component.
        """
        group_components = members.select("group", "component").distinct()
        entries = postings.drop("leader").join(group_components, "group")
        multi_component_lists = (
            entries.groupBy("shingle", "component")
            .agg(F.count("*").alias("count"), _select_pivot(turn))
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("listed"),
                max_by("component", "count").alias("largest"),
                F.count("*").alias("classes"),
                F.max("leader").alias("leader"),
            )
            .filter(col("classes") > 1)
        )
        unresolved = entries.join(self.store(multi_component_lists), "shingle")
        return self.store(
            unresolved.withColumn("outsider", col("component") != col("largest"))
        )

    def _remaining_pairs(self, entries: DataFrame, members: DataFrame) -> DataFrame:
        """Expand cross-component group pairs that pass the filters into document pairs."""
        left = entries.filter("outsider").alias("a")
        right = entries.alias("b")
        is_canonical_order = ~col("b.outsider") | (
            col("a.component") < col("b.component")
        )
        # Groups sharing the previous shingle were already paired on it with a higher overlap bound.
        already_paired = coalesce(col("a.previous") == col("b.previous"), lit(False))
        can_match = self._enough(
            least("a.rest", "b.rest"), col("a.size"), col("b.size")
        )
        group_pairs = self.store(
            left.join(right, "shingle")
            .filter(is_canonical_order & ~already_paired & can_match)
            .select(
                "a.group",
                "a.component",
                struct("b.group", "b.component").alias("partner"),
            )
            .distinct()
        )
        right_members = members.select(
            col("doc_id").alias("other"), struct("group", "component").alias("partner")
        )
        expanded = group_pairs.join(members, ["group", "component"]).join(
            right_members, "partner"
        )
        return expanded.select("doc_id", "component", "other")

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Keep the pairs (``doc_id``, ``other``) that meet the threshold and add ``similarity``."""
        shingle_set = struct("size", "shingles")
        overlap = F.size(array_intersect("own.shingles", "its.shingles"))
        sizes = col("own.size"), col("its.size")
        return (
            pairs.filter(col("doc_id") != col("other"))
            .join(sets.select("doc_id", shingle_set.alias("own")), "doc_id")
            .join(
                sets.select(col("doc_id").alias("other"), shingle_set.alias("its")),
                "other",
            )
            .filter(self._enough(overlap, *sizes))
            .select(
                *pairs.columns, (overlap / (sum(sizes) - overlap)).alias("similarity")
            )
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for sets of the given sizes."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size + other_size
        )
