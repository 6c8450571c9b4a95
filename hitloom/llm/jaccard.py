"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Shingles are globally ordered by ascending frequency. If two sets must share ``overlap`` shingles, they share at least
``matches`` among the first ``size - overlap + matches`` of each. ``matches`` is chosen per document: the prefix is
extended while that costs less than the verifications it saves. Candidate pairs are generated from the shortest
prefixes, filtered by their match count in the extended prefixes, and only then verified against the full sets.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from hitloom.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
    to_lists,
    to_structs,
)
from hitloom.llm.components import (
    find_component_roots,
    with_components,
    with_canonical_row,
)
from hitloom.llm.frames import stored, with_row_key
from hitloom.llm.shingles import summarize_shingle_sets, find_shared_tokens
from hitloom.operators.reshape import union_by_name

MAX_REQUIRED_MATCHES = 16
# Approximate cost of verifying one pair, measured in posting list entries scanned.
VERIFICATION_COST = 64
# Each posting list is self-joined in tiles of about this many documents per side.
TILE_DOCUMENTS = 64
# Leader clustering is repeated while the join would exceed this many comparisons per posting list entry.
COMPARISON_BUDGET = 16

_PROGRESS_RATIO = 0.8
_RECORD_SCHEMA = (
    "node long, size long, centrality double, matches long, tokens array<long>, weights array<long>,"
    " prefix array<struct<token: long, position: long, weight: long>>"
)


def choose_required_matches(
    slack: np.ndarray,
    max_matches: np.ndarray,
    offsets: np.ndarray,
    position: np.ndarray,
    frequency: np.ndarray,
) -> np.ndarray:
    """Choose each document's required match count, from 1 to ``max_matches``, to minimize the estimated cost.

    The prefix is the first ``slack + matches`` shingles, and its scan cost is the total length of its posting lists.
    Every candidate appears in a posting list of the shortest prefix and accounts for ``matches`` scanned entries.
    """
    relative_pos = position - slack[offsets_to_segment_ids(offsets)]
    choices = np.arange(1, MAX_REQUIRED_MATCHES + 1)
    scan_cost = np.stack(
        [sum_segments((frequency - 1) * (relative_pos < k), offsets) for k in choices],
        axis=1,
    )
    total_cost = scan_cost + VERIFICATION_COST * np.minimum(
        scan_cost[:, :1], scan_cost / choices
    )
    return choices[
        np.where(choices <= max_matches[:, None], total_cost, np.inf).argmin(axis=1)
    ]


def _compute_centrality(
    size: np.ndarray,
    offsets: np.ndarray,
    position: np.ndarray,
    frequency: np.ndarray,
    weight: np.ndarray,
) -> np.ndarray:
    """Score how representative each document is of its near-duplicate cluster.

    The cluster size is estimated from the frequency of the document's median shingle. Much rarer shingles are
    treated as edits, and much more frequent ones as boilerplate.
    """
    doc_idx = offsets_to_segment_ids(offsets)
    cluster_size = frequency[
        offsets[:-1]
        + np.maximum(sum_segments(2 * position <= size[doc_idx], offsets) - 1, 0)
    ]
    frequency_ratio = np.minimum(frequency, cluster_size[doc_idx]) / np.maximum(
        frequency, cluster_size[doc_idx]
    )
    return (
        cluster_size
        * sum_segments(weight * frequency_ratio, offsets, np.float64)
        / np.sqrt(size)
    )


def _choose_prefixes(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries, offsets = from_lists(batch["entries"])
        frequency, token, weight = (field.to_numpy() for field in entries.flatten())
        size = batch["size"].to_numpy()
        doc_idx = offsets_to_segment_ids(offsets)
        cum_weight = sizes_to_offsets(weight)
        # Shingles unique to a document are its rarest, so they take the first positions.
        n_unique = size - np.diff(cum_weight[offsets])
        position = (n_unique - cum_weight[offsets[:-1]])[doc_idx] + cum_weight[:-1]
        min_overlap = -(-percent * size // 100)
        matches = choose_required_matches(
            size - min_overlap, min_overlap, offsets, position, frequency
        )
        in_prefix = position < (size - min_overlap + matches)[doc_idx]
        prefix = to_structs(token=token, position=position, weight=weight).filter(
            in_prefix
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": size,
                "centrality": _compute_centrality(
                    size, offsets, position, frequency, weight
                ),
                "matches": matches,
                "tokens": to_lists(token, offsets),
                "weights": to_lists(weight, offsets),
                "prefix": to_lists(
                    prefix, sizes_to_offsets(sum_segments(in_prefix, offsets))
                ),
            }
        )


def _sum_intersection_weights(
    tokens: pa.Array, weights: pa.Array, other_tokens: pa.Array
) -> pa.Array:
    (left, offsets), (right, other_offsets) = from_lists(tokens), from_lists(
        other_tokens
    )
    left, right = (
        values.to_numpy() ^ mix64(offsets_to_segment_ids(list_offsets)).view(np.int64)
        for values, list_offsets in ((left, offsets), (right, other_offsets))
    )
    return pa.array(
        sum_segments(
            weights.flatten().to_numpy() * np.isin(left, right, assume_unique=True),
            offsets,
        )
    )


def _intersection_weight(
    tokens: Column | str, weights: Column | str, other_tokens: Column | str
) -> Column:
    """Sum the weights of the ``tokens`` that also appear in ``other_tokens``."""
    return arrow_udf(_sum_intersection_weights, "long").asNondeterministic()(
        tokens, weights, other_tokens
    )


def _tile_id(node_column: str, count_column: str) -> Column:
    return pmod(xxhash64(node_column), ceil(col(count_column) / TILE_DOCUMENTS))


def _explode_tile_ids(count_column: str) -> Column:
    return explode(
        sequence(lit(0).cast("long"), ceil(col(count_column) / TILE_DOCUMENTS) - 1)
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with the ``label`` of its connected component."""
    return (
        find_component_roots(edges)
        .selectExpr("explode(array(node, root)) AS node", "root AS label")
        .distinct()
    )


class ShingleJoin:
    """Self-join that matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct n-grams of
    ``shingle_words`` words, or the whole word sequence if that is shorter. Shingles are compared by 64-bit hash.

    Null and blank texts have an empty set and match nothing. Rows with duplicate ids are separate documents, and
    null ids sort last. The threshold is inclusive. Long texts are not truncated, other columns are ignored, and
    empty input produces empty results. The constructor eagerly runs the passes over the corpus.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 75,
        shingle_words: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words positive"
            )
        self._percent = percent
        self._id_column = id_column
        self._docs, self._key = with_row_key(docs, id_column, text_column)
        texts = self._docs.select(self._key, id_column, text_column).toDF(
            "row", "id", "text"
        )
        sets = stored(summarize_shingle_sets(texts, shingle_words), "shingle-sets")
        self._members = stored(
            with_canonical_row(sets.drop("common")).drop("digest"), "shingle-members"
        )
        self._records = stored(
            self._with_prefixes(find_shared_tokens(texts, sets, shingle_words)),
            "shingle-prefixes",
        )

    def _with_prefixes(self, tokens: DataFrame) -> DataFrame:
        """Build one prefix record for each distinct set with enough shared shingles to reach the threshold."""
        entries = tokens.groupBy("node").agg(
            sort_array(collect_list(struct("frequency", "token", "weight"))).alias(
                "entries"
            ),
            F.sum("weight").alias("shared"),
        )
        sizes = self._members.filter("row = node").selectExpr(
            "node", "n_shingles AS size"
        )
        eligible = entries.join(sizes.hint("shuffle_hash"), "node").filter(
            f"100 * shared >= {self._percent} * size"
        )
        return eligible.mapInArrow(
            partial(_choose_prefixes, self._percent), _RECORD_SCHEMA
        )

    def _overlap(self, size: str, other_size: str) -> str:
        """Return a SQL expression for the minimum overlap required between two sets of the given sizes."""
        return f"(({self._percent} * ({size} + {other_size}) + {99 + self._percent}) DIV {100 + self._percent})"

    def _postings(self, labels: DataFrame | None = None) -> DataFrame:
        """Return the postings of the shortest prefixes, where ``left`` counts the shingles from that position onward.

        Documents with the same ``label`` are known to be connected. Unlabelled documents are flagged ``alone``.
        """
        unlabelled = self._records.withColumn("label", lit(None).cast("long"))
        records = (
            unlabelled if labels is None else self._records.join(labels, "node", "left")
        )
        entries = records.selectExpr(
            "node",
            "size",
            "centrality",
            "label IS NULL AS alone",
            "nvl(label, node) AS label",
            "inline(prefix)",
        )
        return entries.withColumn("left", expr("size - position")).filter(
            f"100 * left >= {self._percent} * size"
        )

    def _open_lists(self, postings: DataFrame) -> DataFrame:
        """Compute statistics for each token whose posting list spans more than one label.

        ``members`` counts the documents in the list, and ``outsiders`` those without its most common label, ``main``.
        ``prospects`` counts the outsiders that pass the positional filter against a set of their own size.
        ``leader`` is the unlabelled member with the highest centrality.
        """
        by_label = postings.groupBy("token", "label").agg(
            count("*").alias("count"),
            expr(f"count_if(left >= {self._overlap('size', 'size')}) AS prospects"),
            F.min("size").alias("smallest"),
            expr("max(if(alone, centrality, NULL)) AS centrality"),
        )
        largest_group = "max(struct(count, label, prospects))"
        token_stats = by_label.groupBy("token").agg(
            expr(f"{largest_group}.label AS main"),
            expr("sum(count) AS members"),
            expr("sum(count) - max(count) AS outsiders"),
            expr(f"sum(prospects) - {largest_group}.prospects AS prospects"),
            expr("min(smallest) AS smallest"),
            expr("max(struct(centrality, label AS node)) AS leader"),
        )
        return stored(token_stats.filter("outsiders > 0"), "open-lists")

    def _meetings(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Find pairs with different labels that share a prefix token and pass the positional filter."""
        eligible = postings.join(token_stats, "token").filter(
            f"left >= {self._overlap('size', 'smallest')}"
        )
        entry = expr("struct(node, label, size, left, label != main AS outside)")
        probes = eligible.filter("label != main").select(
            "token",
            _tile_id("node", "outsiders").alias("down"),
            _explode_tile_ids("members").alias("across"),
            entry.alias("a"),
        )
        index = eligible.select(
            "token",
            _explode_tile_ids("outsiders").alias("down"),
            _tile_id("node", "members").alias("across"),
            entry.alias("b"),
        )
        pairs = probes.join(index, ["token", "down", "across"]).filter(
            "a.label != b.label AND (a.node < b.node OR NOT b.outside)"
            f" AND least(a.left, b.left) >= {self._overlap('a.size', 'b.size')}"
        )
        return pairs.selectExpr(
            "greatest(a.node, b.node) AS node", "least(a.node, b.node) AS other"
        ).distinct()

    def _with_both(self, pairs: DataFrame, *fields: str) -> DataFrame:
        """Join ``fields`` from both records of each pair as the structs ``a`` and ``b``."""
        record = struct(*fields)
        joined = pairs.join(
            self._records.select(col("node").alias("other"), record.alias("b")), "other"
        )
        return joined.join(self._records.select("node", record.alias("a")), "node")

    def _candidates(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Return the candidate pairs whose extended prefixes reach the lower of their two required match counts."""
        pairs = self._with_both(
            self._meetings(postings, token_stats), "size", "matches", "prefix"
        )
        pairs = pairs.withColumn("matches", least("a.matches", "b.matches"))
        # The stored prefixes cover partners of any size, so they can be trimmed once both sizes are known.
        suffix_len = f"({self._overlap('a.size', 'b.size')} - matches)"
        left, right = (
            expr(
                f"filter({side}.prefix, at -> at.position < {side}.size - {suffix_len})"
            )
            for side in "ab"
        )
        counted = pairs.withColumn(
            "found", _intersection_weight(left["token"], left["weight"], right["token"])
        )
        return counted.filter("found >= matches").select("node", "other")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact ``jaccard`` similarity."""
        joined = self._with_both(pairs, "size", "tokens", "weights")
        overlaps = joined.withColumn(
            "shared", _intersection_weight("a.tokens", "a.weights", "b.tokens")
        )
        matched = overlaps.filter(f"shared >= {self._overlap('a.size', 'b.size')}")
        return matched.selectExpr(
            "node", "other", "shared / (a.size + b.size - shared) AS jaccard"
        )

    def _follow_leaders(self, postings: DataFrame, token_stats: DataFrame) -> DataFrame:
        """Pair each document with the most central leader of its posting lists and return the verified edges."""
        pairs = (
            postings.join(token_stats, "token")
            .groupBy("node")
            .agg(F.max("leader")["node"].alias("other"))
        )
        return stored(self._verified(pairs), "followers")

    def _spanning_links(self) -> DataFrame:
        """Find edges that span each connected component, without enumerating all pairs in large clusters.

        Leader clustering takes linear work. It is repeated while the remaining comparisons exceed the budget and
        each round reduces them significantly. The join then finds every edge between different labels.
        """
        edge_dfs, labels, prev_cost = [], None, math.inf
        while True:
            postings = self._postings(labels)
            token_stats = self._open_lists(postings)
            n_entries, cost = token_stats.selectExpr(
                "sum(members)", "sum(double(members) * prospects)"
            ).first()
            if not n_entries or (
                edge_dfs
                and not COMPARISON_BUDGET * n_entries
                < cost
                < _PROGRESS_RATIO * prev_cost
            ):
                edges = stored(
                    self._verified(self._candidates(postings, token_stats)), "links"
                )
                return union_by_name([*edge_dfs, edges])
            edge_dfs = [*edge_dfs, self._follow_leaders(postings, token_stats)]
            prev_cost = cost
            # The first round produces star graphs, so it needs no connected components pass.
            labels = (
                edge_dfs[0].selectExpr("node", "other AS label")
                if len(edge_dfs) == 1
                else _label_components(union_by_name(edge_dfs))
            )

    def _grouped(self) -> DataFrame:
        return with_components(self._members, self._spanning_links())

    def _all_links(self) -> DataFrame:
        postings = self._postings()
        return self._verified(self._candidates(postings, self._open_lists(postings)))

    def pairs(self) -> DataFrame:
        """Return ``id_a``, ``id_b`` and ``jaccard`` for every matching pair of distinct shingle sets.

        Documents with identical sets are represented by the first of them.
        """
        edges = self._all_links().selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b", "jaccard"
        )
        for side in "ab":
            edges = edges.join(
                self._members.selectExpr(f"row AS {side}", f"id AS id_{side}"), side
            )
        return edges.select("id_a", "id_b", "jaccard")

    def classes(self) -> DataFrame:
        """Return each document's id, the ``class_id`` representing its set in :meth:`pairs`, and ``n_links``, its
        number of direct matches. Identical sets are counted without being paired; all other matches are verified.
        """
        canonical = self._members.filter("row = node")
        directed_edges = self._all_links().selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        weighted_edges = directed_edges.join(
            canonical.selectExpr("node AS other", "copies"), "other"
        )
        degrees = weighted_edges.groupBy("node").agg(F.sum("copies").alias("linked"))
        class_stats = canonical.join(degrees, "node", "left").selectExpr(
            "node", "id AS class_id", "copies - 1 + nvl(linked, 0) AS n_links"
        )
        members = self._members.join(stored(class_stats, "classes"), "node")
        return members.select(col("id").alias(self._id_column), "class_id", "n_links")

    def components(self) -> DataFrame:
        """Return each document's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component),
        ``copies`` (the number of documents with its set) and ``kept`` (true for each component's first document).
        """
        doc_id = col("id").alias(self._id_column)
        return self._grouped().select(
            doc_id, "n_shingles", "component_id", "copies", "kept"
        )

    def deduplicated(self) -> DataFrame:
        """Return the first document of each connected component, with its columns unchanged."""
        duplicates = stored(
            self._grouped().filter("NOT kept").select(col("row").alias(self._key)),
            "near-copies",
        )
        return self._docs.join(
            duplicates.hint("shuffle_hash"), self._key, "left_anti"
        ).drop(self._key)
