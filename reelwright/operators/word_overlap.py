"""Find all title pairs whose word overlap meets a Jaccard threshold, without a cross join.

Short titles are joined on signatures: the word subsets large enough to meet the threshold. Every
joined pair is therefore a match, and frequent words create no oversized blocks. Long titles have too many
subsets and are handled by :mod:`reelwright.operators.set_similarity`.

Numbered or dated shows form *signature groups*: index titles that match every query with that signature
equally well. When only the top-k matches are needed, a query is joined to just the first k titles of each group.

The functions take a DataFrame of distinct titles with the columns ``content_type``, ``is_query``, ``key``,
``words`` (distinct and sorted) and, for index titles, ``entry.id``.
"""

from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.similarity import Threshold
from reelwright.operators.keyed import (
    lookup,
    prefilter_by_bloom,
    top_per_key,
    with_position,
)
from reelwright.operators.set_similarity import SetSimilarityJoin
from reelwright.runtime.staging import materialize

# Titles with more words than this are treated as long titles.
MAX_SUBSET_WORDS = 8


class _Overlap(NamedTuple):
    """The word counts of a query, an index title and their intersection."""

    query_words: int
    entry_words: int
    shared: int

    @property
    def ratio(self) -> float:
        return self.shared / (self.query_words + self.entry_words - self.shared)


def _subset_masks_sql(threshold: Threshold, is_query: bool) -> str:
    """Return SQL listing a title's qualifying word subsets as bitmasks, with the index title's size in the high bits.

    The query size is not encoded, so an index title emits each subset once even if it matches several query sizes.
    """
    overlaps = [
        _Overlap(*sizes) for sizes in product(range(1, MAX_SUBSET_WORDS + 1), repeat=3)
    ]
    masks_by_size = [set() for _ in range(MAX_SUBSET_WORDS + 1)]
    for overlap in overlaps:
        if overlap.shared <= min(
            overlap.query_words, overlap.entry_words
        ) and threshold.admits(overlap.ratio):
            size = overlap.query_words if is_query else overlap.entry_words
            masks = [
                mask for mask in range(1 << size) if mask.bit_count() == overlap.shared
            ]
            masks_by_size[size] |= {
                str(overlap.entry_words << MAX_SUBSET_WORDS | mask) for mask in masks
            }
    arrays_sql = ", ".join(
        f"CAST(array({', '.join(sorted(size_masks))}) AS array<int>)"
        for size_masks in masks_by_size
    )
    return f"get(array({arrays_sql}), size(words))"


def _with_subset_signatures(titles: DataFrame, threshold: Threshold) -> DataFrame:
    """Explode each short title into one ``signature`` per index title size and word subset."""
    subset_sql = ", ".join(
        f"if(getbit(choice, {bit}) = 1, get(words, {bit}), NULL)"
        for bit in range(MAX_SUBSET_WORDS)
    )
    masks_sql = f"explode(if(is_query, {_subset_masks_sql(threshold, True)}, {_subset_masks_sql(threshold, False)})) AS choice"
    signature_sql = f"concat_ws(' ', {subset_sql}, content_type, string(shiftright(choice, {MAX_SUBSET_WORDS}))) AS signature"
    return titles.selectExpr("*", masks_sql).selectExpr(
        "content_type", "is_query", "key", "entry.id", signature_sql
    )


class Signatures(NamedTuple):
    """The signatures of short query titles (``asked``) and index titles (``offered``) for one threshold."""

    asked: DataFrame
    offered: DataFrame
    asked_count: int

    @staticmethod
    def _pairs(
        query_df: DataFrame, index_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # Hint a sort-merge join: both sides are exploded, so their size estimates are too unreliable for a broadcast.
        joined = lookup(query_df, index_df.hint("merge"), join_keys, "inner")
        return joined.select(
            "content_type", "query_key", "entry_key", F.col("rank").cast("long")
        )

    def pairs(self, first: int | None = None) -> DataFrame:
        """Return the query and index title pairs that meet the threshold; the result may contain duplicates.

        ``first`` limits each signature group to that many titles, ordered by id; ``rank`` is the position in the group.
        """
        # Few signatures occur on both sides. The Bloom filter drops most others before any shuffle and keeps groups intact.
        index_df = prefilter_by_bloom(
            self.offered, self.asked, "signature", self.asked_count
        )
        if first is None:
            index_df = index_df.withColumn("rank", F.lit(None).cast("long"))
        else:
            index_df = top_per_key(index_df, ["signature"], ["id"], first)
        index_df = materialize(index_df.drop("id"), "offered-signatures")
        return self._pairs(
            prefilter_by_bloom(self.asked, index_df, "signature", self.asked_count),
            index_df,
            ["signature"],
        )

    def deeper_pairs(self, depths: DataFrame) -> DataFrame:
        """Pair each ``content_type`` and ``query_key`` with the first ``depth`` titles of every matching signature group."""
        query_df = lookup(self.asked, depths, ["content_type", "query_key"], "inner")
        index_df = prefilter_by_bloom(self.offered, query_df, "signature")
        # Use an inner join, because the optimizer would push a semi join below the Bloom filter.
        matched = lookup(
            index_df,
            query_df.select("signature").distinct().hint("merge"),
            ["signature"],
            "inner",
        )
        ranked = with_position(matched, ["id"], ["signature"], "rank")
        return self._pairs(
            query_df.selectExpr("*", "explode(sequence(1L, depth)) AS rank"),
            ranked,
            ["signature", "rank"],
        )


def build_signatures(titles: DataFrame, threshold: Threshold) -> Signatures:
    """Build the query and index signatures for short titles."""
    signatures = _with_subset_signatures(titles, threshold)
    query_df = signatures.filter("is_query").selectExpr(
        "content_type", "key AS query_key", "signature"
    )
    index_df = signatures.filter("NOT is_query").selectExpr(
        "key AS entry_key", "id", "signature"
    )
    return Signatures(query_df, index_df, query_df.count())


def build_long_title_join(
    titles: DataFrame, threshold: Threshold
) -> tuple[SetSimilarityJoin, DataFrame]:
    """Return the similarity join for pairs with a long title, and its input: long titles and their candidate matches."""
    join = SetSimilarityJoin(threshold, least_union=MAX_SUBSET_WORDS + 1)
    is_long_sql = f"size(words) > {MAX_SUBSET_WORDS}"
    # Long queries are compared with all index titles, short queries only with long ones.
    lanes_sql = f"explode(if(is_query, array({is_long_sql}), array_distinct(array(true, NOT {is_long_sql})))) AS lane"
    candidates = titles.filter(threshold.admits(F.size("words") / join.least_union))
    return join, candidates.selectExpr(
        "content_type AS scope", lanes_sql, "is_query", "key", "entry.id", "words"
    )
