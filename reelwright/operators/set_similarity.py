"""An exact top-k join of word sets by Jaccard similarity, in which a query meets few entries at any size.

Sets first meet in *blocks* by the rarest word that they could share (the prefix filter of Chaudhuri, Ganti and Kaushik,
2006). Most blocks are small and are simply joined. Titles made from one template, such as a show's name with a date,
have no rare word and form *crowded* blocks, which are treated in two steps.

1. The words are hashed into six parts. By the pigeonhole principle, sets that differ in two words agree on four of
   them. A query meets the first few entries under each such signature, and so learns a *floor*: a similarity that
   its best matches are known to reach. The floor rises with every match that is found later.
2. A block is split until its parts are small. Each member is described by how it deviates from the block's majority,
   and is filed under every deviation that could be the first that it shares with a partner, or under "none".
   Deviations that it skips on the way are differences, and the floor limits how many it can afford. No deviation is
   held by more than half of a block, so the number of passes grows at most with the logarithm of its size.

Entries that are left alike in a block match all of its queries alike, so only the first few of them are kept.

A frame of sets has a row per ``scope``, ``lane``, ``is_query`` and ``key``, with the distinct ``words`` and, for an
entry, the ``id`` that breaks ties. Sets meet only within a scope and lane.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.similarity import Threshold, jaccard_similarity
from reelwright.operators.keyed import lookup, top_per_key
from reelwright.runtime.staging import materialize

_PARTS = 6
# A block is crowded if joining it makes more rows than splitting it. The first split has to pay for the passes too.
_FIRST_SPLIT_COST = 2

_QUERY = ["scope", "query_key"]
_PAIR = [*_QUERY, "entry_key"]


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Replace ``words`` by ``tokens``: the words behind their counts, so that they sort from the rarest."""
    others = sets.drop("words").columns
    occurrences = sets.select(*others, F.explode("words").alias("word"))
    token = F.concat(F.lpad(F.hex("count"), 10, "0"), "word")
    counted = lookup(occurrences, occurrences.groupBy("word").count(), ["word"])
    return counted.groupBy(*others).agg(
        F.sort_array(F.collect_list(token)).alias("tokens")
    )


def _classify_blocks(members: DataFrame, split_cost: int = 1) -> DataFrame:
    """Stage the members of the blocks that have both queries and entries, and tell which blocks are ``crowded``."""
    affordable = "floor(size(tokens) - lost - floor * (size(tokens) + foreign))"
    blocks = members.groupBy("block").agg(
        F.expr("double(count_if(is_query)) * count_if(NOT is_query) AS pairs"),
        F.expr(f"sum(1 + least(size(rest), {affordable})) AS branches"),
        F.expr("any(size(rest) > 0) AS divisible"),
    )
    met = blocks.filter("pairs > 0").selectExpr(
        "block", f"divisible AND pairs > {split_cost} * branches AS crowded"
    )
    # The members are exploded, so their estimated size is no ground for a broadcast.
    return materialize(lookup(members, met.hint("merge"), ["block"], "inner"), "blocks")


def _joined(members: DataFrame) -> DataFrame:
    """Return a row for every query and entry that share a block."""
    asked = members.filter("is_query").selectExpr(
        "block", "scope", "key AS query_key", "wanted", "tokens AS asked"
    )
    offered = members.filter("NOT is_query").selectExpr(
        "block", "key AS entry_key", "id", "tokens AS offered"
    )
    return lookup(asked, offered.hint("merge"), ["block"], "inner")


def _limit_equivalent_entries(
    members: DataFrame, alike: list[str], order: list, deepest: int
) -> DataFrame:
    """Keep all queries, and of the entries that are ``alike`` in a block only the first ``depth``."""
    firsts = top_per_key(
        members.filter("NOT is_query"), ["block", *alike], order, deepest
    ).filter("rank <= depth")
    return members.filter("is_query").unionByName(firsts.drop("rank"))


def _by_partition_signature(members: DataFrame, deepest: int) -> DataFrame:
    """File each set under its words outside two of the parts, for every choice of two."""
    masks = F.lit(
        [1 << first | 1 << second for first, second in combinations(range(_PARTS), 2)]
    )
    kept = f"filter(tokens, token -> getbit(mask, pmod(hash(token), {_PARTS})) = 0)"
    sets = members.select(
        "scope", "is_query", "key", "id", "tokens", "wanted", "depth"
    ).distinct()
    signed = sets.withColumn("mask", F.explode(masks)).withColumn(
        "block", F.expr(f"xxhash64(depth, mask, {kept})")
    )
    return _limit_equivalent_entries(
        signed.withColumn("block", F.struct("block", "scope")), [], ["id"], deepest
    )


def _raise_similarity_floors(members: DataFrame, found: DataFrame) -> DataFrame:
    """Raise the floor of every query that has all the matches it wants to the similarity of the last of them."""
    last = found.filter("rank = wanted").selectExpr(
        "scope", "true AS is_query", "query_key AS key", "ratio"
    )
    raised = lookup(members, last, ["scope", "is_query", "key"])
    return raised.withColumn("floor", F.greatest("floor", "ratio")).drop("ratio")


def _encode_majority_diffs(members: DataFrame) -> DataFrame:
    """Turn each ``rest`` into how it differs from the block's majority. Entries get their queries' lowest floor."""
    lowest = F.expr("min(floor) FILTER (WHERE is_query) AS lowest")
    blocks = members.groupBy("block").agg(F.count("*").alias("members"), lowest)
    holders = (
        members.select("block", F.explode("rest").alias("token"))
        .groupBy("block", "token")
        .count()
    )
    # A majority has fewer than twice as many words as the average member.
    majorities = (
        lookup(holders, blocks, ["block"])
        .filter("2 * count > members")
        .groupBy("block")
    )
    blocks = blocks.join(
        majorities.agg(F.collect_list("token").alias("majority")), "block", "left"
    )
    deviations = "coalesce(sort_array(array_except(rest, majority) || array_except(majority, rest)), rest)"
    changed = {"rest": F.expr(deviations), "floor": F.greatest("floor", "lowest")}
    return (
        lookup(members, blocks, ["block"]).withColumns(changed).select(*members.columns)
    )


@dataclass(frozen=True)
class SetSimilarityJoin:
    """A join of the sets whose similarity the ``threshold`` admits, and that have ``least_union`` words together."""

    threshold: Threshold
    least_union: int = 1

    def _split(self, members: DataFrame) -> DataFrame:
        """File each member under every token of its ``rest`` that it can afford to reach, or under none.

        A skipped token is either a word that the member has and has ``lost``, or a ``foreign`` one of its partner.
        """
        filed = members.selectExpr(
            "*", "posexplode(array_append(rest, '')) AS (skipped, token)"
        )
        own = F.expr("size(array_intersect(slice(rest, 1, skipped), tokens))")
        moved = {
            "block": F.concat_ws(" ", "block", "token"),
            "rest": F.expr("slice(rest, skipped + 2, size(rest))"),
            "lost": F.col("lost") + own,
            "foreign": F.col("foreign") + F.col("skipped") - own,
        }
        ceiling = F.expr(
            f"(size(tokens) - lost) / greatest(size(tokens) + foreign, {self.least_union})"
        )
        hopeful = self.threshold.admits(ceiling) & (ceiling >= F.col("floor"))
        return filed.withColumns(moved).filter(hopeful).drop("skipped", "token")

    def _first_blocks(self, sets: DataFrame) -> DataFrame:
        start = {
            "block": F.concat_ws(" ", "scope", "lane"),
            "rest": F.col("tokens"),
            "wanted": F.expr("bigint(NULL)"),
        }
        start |= {
            "lost": F.lit(0),
            "foreign": F.lit(0),
            "floor": F.lit(float(self.threshold.value)),
        }
        return self._split(
            _sort_tokens_by_frequency(sets).withColumns(start).drop("lane")
        )

    def _matches(self, members: DataFrame) -> DataFrame:
        rated = _joined(members).select(
            *_PAIR,
            "id",
            "wanted",
            jaccard_similarity("asked", "offered").alias("ratio"),
        )
        return rated.filter(self.threshold.admits(F.col("ratio")))

    def all_pairs(self, sets: DataFrame) -> DataFrame:
        """Return ``scope``, ``query_key`` and ``entry_key`` of every match; rows may repeat."""
        return self._matches(self._first_blocks(sets)).select(*_PAIR)

    def closest_pairs(
        self, sets: DataFrame, best: int, extra: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return matches, as :meth:`all_pairs` does, among which are each query's ``best`` by similarity and then id.

        ``extra`` names by ``scope`` and ``key`` the queries that want ``count`` more than that. It is asked only if a
        block is crowded.
        """
        blocks = _classify_blocks(self._first_blocks(sets), _FIRST_SPLIT_COST)
        settled = self._matches(blocks.filter("NOT crowded")).select(*_PAIR)
        crowded = blocks.filter("crowded")
        if crowded.isEmpty():
            return settled
        asking = lookup(
            crowded,
            extra().withColumn("is_query", F.lit(True)),
            ["scope", "is_query", "key"],
        )
        members = asking.withColumn("wanted", best + F.zeroifnull("count")).drop(
            "count", "crowded"
        )
        return settled.union(self._closest_in_crowds(members).select(*_PAIR))

    def _closest_in_crowds(self, members: DataFrame) -> DataFrame:
        # Queries that want far more than others get blocks of their own, so that the others need not meet as many.
        magnitudes = (
            members.filter("is_query")
            .groupBy(F.ceil(F.log(4.0, "wanted")))
            .max("wanted")
        )
        depths = [most for _, most in magnitudes.collect()]
        sufficing = F.array(
            F.array_min(F.filter(F.lit(depths), lambda depth: depth >= F.col("wanted")))
        )
        members = members.withColumn(
            "depth",
            F.explode(F.when(F.col("is_query"), sufficing).otherwise(F.lit(depths))),
        )
        members = materialize(
            members.withColumn("block", F.concat_ws(" ", "depth", "block")), "crowds"
        )

        def closest(matches: DataFrame) -> DataFrame:
            ranked = top_per_key(
                matches.distinct(), _QUERY, [F.desc("ratio"), "id"], max(depths)
            )
            return materialize(ranked.filter("rank <= wanted"), "closest-sets")

        found = closest(self._matches(_by_partition_signature(members, max(depths))))
        while not members.isEmpty():
            parts = self._split(
                _encode_majority_diffs(_raise_similarity_floors(members, found))
            ).withColumn("size", F.size("tokens"))
            parts = _limit_equivalent_entries(
                parts, ["size", "rest"], [F.expr("lost + foreign"), "id"], max(depths)
            )
            blocks = _classify_blocks(materialize(parts.drop("size"), "parts"))
            found = closest(
                found.drop("rank").unionByName(
                    self._matches(blocks.filter("NOT crowded"))
                )
            )
            members = blocks.filter("crowded").drop("crowded")
        return found
