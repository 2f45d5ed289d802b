"""Assign metadata ids to titles one-to-one.

The result equals a greedy matching that scans all pairs by descending similarity, then id, then title, and accepts
each pair whose title and id are both unassigned. It is computed in parallel passes, each of which accepts all pairs
that no other pending assignment can affect. A *claim* is a candidate match between a query title and an index title
rather than a single id: when many titles claim an index title shared by many ids, they are paired with its ids by
rank in one pass. Index titles that no query can distinguish, such as the parts of a numbered show, are treated as one.

A chain of dependent assignments would need one pass per assignment. The claims left after the first passes are
therefore split into connected components, and each small enough component is resolved sequentially in a single task.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwright.functions.similarity import Threshold
from reelwright.operators.graph import connected_components, with_component
from reelwright.operators.keyed import lookup, top_per_key, union_all, with_position
from reelwright.operators.title_search import (
    ENTRY_TITLE,
    QUERY,
    find_containing_titles,
    group_equivalent_titles,
    find_similar_titles,
)
from reelwright.runtime.staging import run_concurrently, materialize

# Components with at most this many (title, id) pairs are resolved in a single task.
SMALL_COMPONENT = 1_000_000
_PASSES_BEFORE_COMPONENTS = 2


def _settled_pairs(claims: DataFrame, free_ids: DataFrame) -> DataFrame:
    """Return the claims guaranteed to be accepted, each with its ``id``. Always includes the top-ranked claim."""
    ranked_ids, candidates = run_concurrently(
        claims.sparkSession,
        partial(with_position, free_ids, ["id"], ENTRY_TITLE, "turn"),
        partial(
            with_position,
            claims,
            [F.desc("similarity"), "query_key"],
            ENTRY_TITLE,
            "turn",
        ),
    )
    candidates = candidates.join(ranked_ids, [*ENTRY_TITLE, "turn"], "left")
    candidates = lookup(
        candidates,
        ranked_ids.filter("turn = 1").selectExpr(*ENTRY_TITLE, "id AS first_id"),
        ENTRY_TITLE,
    )

    # A title's first choice is unambiguous if the id at its rank outranks even the lowest id of its second choice.
    preference_order = [F.desc("similarity"), "first_id"]
    second_choice = F.lead(F.struct("similarity", "first_id")).over(
        Window.partitionBy(*QUERY).orderBy("rank")
    )
    unambiguous = (
        top_per_key(candidates, QUERY, preference_order, 2)
        .withColumn("second", second_choice)
        .filter("rank = 1 AND id IS NOT NULL")
        .filter(
            "second IS NULL OR second.similarity < similarity OR id < second.first_id"
        )
    )
    # That id is only guaranteed if all higher-ranked claims on the same index title are unambiguous too.
    assigned = with_position(unambiguous, ["turn"], ENTRY_TITLE, "decided_turn").filter(
        "turn = decided_turn"
    )
    return assigned.select(*QUERY, "id", "similarity")


def _resolve_small_components(claims: DataFrame, free_ids: DataFrame) -> DataFrame:
    """Return all assignments within small connected components, with the same schema as :func:`_settled_pairs`."""

    def match_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_component = None
        assigned_titles = set()
        assigned_ids = set()
        for batch in batches:
            mask = []
            columns = (
                batch[name].to_pylist() for name in ("component", "query_key", "id")
            )
            for component, title, entry_id in zip(*columns, strict=True):
                if component != current_component:
                    current_component = component
                    assigned_titles = set()
                    assigned_ids = set()
                mask.append(
                    title not in assigned_titles and entry_id not in assigned_ids
                )
                if mask[-1]:
                    assigned_titles.add(title)
                    assigned_ids.add(entry_id)
            yield batch.filter(mask).drop_columns("component")

    title_node = F.xxhash64(F.lit(0), *QUERY)
    entry_node = F.xxhash64(F.lit(1), *ENTRY_TITLE)
    components = connected_components(
        claims.select(title_node.alias("a"), entry_node.alias("b"))
    )
    labeled_claims = with_component(
        claims.withColumn("component", entry_node), "component", components
    )
    labeled_claims = materialize(
        lookup(labeled_claims, free_ids.groupBy(*ENTRY_TITLE).count(), ENTRY_TITLE),
        "components",
    )
    small_components = (
        labeled_claims.groupBy("component")
        .agg(F.sum("count").alias("pairs"))
        .filter(F.col("pairs") <= SMALL_COMPONENT)
    )
    pairs = lookup(labeled_claims, small_components, ["component"], "left_semi").join(
        free_ids, ENTRY_TITLE
    )
    pairs = pairs.select(*QUERY, "id", "similarity", "component").repartition(
        "component"
    )
    sorted_pairs = pairs.sortWithinPartitions(
        "component", F.desc("similarity"), "id", "query_key"
    )
    return sorted_pairs.mapInArrow(match_greedily, pairs.drop("component").schema)


def _stage_remaining_claims(claims: DataFrame, free_ids: DataFrame) -> list[DataFrame]:
    """Materialize the claims that still have an unassigned id, and the unassigned ids that still have a claim."""
    remaining_claims = lookup(
        claims, free_ids.select(*ENTRY_TITLE).distinct(), ENTRY_TITLE, "left_semi"
    )
    candidate_ids = lookup(
        free_ids, claims.select(*ENTRY_TITLE).distinct(), ENTRY_TITLE, "left_semi"
    )
    return run_concurrently(
        claims.sparkSession,
        partial(materialize, remaining_claims, "claims"),
        partial(materialize, candidate_ids, "free-ids"),
    )


def _assign_matching_pairs(
    queries: DataFrame, entries: DataFrame, threshold: Threshold, containing: DataFrame
) -> DataFrame:
    """Compute the one-to-one assignment over all pairs that meet the similarity threshold."""
    representatives = group_equivalent_titles(queries, entries, containing)
    grouped_entries = materialize(
        lookup(entries, representatives, ENTRY_TITLE), "pooled-entries"
    )
    claims = find_similar_titles(
        queries,
        grouped_entries.filter("entry_key = stand_in"),
        threshold,
        containing=containing,
    )
    claims = claims.drop("entry").distinct()
    free_ids = grouped_entries.selectExpr(
        "content_type", "stand_in AS entry_key", "entry.id"
    )
    claims = materialize(claims, "claims")
    assignments = []
    while not assignments or not claims.isEmpty():
        # Recompute components every few passes, since a large one may have split in the meantime.
        is_component_pass = (
            len(assignments) % (_PASSES_BEFORE_COMPONENTS + 1)
            == _PASSES_BEFORE_COMPONENTS
        )
        assigned = materialize(
            (_resolve_small_components if is_component_pass else _settled_pairs)(
                claims, free_ids
            ),
            "granted",
        )
        assignments.append(assigned)
        claims, free_ids = _stage_remaining_claims(
            lookup(claims, assigned.select(*QUERY), QUERY, "left_anti"),
            free_ids.join(assigned, "id", "left_anti"),
        )
    return union_all(assignments)


def assign_one_to_one(
    queries: DataFrame, entries: DataFrame, threshold: Threshold = Threshold()
) -> DataFrame:
    """Return each distinct query with its assigned ``match_id`` and ``similarity``, or nulls if unmatched.

    Full matches are assigned first. After that, numbers no longer distinguish the remaining titles of a family.
    """
    titles = materialize(queries.select(*QUERY).distinct(), "titles")
    entries = entries.withColumn("entry", F.struct("entry.id"))
    # Containment is the most expensive search. Materialize it, since every later step reuses some or all of its pairs.
    containing = materialize(
        find_containing_titles(titles, entries).distinct(), "containing-pairs"
    )
    full_matches = _assign_matching_pairs(
        titles, entries, Threshold(1.0, inclusive=True), containing
    )
    unmatched_entries = entries.join(
        full_matches, F.col("entry.id") == F.col("id"), "left_anti"
    )
    partial_matches = _assign_matching_pairs(
        titles.join(full_matches, QUERY, "left_anti"),
        unmatched_entries,
        threshold,
        containing,
    )
    return titles.join(
        full_matches.union(partial_matches).withColumnRenamed("id", "match_id"),
        QUERY,
        "left",
    )
