"""Train a model that matches titles to index entries, using movies with known ids as labels.

The model scores more candidates than the fixed rule: entries of every type, looser word overlaps and misspelled
titles. Entries with the same content type and title have identical features, so they are deduplicated into one
candidate with the smallest id. The same applies to any of a title's candidates with identical features: the
thousands of episodes of a numbered show are all counted, but are scored as a few equivalence classes.
"""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.listings import is_movie
from reelwright.functions.similarity import (
    Threshold,
    key_similarity,
    jaccard_similarity,
)
from reelwright.functions.text import title_key, words
from reelwright.learning.cross_fit import CrossFittedModel
from reelwright.learning.title_candidates import generate_candidate_pairs
from reelwright.operators.edit_distance import MAX_DISTANCE
from reelwright.operators.keyed import aggregate_by, lookup
from reelwright.operators.title_search import build_english_title_queries, with_known_id
from reelwright.runtime.run_log import logged_run
from reelwright.runtime.staging import run_concurrently, materialize, save_and_reload
from reelwright.runtime.storage import Storage
from reelwright.settings import TitleKinds


def _features() -> dict[str, Column]:
    query = F.col("query_key")
    entry = F.col("entry_key")
    lengths = F.length(query), F.length(entry)
    return {
        "alike": F.col("similarity"),
        "equal": query == entry,
        "inside_entry": entry.contains(query),
        "inside_query": query.contains(entry),
        "shared_words": jaccard_similarity(words(query), words(entry)),
        "nearly_equal": F.levenshtein(query, entry, MAX_DISTANCE) >= 0,
        "length_ratio": F.least(*lengths) / F.greatest(*lengths),
        "is_movie": F.col("content_type") == "movie",
        "namesakes": F.log("entries"),
        "rivals": F.log("candidates"),
        "behind_best": F.col("best_similarity") - F.col("similarity"),
        "picked_by_rule": F.col("id").eqNullSafe(F.col("rule_id")),
    }


def titled_movies(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``row_no`` and ``query_key`` for each movie, with ``label_id`` set if the provider's link is valid."""
    movies = with_known_id(
        build_english_title_queries(catalog.filter(is_movie())), index
    )
    return movies.selectExpr("row_no", "query_key", "known_id AS label_id")


def build_candidate_features(
    movies: DataFrame, index: DataFrame, type_mapping: TitleKinds = TitleKinds()
) -> DataFrame:
    """Return the features of each title's candidates, with the fixed rule's match as ``rule_id``.

    Candidates with identical features score the same, so only the smallest ``id`` is kept. The ``rivals`` feature
    still counts all of them.
    """
    entries = index.select(
        F.when(F.col("type").isin(*type_mapping.movie), "movie")
        .otherwise("other")
        .alias("content_type"),
        title_key("primary_title").alias("entry_key"),
        F.struct("id").alias("entry"),
    ).filter("entry_key != ''")
    queries = movies.select(
        F.explode(F.lit(["movie", "other"])).alias("content_type"), "query_key"
    )
    pairs = generate_candidate_pairs(queries, entries)
    pairs = materialize(
        pairs.withColumn("similarity", key_similarity("query_key", "entry_key")),
        "candidates",
    )

    passes_rule = (F.col("content_type") == "movie") & Threshold().admits(
        F.col("similarity")
    )
    title_stats = pairs.groupBy("query_key").agg(
        F.max("similarity").alias("best_similarity"),
        F.min(F.when(passes_rule, F.struct(-F.col("similarity"), "id")))["id"].alias(
            "rule_id"
        ),
    )
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in _features().items()
    ]
    pair_features = lookup(pairs, title_stats, ["query_key"]).select(
        "query_key", "id", "rule_id", *feature_cols
    )
    deduplicated = aggregate_by(
        pair_features, ["query_key", "rule_id", *_features()], F.min("id").alias("id")
    )
    return deduplicated.select(
        "query_key", F.col("query_key").alias("group"), "id", "rule_id", *_features()
    )


def train_title_matcher(movies: DataFrame, candidates: DataFrame) -> CrossFittedModel:
    """Fit a match probability model, aggregating labels into a weighted positive and negative row per candidate."""
    labelled = movies.filter("label_id IS NOT NULL")
    title_counts = labelled.groupBy("query_key").agg(F.count("*").alias("labelled"))
    label_counts = labelled.groupBy("query_key", F.col("label_id").alias("id")).agg(
        F.count("*").alias("agreeing")
    )
    weighted_labels_sql = "inline(array((1D AS label, agreeing AS weight), (0D AS label, labelled - agreeing AS weight)))"
    examples = (
        lookup(
            lookup(candidates, title_counts, ["query_key"], "inner"),
            label_counts,
            ["query_key", "id"],
        )
        .fillna(0, ["agreeing"])
        .select("group", *_features(), F.expr(weighted_labels_sql))
        .filter("weight > 0")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_features()), outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=0.002, maxIter=30),
        ]
    )
    return CrossFittedModel.fit(pipeline, materialize(examples, "examples"))


def predict_ids(
    movies: DataFrame, candidates: DataFrame, model: CrossFittedModel
) -> DataFrame:
    """Return each movie's ``predicted_id`` and its ``probability``, along with the ``rule_id``.

    The model overrides the fixed rule only for a candidate with a match probability above 0.5.
    """
    if model.models:
        mismatch_probability = F.when(
            F.isnotnull("prediction"), vector_to_array(F.col("probability"))[0]
        )
        scored = model.transform(candidates, labelled=F.lit(True)).withColumn(
            "doubt", mismatch_probability
        )
    else:
        scored = candidates.withColumn("doubt", F.lit(None).cast("double"))
    sort_key = F.struct(F.expr("doubt >= 0.5 AND NOT id <=> rule_id"), "doubt", "id")
    best_matches = scored.groupBy("query_key", "rule_id").agg(
        F.min(F.when(F.isnotnull("doubt"), sort_key)).alias("pick")
    )
    return lookup(movies, best_matches, ["query_key"]).selectExpr(
        "row_no",
        "label_id",
        "pick.id AS predicted_id",
        "1 - pick.doubt AS probability",
        "rule_id",
    )


def matcher_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the fixed rule on labelled movies."""
    return predictions.filter("label_id IS NOT NULL").selectExpr(
        "count(*) AS examples",
        "avg(int(predicted_id <=> label_id)) AS model_accuracy",
        "avg(int(rule_id <=> label_id)) AS fixed_rule_accuracy",
        "avg(probability) AS mean_probability",
    )


def run_title_matcher(
    catalog: DataFrame, index: DataFrame, output_dir: str
) -> DataFrame:
    """Train and save the ``model``, write ``predictions`` and ``accuracy.json``, and return the predictions."""
    spark = catalog.sparkSession
    with logged_run(spark, output_dir) as log:
        with log.phase("train"):
            movies = materialize(titled_movies(catalog, index), "titled-movies")
            candidates = materialize(
                build_candidate_features(movies, index), "features"
            )
            model = train_title_matcher(movies, candidates)
        with log.phase("predict"):
            predictions, _ = run_concurrently(
                spark,
                partial(
                    save_and_reload,
                    predict_ids(movies, candidates, model),
                    log.path("predictions"),
                ),
                partial(model.save, spark, log.path("model")),
            )
            Storage(spark).write_json(
                log.path("accuracy.json"),
                matcher_accuracy(predictions).first().asDict(),
            )
    return predictions
