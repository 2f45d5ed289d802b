"""Evaluate title search against provider-supplied ids and use them to calibrate match confidence."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwright.functions.listings import is_movie_or_series
from reelwright.operators.keyed import lookup
from reelwright.operators.title_search import (
    QUERY,
    find_best_matches,
    find_best_matches_with_ties,
    build_english_title_queries,
    build_searchable_entries,
    with_known_id,
)
from reelwright.runtime.staging import materialize, create_small_df
from reelwright.runtime.storage import Storage


def get_labeled_examples(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Return the query and ``known_id`` for each movie or series with a title and a valid link."""
    queries = with_known_id(
        build_english_title_queries(catalog.filter(is_movie_or_series())), index
    )
    return queries.filter("known_id IS NOT NULL").select(*QUERY, "known_id")


def _is_correct_match() -> Column:
    return F.col("entry.id").eqNullSafe(F.col("known_id"))


def search_accuracy(catalog: DataFrame, index: DataFrame) -> DataFrame:
    """Compute how often search returns the known id, by content type and similarity band (full, partial, none)."""
    examples = get_labeled_examples(catalog, index)
    band = (
        F.when(F.isnull("entry"), "none")
        .when(F.col("similarity") == 1, "full")
        .otherwise("partial")
    )
    return (
        lookup(
            examples,
            find_best_matches(examples, build_searchable_entries(index)),
            QUERY,
        )
        .groupBy("content_type", band.alias("band"))
        .agg(
            F.count("*").alias("examples"),
            F.count_if(_is_correct_match()).alias("agreeing"),
        )
        .withColumn("agreement", F.col("agreeing") / F.col("examples"))
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions for the output of ``find_best_matches_with_ties``."""
    return {
        "similarity": F.col("similarity"),
        "has_year": F.when(F.col("entry.start_year") != 0, 1.0).otherwise(0.0),
        "tied": F.col("tied").cast("double"),
    }


def fit_confidence_weights(
    catalog: DataFrame, index: DataFrame, path: str
) -> DataFrame:
    """Fit a logistic regression on match correctness, save its weights as JSON and return one row per weight.

    The summed loss has an L2 penalty of half the squared feature weights. Fitting is skipped unless there
    are both correct and incorrect matches. Identical examples are aggregated first, so the optimizer
    runs on a few dozen weighted rows regardless of catalog size.
    """
    spark = catalog.sparkSession
    features = _features()
    examples = get_labeled_examples(catalog, index)
    matched = lookup(
        examples,
        find_best_matches_with_ties(examples, build_searchable_entries(index)),
        QUERY,
        "inner",
    )
    training_data = matched.groupBy(
        *[feature.alias(name) for name, feature in features.items()],
        _is_correct_match().cast("int").alias("label"),
    )
    training_data = materialize(training_data.count(), "confidence-cases")
    total, positives = training_data.selectExpr(
        "sum(count)", "sum(count * label)"
    ).first()
    weights = {}
    if positives and positives < total:
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / total,
            standardization=False,
            tol=1e-12,
            maxIter=300,
        )
        model = regression.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                training_data
            )
        )
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, map(float, model.coefficients), strict=True)),
        }
    Storage(spark).write_json(path, weights)
    rows = [(name, weight, total, positives) for name, weight in weights.items()]
    return create_small_df(
        spark, rows, "feature string, weight double, examples bigint, positives bigint"
    )


def learned_confidence(spark: SparkSession, path: str) -> Column:
    """Return the probability that a ``find_best_matches_with_ties`` row is correct, using the weights at ``path``."""
    weights = Storage(spark).read_json(path)
    if not weights:
        raise ValueError(
            f"{path} holds no weights, since the fit lacked right or wrong examples"
        )
    log_odds = (
        sum(feature * weights[name] for name, feature in _features().items())
        + weights["intercept"]
    )
    return 1 / (1 + F.exp(-log_odds))
