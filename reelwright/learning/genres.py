"""Predict a listing's genre from its plot, using naive Bayes on hashed word features."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import is_present, trim
from reelwright.learning.naive_bayes import NaiveBayes
from reelwright.runtime.run_log import logged_run
from reelwright.runtime.staging import run_concurrently, save_and_reload
from reelwright.sinks.files import write_files


def prepare_plot_examples(catalog: DataFrame) -> DataFrame:
    """Return listings that have a plot, tokenized into ``words``, with a ``label`` if they have exactly one genre.

    Episodes of a series share a genre, so they are assigned to the same ``group``.
    """
    genre = trim("genre")
    return catalog.filter(is_present("plot", ("NAN", "null"))).select(
        "row_no",
        F.when((genre != "") & ~genre.contains(","), genre).alias("label"),
        F.coalesce("serial_parent_id", "uid", F.col("row_no").cast("string")).alias(
            "group"
        ),
        F.regexp_extract_all(F.lower("plot"), F.lit(r"[\p{L}\p{N}]++"), 0).alias(
            "words"
        ),
    )


def train_genre_model(catalog: DataFrame) -> NaiveBayes:
    """Train the classifier on listings that have both a plot and a single genre."""
    return NaiveBayes.fit(prepare_plot_examples(catalog))


def predict_genres(catalog: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return the ``predicted_genre`` and its ``probability`` for each listing with a plot."""
    return model.predict(prepare_plot_examples(catalog)).withColumnRenamed(
        "predicted", "predicted_genre"
    )


def genre_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute out-of-fold prediction accuracy per genre."""
    return (
        predictions.filter("label IS NOT NULL")
        .groupBy(F.col("label").alias("genre"))
        .agg(
            F.count("*").alias("examples"),
            F.expr("avg(int(label <=> predicted_genre))").alias("accuracy"),
        )
    )


def run_genre_fill(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Train and save the ``model``, write ``predictions`` and their ``accuracy``, and return the predictions."""
    spark = catalog.sparkSession
    with logged_run(spark, output_dir) as log:
        with log.phase("train"):
            model = train_genre_model(catalog)
        with log.phase("predict"):
            predictions, _ = run_concurrently(
                spark,
                partial(
                    save_and_reload,
                    predict_genres(catalog, model),
                    log.path("predictions"),
                ),
                partial(model.save, log.path("model")),
            )
            write_files(genre_accuracy(predictions), log.path("accuracy"), "json")
    return predictions
