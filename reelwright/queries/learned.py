"""Queries that train and save a model, then return its learned parameters or predictions."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.learning.confidence import fit_confidence_weights
from reelwright.learning.genres import run_genre_fill
from reelwright.learning.lexicon import get_bilingual_titles, learn_lexicon
from reelwright.learning.title_matcher import run_title_matcher
from reelwright.runtime.staging import save_and_reload, new_scratch_dir
from reelwright.sources.tables import read_table


def learned_title_matcher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the matching index entry for each movie with a title, holding out that title's labels from training."""
    catalog = read_table(spark, tables_dir, "provider_catalog")
    index = read_table(spark, tables_dir, "title_index")
    return run_title_matcher(
        catalog, index, new_scratch_dir(spark, "title-matcher")
    ).drop("rule_id")


def learned_confidence_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and return the feature weights that estimate the probability that a title match is correct."""
    catalog = read_table(spark, tables_dir, "provider_catalog")
    index = read_table(spark, tables_dir, "title_index")
    return fit_confidence_weights(
        catalog, index, f"{new_scratch_dir(spark, 'confidence')}/weights.json"
    )


def learned_genre_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a genre from each plot, holding out the same series' labels from training."""
    return run_genre_fill(
        read_table(spark, tables_dir, "provider_catalog"),
        new_scratch_dir(spark, "genres"),
    )


def learned_title_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a Persian-to-English lexicon learned from the bilingual titles."""
    lexicon = learn_lexicon(
        get_bilingual_titles(read_table(spark, tables_dir, "provider_catalog"))
    )
    return save_and_reload(lexicon, new_scratch_dir(spark, "lexicon"))
