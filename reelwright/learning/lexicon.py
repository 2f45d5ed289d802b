"""Learn a Persian-to-English lexicon from bilingual titles and use it to translate titles word by word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.listings import is_movie_or_series
from reelwright.functions.text import is_present, tokens, words
from reelwright.operators.keyed import lookup
from reelwright.runtime.staging import materialize

# Affinities are raised to this power before being normalized to probabilities, which downweights
# the many words that co-occur only by chance.
_AFFINITY_EXPONENT = 4


def get_bilingual_titles(catalog: DataFrame) -> DataFrame:
    """Return ``title`` and ``title_en`` for movies and series that have both."""
    return catalog.filter(
        is_movie_or_series() & is_present("title") & is_present("title_en")
    ).select("title", "title_en")


def learn_lexicon(titles: DataFrame, min_support: int = 5) -> DataFrame:
    """Map each Persian word in at least ``min_support`` title pairs to the English word with the highest affinity.

    Affinity is the Dice coefficient: twice the number of pairs containing both words, divided by the sum of
    their individual pair counts. Only words that co-occur in a title pair are considered.
    """
    pairs = titles.distinct().select(
        words(F.lower("title")).alias("fa"), words(F.lower("title_en")).alias("en")
    )
    pairs = materialize(pairs, "title-pairs")
    persian_words = pairs.select(F.explode("fa").alias("word"), "en")
    persian_counts = (
        persian_words.groupBy("word")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    english_word = F.explode("en").alias("english_word")
    english_counts = (
        pairs.select(english_word)
        .groupBy("english_word")
        .agg(F.count("*").alias("english_support"))
    )
    cooccurrences = (
        persian_words.select("word", english_word)
        .groupBy("word", "english_word")
        .count()
    )

    affinity = 2 * F.col("count") / (F.col("support") + F.col("english_support"))
    return (
        lookup(
            lookup(cooccurrences, persian_counts, ["word"], "inner"),
            english_counts,
            ["english_word"],
        )
        .withColumn("weight", F.pow(affinity, _AFFINITY_EXPONENT))
        .groupBy("word", "support")
        .agg(
            F.min_by("english_word", F.struct(-F.col("weight"), "english_word")).alias(
                "english_word"
            ),
            (F.max("weight") / F.sum("weight")).alias("probability"),
        )
    )


def translate_word_by_word(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each title's translation (``guess``), word counts (``words``, ``known_words``) and lexicon ``coverage``.

    Out-of-vocabulary words are left untranslated, and ``guess`` is null if no word is in the lexicon. The Persian
    word order is preserved, which does not affect a search based on word overlap.
    """
    title_tokens = titles.select("title").distinct()
    title_tokens = title_tokens.select(
        "title", F.posexplode(tokens(F.lower("title"))).alias("position", "word")
    )
    ordered_words = F.array_sort(
        F.collect_list(
            F.struct("position", F.coalesce("english_word", "word").alias("word"))
        )
    )
    known_count = F.count("english_word")
    translations = (
        lookup(title_tokens, lexicon.select("word", "english_word"), ["word"])
        .groupBy("title")
        .agg(
            F.when(known_count > 0, F.array_join(ordered_words["word"], " ")).alias(
                "guess"
            ),
            F.count("*").cast("int").alias("words"),
            known_count.cast("int").alias("known_words"),
            (known_count / F.count("*")).alias("coverage"),
        )
    )
    return lookup(titles, translations, ["title"])
