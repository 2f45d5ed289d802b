"""Select stored translations of Persian titles and find untranslated titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.functions.text import is_present
from reelwright.functions.translation import clean_translation, translation_prompt
from reelwright.operators.keyed import first_per_key

REQUEST_KEYS = ["title", "content_type"]


def get_usable_translations(responses: DataFrame) -> DataFrame:
    """Return one cleaned ``translation`` per title and content type, from the first non-null response."""
    successful = responses.filter(F.isnotnull("raw_translation") & is_present("title"))
    earliest = first_per_key(
        successful.select(*REQUEST_KEYS, "reply_no", "raw_translation"),
        REQUEST_KEYS,
        "reply_no",
        "replies",
    )
    return earliest.select(
        *REQUEST_KEYS,
        "reply_no",
        clean_translation("raw_translation").alias("translation"),
        "replies"
    )


def find_untranslated_titles(subjects: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct titles with no English title or stored translation, each with its ``prompt``.

    Failed requests store no translation, so their titles are included for retry.
    """
    missing_english = subjects.filter(~is_present("titleEn") & is_present("title"))
    translated_keys = (
        responses.filter(F.isnotnull("raw_translation"))
        .select(*REQUEST_KEYS)
        .distinct()
    )
    return (
        missing_english.groupBy(*REQUEST_KEYS)
        .agg(F.count("*").alias("subjects"))
        .join(translated_keys, REQUEST_KEYS, "left_anti")
        .withColumn("prompt", translation_prompt("title", "content_type"))
    )
