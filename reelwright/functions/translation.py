"""Build prompts for the translation service and clean its responses."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import as_column, trim

# Prefixes the service adds before a title. Each is removed at most once, in this order.
RESPONSE_PREFIXES = (
    "English translation:",
    "Translation:",
    "English title:",
    "Title:",
    "The English translation is:",
    "Here's the translation:",
)

_RESPONSE_PREFIX_PATTERN = "^" + "".join(
    rf"(?:{re.escape(prefix)}\p{{IsWhite_Space}}*+)?" for prefix in RESPONSE_PREFIXES
)
_WRAPPING_QUOTES = r'(?s)^"(?:(.*)")?\z'
_PROMPT = (
    'What is the Persian %s "%s" called in English? Answer with the title alone, in title case, and '
    "keep any numbers, season or episode marks and words that are English already.\n"
    "English translation:"
)


def clean_translation(reply: Column | str) -> Column:
    """Extract the title from a response by stripping prefixes, enclosing quotes and surrounding whitespace."""
    title = F.regexp_replace(trim(reply), _RESPONSE_PREFIX_PATTERN, "")
    return trim(F.regexp_replace(title, _WRAPPING_QUOTES, "$1"))


def translation_prompt(title: Column | str, content_type: Column | str) -> Column:
    """Build the translation prompt for a title."""
    type_label = F.when(as_column(content_type) == "movie", "movie").otherwise(
        "TV series"
    )
    return F.format_string(_PROMPT, type_label, title)
