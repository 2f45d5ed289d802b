"""Title similarity metrics, on a scale from 0 to 1."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwright.functions.text import as_column, words

# Similarity assigned when one title is a proper substring of the other.
CONTAINMENT_SIMILARITY = 0.8
# Title search ignores words shorter than this.
MIN_SEARCH_WORD_LENGTH = 3


@dataclass(frozen=True)
class Threshold:
    """A similarity threshold that matches must exceed or, if ``inclusive``, at least equal."""

    value: float = 0.7
    inclusive: bool = False

    def __post_init__(self):
        if self.admits(0.0) or self.value > 1:
            raise ValueError(
                "A similarity threshold must shut out unrelated titles and be at most 1"
            )

    def admits(self, similarity: Column | float) -> Column | bool:
        """Check whether a similarity, given as a number or a column, passes the threshold."""
        return similarity >= self.value if self.inclusive else similarity > self.value


def jaccard_similarity(left_words: Column, right_words: Column) -> Column:
    """Compute the Jaccard similarity of two word arrays; 0 if both are empty."""
    intersection_size = F.size(F.array_intersect(left_words, right_words))
    return intersection_size / F.greatest(
        F.size(F.array_union(left_words, right_words)), F.lit(1)
    )


def key_similarity(
    left: Column | str, right: Column | str, word_length: int = MIN_SEARCH_WORD_LENGTH
) -> Column:
    """Compare two title keys: 1 if equal, 0.8 if one contains the other, else the Jaccard similarity of their words.

    Returns 0 if either key is null or empty.
    """
    left, right = as_column(left), as_column(right)
    similarity = (
        F.when(left == right, 1.0)
        .when(left.contains(right) | right.contains(left), CONTAINMENT_SIMILARITY)
        .otherwise(
            jaccard_similarity(words(left, word_length), words(right, word_length))
        )
    )
    return F.when((left != "") & (right != ""), similarity).otherwise(0.0)
