"""Heuristic quality filters: a table of thresholds, compiled into one expression of built-in functions.

The rules follow those published with Gopher (Rae et al., 2021). A document is judged where it lies, in one projection
without a shuffle or a user function, and in time close to linear in its length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.corpus import doc_id, sanitized_text

_BLANK = r"[\x20\x09-\x0D]"
_VISIBLE = r"[^\x20\x09-\x0D]"
_NGRAM_SIZE = 3
_PUNCTUATION = ".,;:!?\"'()"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to a in is that for it was on with be as by this are at from have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par pas au sur avec "
    "el y los se del las por con no una su para es al lo".split()
)

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_letter_words",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A row of the threshold table: ``measure``, or its ratio to the measure ``per``, must lie within the bounds.

    A value on a bound passes. Ratios are compared in whole numbers, so nothing is rounded, and 0 of 0 passes.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if not {self.measure, self.per or self.measure} <= set(METRICS):
            raise ValueError(
                f"The rule {self.name!r} needs measures among {', '.join(METRICS)}"
            )
        if self.least is None and self.most is None:
            raise ValueError(f"The rule {self.name!r} has no bound")

    def broken(self, measures: Column) -> Column:
        """True if a struct of measures lies outside the bounds."""

        def excess(bound: float) -> Column:
            exact = Fraction(bound).limit_denominator()
            whole = measures[self.per] if self.per else 1
            return measures[self.measure] * exact.denominator - whole * exact.numerator

        below = F.lit(False) if self.least is None else excess(self.least) < 0
        return below if self.most is None else below | (excess(self.most) > 0)


# What no corpus wants, whatever its language.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("shouting", "n_capitals", per="word_chars", most=0.3),
    Rule("few_letters", "n_letter_words", per="n_words", least=0.8),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``body``. The optimiser may copy a column's expression into each."""
    return F.transform(F.array(value), body)[0]


def _count_matching(items: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, condition))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur more than once. Sorting puts equal windows side by side."""

    def window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + n] for n in range(_NGRAM_SIZE)), start.cast("string")
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            phrase, before, after = (
                F.substring_index(text, " ", _NGRAM_SIZE)
                for text in (own, F.get(windows, at - 1), F.get(windows, at + 1))
            )
            return phrase.isin(before, after)

        return F.transform(
            F.filter(windows, has_twin),
            lambda text: F.substring_index(text, " ", -1).cast("int"),
        )

    def covered(starts: Column) -> Column:
        own_words = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(_NGRAM_SIZE)
            ),
        )
        return F.aggregate(own_words, F.lit(0), lambda total, some: total + some)

    windows = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), window)
    )
    return F.when(
        F.size(words) > _NGRAM_SIZE,
        _let(F.sort_array(_let(windows, repeated_starts)), covered),
    ).otherwise(0)


def _compute_metrics(text: Column, stop_words: Sequence[str]) -> Column:
    def measured(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letter_words": _count_matching(words, lambda word: word.rlike(r"\pL")),
            "n_stop_words": _count_matching(
                words,
                lambda word: F.btrim(F.lower(word), F.lit(_PUNCTUATION)).isin(
                    *stop_words
                ),
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(rf"^{_BLANK}*+[-*•‣◦▪]")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(rf"(?:\.\.\.|…){_BLANK}*+\z")
            ),
        }
        return F.struct(*(counts[name].cast("long").alias(name) for name in METRICS))

    words = F.regexp_extract_all(text, F.lit(f"{_VISIBLE}++"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_VISIBLE))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), measured)


def compile_rules(
    text: Column,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Turn a threshold table into a struct of a non-null text's ``measures`` and the names of its ``failed_rules``.

    Words are split at ASCII white space and lines at line feeds; only lines with a word count. ``word_chars`` are the
    code points in words, ``n_symbols`` those among ``#*$%&|<>``, and ``n_dup_lines`` the lines equal to an earlier
    one. ``n_repeat_words`` are the words in any window of three that occurs twice or more, the first time included.
    """

    def judged(measures: Column) -> Column:
        names = F.array(
            *(F.when(rule.broken(measures), rule.name) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            measures.alias("measures"), F.array_compact(names).alias("failed_rules")
        )

    return _let(_let(text, lambda bound: _compute_metrics(bound, stop_words)), judged)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return per row ``doc_id``, the measures of its whole ``text``, its ``failed_rules`` and whether it is ``kept``.

    A row is kept if it fails no rule; a tie with a bound passes. A null or empty text has zeros throughout, and a very
    long one is measured whole. Ids may be null or repeated: each row is judged for itself. Other columns are ignored,
    whatever their names, and an empty table gives no rows. The default ``stop_words`` cover four languages; pass those
    of your own, or a table without that rule.
    """
    judged = docs.select(
        doc_id(), compile_rules(sanitized_text(), rules, stop_words).alias("verdict")
    )
    return judged.selectExpr(
        "doc_id",
        "verdict.measures.*",
        "verdict.failed_rules",
        "size(verdict.failed_rules) = 0 AS kept",
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows, with all their columns, that :func:`apply_quality_rules` keeps."""
    return docs.filter(
        F.size(compile_rules(sanitized_text(), rules, stop_words)["failed_rules"]) == 0
    )
