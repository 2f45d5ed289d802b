"""Text utilities. Whitespace always means Unicode whitespace, and lengths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"

# Missing-value placeholders used by the services and by CSV exports, respectively.
MISSING_MARKERS = ("", "null", "None", "NAN")
NAN_MARKERS = ("nan", "NAN")

# Maps Arabic letter forms to Persian, and Persian and Arabic-Indic digits to ASCII.
_CHAR_NORMALIZATION_MAP = {
    "\N{ARABIC LETTER YEH}": "\N{ARABIC LETTER FARSI YEH}",
    "\N{ARABIC LETTER ALEF MAKSURA}": "\N{ARABIC LETTER FARSI YEH}",
    "\N{ARABIC LETTER KAF}": "\N{ARABIC LETTER KEHEH}",
    **{
        chr(zero + digit): str(digit)
        for zero in (0x06F0, 0x0660)
        for digit in range(10)
    },
}
# These characters only affect how a word is rendered.
_SHAPING_MARKS = "\N{ZERO WIDTH NON-JOINER}\N{ARABIC TATWEEL}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_key(text: Column | str) -> Column:
    """Normalize a title for comparison by trimming and lowercasing it."""
    return F.lower(trim(text))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{_SPACE}+", " ")


def tokens(text: Column | str, min_length: int = 1) -> Column:
    """Split on whitespace and return the tokens with at least ``min_length`` code points, in order."""
    return F.regexp_extract_all(text, F.lit(f"{_NOT_SPACE}{{{min_length},}}+"), 0)


def words(text: Column | str, min_length: int = 1) -> Column:
    """Return the distinct tokens of a string."""
    return F.array_distinct(tokens(text, min_length))


def null_if_in(text: Column | str, markers: tuple[str, ...]) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*markers), text)


def is_present(text: Column | str, markers: tuple[str, ...] = NAN_MARKERS) -> Column:
    """Check that the text is not null, blank or one of ``markers``. Never returns null."""
    return F.coalesce(
        (trim(text) != "") & ~as_column(text).isin(*markers), F.lit(False)
    )


def clean_value(text: Column | str) -> Column:
    """Replace the services' missing-value placeholders with null."""
    return null_if_in(text, MISSING_MARKERS)


def clean_title(text: Column | str) -> Column:
    """Trim a string, returning null if the result is 'nan' or 'NAN'."""
    return null_if_in(trim(text), NAN_MARKERS)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def fold_persian(text: Column | str) -> Column:
    """Normalize case, letter forms and digits, and remove spacing, so Persian spelling variants compare equal."""
    source_chars = "".join(_CHAR_NORMALIZATION_MAP) + _SHAPING_MARKS + WHITESPACE
    return F.translate(
        F.lower(text), source_chars, "".join(_CHAR_NORMALIZATION_MAP.values())
    )


def format_named_list(items: Column | str, name_field: str, key_field: str) -> Column:
    """Format an array of structs as 'name (key); name (key)', skipping null elements."""

    def format_item(item: Column) -> Column:
        return F.when(
            item.isNotNull(),
            F.concat_ws("", item[name_field], F.lit(" ("), item[key_field], F.lit(")")),
        )

    return F.array_join(F.transform(items, format_item), "; ")
