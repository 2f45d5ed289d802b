"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Each page is reduced to its layout (``shape``), and a host's most frequent layouts are aligned to build its wrapper.
Every layout is then aligned with the wrapper to assign its text blocks to slots; a slot missing from the wrapper is
identified by its label path. Spark computes each slot's novelty (fraction of distinct text) across all pages and joins
these statistics to the layouts, so :mod:`reelwright.llm.main_text` classifies the article slots once per layout.
Only one flag per slot is joined back to each page.
"""

from functools import lru_cache
from itertools import starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.corpus import text_udf, sanitized_text
from reelwright.llm.html_tokens import TEXT, tokenize
from reelwright.llm.main_text import Slot, classify_article_slots
from reelwright.llm.wrappers import (
    from_json,
    infer_wrapper,
    build_pattern,
    assign_slot_numbers,
    to_json,
)
from reelwright.operators.keyed import lookup, top_per_key
from reelwright.runtime.staging import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_LAYOUT_KEYS = ["host", "shape_id"]
_SLICE_BYTES = 1 << 23
# A slot is template text if its novelty is below this fraction of the novelty of the host's most content-rich slot.
TEMPLATE_NOVELTY = 0.4


def shape_of(tokens: tuple[str, ...]) -> tuple[str, list[int]]:
    """Return a page's layout as JSON and the slot index of each text block."""
    pattern = build_pattern(tokens)
    slots = (node for node, _ in pattern.walk() if node.label == TEXT)
    assignments = sorted(
        (position, slot_index)
        for slot_index, slot in enumerate(slots)
        for position in slot.tokens
    )
    return to_json(pattern), [slot_index for _, slot_index in assignments]


def _parse_html_batch(htmls: pa.Array) -> pa.Array:
    cached_shape_of = lru_cache(maxsize=1024)(shape_of)
    records = []
    for tokens, blocks in map(tokenize, htmls.to_pylist()):
        records.append(
            (
                *cached_shape_of(tokens),
                *([block[i] for block in blocks.values()] for i in (0, 1)),
            )
        )
    int_list_type = pa.list_(pa.int32())
    fields = {
        "shape": pa.string(),
        "places": int_list_type,
        "texts": pa.list_(pa.string()),
        "linked": int_list_type,
    }
    return pa.array(records, pa.struct(fields))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``host``, ``shape``, ``texts``, slot indices (``places``) and link text lengths (``linked``)."""
    host = F.coalesce(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1)),
        F.lit(""),
    ).alias("host")
    id_cols = F.col("page_id").cast("long").alias("page_id"), F.col("url").cast(
        "string"
    ).alias("url")
    schema = "shape string, places array<int>, texts array<string>, linked array<int>"
    parsed = pages.select(
        *id_cols,
        host,
        text_udf(_parse_html_batch, schema, _SLICE_BYTES)(sanitized_text("html")).alias(
            "outline"
        ),
    )
    return parsed.select(
        "page_id",
        "url",
        "host",
        F.xxhash64("outline.shape").alias("shape_id"),
        "outline.*",
    )


def _collect_ordered(order_by: str, value: Column | str) -> Column:
    return F.sort_array(
        F.collect_list(F.named_struct(F.lit("at"), order_by, F.lit("value"), value))
    )["value"]


def _infer_host_wrappers(layouts: DataFrame, max_shapes: int) -> DataFrame:
    def infer_batch(layout_lists: pa.Array) -> pa.Array:
        return pa.array(
            [infer_wrapper(host_layouts.as_py()) for host_layouts in layout_lists],
            pa.string(),
        )

    top_layouts = top_per_key(layouts, ["host"], [F.desc("count"), "shape"], max_shapes)
    layouts_by_host = top_layouts.groupBy("host").agg(
        _collect_ordered("rank", "shape").alias("shapes")
    )
    return layouts_by_host.select(
        "host", F.arrow_udf(infer_batch, "string")("shapes").alias("wrapper")
    )


def infer_wrappers(pages: DataFrame, max_shapes: int = 32) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` by aligning its ``max_shapes`` most frequent layouts."""
    return _infer_host_wrappers(
        _parse_pages(pages).groupBy("host", "shape").count(), max_shapes
    )


def _with_slots(layouts: DataFrame, max_shapes: int) -> DataFrame:
    """Align each layout with its host's wrapper and add the slot numbers as ``slots``."""

    def assign_slots(wrappers: pa.Array, layout_batch: pa.Array) -> pa.Array:
        slots = [
            assign_slot_numbers(wrapper.as_py(), layout.as_py())
            for wrapper, layout in zip(wrappers, layout_batch, strict=True)
        ]
        return pa.array(slots, pa.list_(pa.int64()))

    with_wrappers = lookup(layouts, _infer_host_wrappers(layouts, max_shapes), ["host"])
    return with_wrappers.withColumn(
        "slots", F.arrow_udf(assign_slots, "array<long>")("wrapper", "shape")
    ).drop("wrapper")


def _slot_statistics(parsed_pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Aggregate the :class:`Slot` statistics (``figures``) for each ``host`` and ``slot`` across all pages."""
    blocks = lookup(parsed_pages, layouts.select(*_LAYOUT_KEYS, "slots"), _LAYOUT_KEYS)
    blocks = blocks.withColumn(
        "slot", F.transform("places", lambda slot_index: F.get("slots", slot_index))
    )
    by_text = blocks.select(
        "host", F.inline(F.arrays_zip("slot", "hashes", "chars", "linked"))
    )
    by_text = by_text.groupBy("host", "slot", "hashes", "chars").agg(
        F.count("*").alias("texts"), F.sum("linked")
    )
    slot_totals = by_text.groupBy("host", "slot").agg(
        F.sum("texts").alias("texts"),
        F.sum(F.col("texts") * F.col("chars")).alias("all_chars"),
        F.sum("chars").alias("distinct_chars"),
        F.sum("sum(linked)").alias("linked_chars"),
    )
    page_counts = (
        layouts.select("host", "count", F.explode("slots").alias("slot"))
        .groupBy("host", "slot")
        .sum("count")
    )
    slots = slot_totals.join(
        page_counts.toDF("host", "slot", "pages"), ["host", "slot"]
    ).selectExpr(
        "*",
        "distinct_chars / all_chars AS novelty",
        "linked_chars / all_chars AS linked",
    )
    slots = materialize(slots, "slots")
    baseline_novelty = slots.groupBy("host").agg(
        F.expr("max(struct(distinct_chars * (1 - linked), novelty)).novelty AS usual")
    )
    stats_sql = f"""struct(all_chars / pages AS chars, novelty, linked, pages > 1 AND novelty > 0.5 AS varies,
        pages > 1 AND texts > 2 AND novelty < {TEMPLATE_NOVELTY} * usual AS recurs) AS figures"""
    return lookup(slots, baseline_novelty, ["host"]).selectExpr(
        "host", "slot", stats_sql
    )


def article_flags(pages: DataFrame, max_shapes: int = 32) -> DataFrame:
    """Return a boolean array ``kept`` for each ``host`` and ``shape_id``, marking the slots in the article."""

    def classify_batch(layout_batch: pa.Array, stats_batch: pa.Array) -> pa.Array:
        slot_lists = (
            list(starmap(Slot, map(dict.values, stats.as_py() or [])))
            for stats in stats_batch
        )
        flags = [
            classify_article_slots(from_json(layout.as_py()), slots)
            for layout, slots in zip(layout_batch, slot_lists, strict=True)
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    text_exprs = (
        "transform(texts, text -> xxhash64(text)) AS hashes",
        "transform(texts, text -> length(text)) AS chars",
    )
    parsed_pages = materialize(
        _parse_pages(pages).selectExpr(
            *_LAYOUT_KEYS, "shape", "places", "linked", *text_exprs
        ),
        "outlines",
    )
    layouts = materialize(
        _with_slots(parsed_pages.groupBy(*_LAYOUT_KEYS, "shape").count(), max_shapes),
        "shapes",
    )
    layout_slots = layouts.select(
        *_LAYOUT_KEYS, F.posexplode("slots").alias("place", "slot")
    )
    layout_slots = lookup(
        layout_slots, _slot_statistics(parsed_pages, layouts), ["host", "slot"]
    )
    with_stats = layouts.join(
        layout_slots.groupBy(*_LAYOUT_KEYS).agg(
            _collect_ordered("place", "figures").alias("all")
        ),
        _LAYOUT_KEYS,
        "left",
    )
    flags_col = F.arrow_udf(classify_batch, "array<boolean>")("shape", "all").alias(
        "kept"
    )
    return materialize(with_stats.select(*_LAYOUT_KEYS, flags_col), "article-flags")


def extract_main_text(pages: DataFrame, max_shapes: int = 32) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with no limit on ``html`` depth or length.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments, and keeps the headline.
    Text blocks are joined with single spaces. Null or empty HTML, or a page with no article, yields an empty string.
    When two elements have the same amount of novel text, the article search follows the first; equally frequent layouts
    are selected for the wrapper in alphabetical order. Pages whose ``url`` is null or has no host share one wrapper,
    and a host's only page is classified from its own content. IDs may be null, duplicate pages yield identical text,
    other columns are ignored, and empty input returns no rows.
    """
    flagged = lookup(
        _parse_pages(pages), article_flags(pages, max_shapes), _LAYOUT_KEYS
    )
    return flagged.selectExpr(
        "page_id",
        "url",
        "array_join(filter(texts, (_, at) -> kept[places[at]]), ' ') AS text",
    )
