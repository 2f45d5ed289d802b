import html
import random
import re
from collections import Counter, defaultdict
from itertools import batched
from urllib.parse import urlsplit

import pytest

from reelwright.llm.html_extraction import (
    TEMPLATE_NOVELTY,
    article_flags,
    extract_main_text,
    shape_of,
)
from reelwright.llm.html_tokens import tokenize
from reelwright.llm.main_text import Slot, classify_article_slots
from reelwright.llm.queries import page_main_text
from reelwright.llm.wrappers import (
    from_json,
    infer_wrapper,
    build_pattern,
    assign_slot_numbers,
    to_json,
)
from tests.llm.support import count_rows, documents, generate_text, stored

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic sites. The last two have no semantic markup, so only the inferred wrapper can locate the article.
SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav><a href=/>Home</a></nav></header>
        <div id="cookieNotice">We use cookies</div>
        <main><article><header><h1>{title}</h1></header>{body}<aside>{other}</aside><div class="ad-slot">{other}</div>
        <form><label>Mail</label><input></form><section id=comments><article><p>{other}</article></section></article>
        </main><footer>{other}</footer>""",
    "named": """<body class="has-sidebar"><form><div class="layout with-sidebar"><div class="menu">Home</div>
        <div class="post post-{n}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="sidebar"><p>{other}</p></div></div></form>""",
    "bare": """<div class=a><a href=/1>{other}</a></div><div class=b><p>{fixed}</p><p>{fixed}</p></div>
        <div class=c><h2>{title}</h2>{body}<div class=d>Tell your friends about us</div></div>
        <div class=e><div class=f><h4>Ann</h4><p>{other}</p></div>
        <div class=f><h4>Bo</h4><p>{other} too</p></div></div>""",
    "table": """<table><tr><td class=l>{fixed}<td class=m><h2>{title}</h2>{body}
        <td class=r><a href=x>{other}</a></table>""",
}
# Articles that are hard to extract because of class names, links, siblings or nesting depth.
# Every placeholder except {other} is article text.
HARD_ARTICLE_TEMPLATES = {
    "category": '<main><article class="post category-social"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article></main>',
    "wrapped": '<div class="content with-sidebar"><article><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article></div>',
    "misnamed": '<div class="share-story"><h2>{0}</h2><p>{1}<p>{2}<p>{3}</div><div class=widget><p>{other}</div>',
    "lead": "<main><h2>{0}</h2><div class=lead>{1}</div><div class=body><p>{2}</p><p>{3}</p></div></main>",
    "heading": '<article><p>{1}</p><h2 class="section-header">{0}</h2><p>{2}</p><p>{3}</p></article>',
    "code": '<article><h1>{0}</h1><p>{1}</p><pre>{2} <span class="hljs-comment">{3}</span></pre></article>',
    "links": "<article><h1>{0}</h1><p>{1}</p><ul><li><a href=a>{2}</a><li><a href=b>{3}</a></ul></article>",
    "adverts": '<article><h1>{0}</h1><p class="lead social">{1}<p class=ad>{other}<p>{2}<p>{3}</article>',
    "debated": "<article><h1>{0}</h1><p>{1}<div id=comments><p>{other} 1<p>{other} 2<p>{other} 3<p>{other}</div>",
    "sections": "<div><div id=b>{1}</div><div><div><h2>{0}</h2>{2}</div><div><h2>{0}</h2>{3}</div></div></div>",
    **{
        f"deep{depth}": "<article><h1>{0}</h1><div><p>{1}"
        + "<div>" * depth
        + "{2}"
        + "</div>" * depth
        + "<p>{3}</div>"
        for depth in (20, 70, 1500)
    },
}
BOILERPLATE = [
    "<nav><a href=/>Home</a><a href=/news>News</a></nav>",
    "<header><h1>The Site</h1></header>",
    "<div class=x><p>{fixed}</p></div>",
    "<div class=y><a href=/next>{other}</a></div>",
    "<div id=cookie-notice>We use cookies</div>",
    "<div class=t>"
    + "<article><h3><a href=/>More</a></h3><p>{other}</p></article>" * 2
    + "</div>",
    "<aside><p>{other}</p></aside>",
    "<div class=sidebar><h3>Also</h3><p>{other}</p></div>",
    "<div class=z><div><h4>Ann</h4><p>{other}</p></div><div><h4>Bo</h4><p>{other} too</p></div></div>",
]


def generate_site(name: str, seed: int) -> list[tuple[tuple, str]]:
    """Generate ten pages from one article template, with seeded boilerplate that some pages partly omit."""
    rng, pages = random.Random(f"{name}{seed}"), []
    boilerplate_groups = list(batched(rng.sample(BOILERPLATE, 6), 3))
    for n in range(10):
        texts = [
            generate_text(rng.random(), num_words) for num_words in (4, 30, 30, 30)
        ]
        before, after = (
            "".join(part for part in group if rng.random() < 0.9)
            for group in boilerplate_groups
        )
        page = f"{before}{HARD_ARTICLE_TEMPLATES[name]}</article>{after}<footer>Imprint</footer>"
        page = page.format(
            *texts, other=generate_text(rng.random(), 20), fixed=generate_text(seed, 80)
        )
        article = " ".join(
            texts[int(index)]
            for index in re.findall(r"\{(\d)\}", HARD_ARTICLE_TEMPLATES[name])
        )
        pages.append(((n, f"https://{name}{seed}.example/{n}", page), article))
    return pages


def reference_extraction(rows: list[tuple]) -> dict[str, str]:
    """Extract main text per host in a single process, aggregating slot statistics in dictionaries."""
    pages_by_host, extracted = defaultdict(dict), {}
    for _, url, page in rows:
        tokens, blocks = tokenize(page)
        pages_by_host[urlsplit(url).hostname][url] = *shape_of(tokens), list(
            blocks.values()
        )
    for pages in pages_by_host.values():
        shape_counts = Counter(shape for shape, _, _ in pages.values())
        wrapper = infer_wrapper(
            sorted(shape_counts, key=lambda shape: (-shape_counts[shape], shape))[:32]
        )
        slot_numbers, blocks_by_slot, slot_stats = (
            {shape: assign_slot_numbers(wrapper, shape) for shape in shape_counts},
            defaultdict(list),
            {},
        )
        for url, (shape, positions, blocks) in pages.items():
            for position, block in zip(positions, blocks, strict=True):
                blocks_by_slot[slot_numbers[shape][position]].append((url, *block))
        for slot, slot_blocks in blocks_by_slot.items():
            urls, texts, link_chars = zip(*slot_blocks, strict=True)
            chars = sum(map(len, texts))
            slot_stats[slot] = (
                chars,
                sum(map(len, set(texts))) / chars,
                sum(link_chars) / chars,
                len(set(urls)),
                len(texts),
            )
        _, baseline_novelty = max(
            (chars * novelty * (1 - link_density), novelty)
            for chars, novelty, link_density, _, _ in slot_stats.values()
        )
        template_threshold = TEMPLATE_NOVELTY * baseline_novelty
        slots = {
            slot: Slot(
                chars / num_pages,
                novelty,
                link_density,
                num_pages > 1 and novelty > 0.5,
                num_pages > 1 and num_blocks > 2 and novelty < template_threshold,
            )
            for slot, (
                chars,
                novelty,
                link_density,
                num_pages,
                num_blocks,
            ) in slot_stats.items()
        }
        for url, (shape, positions, blocks) in pages.items():
            is_article = classify_article_slots(
                from_json(shape), [slots[slot] for slot in slot_numbers[shape]]
            )
            extracted[url] = " ".join(
                text
                for position, (text, _) in zip(positions, blocks, strict=True)
                if is_article[position]
            )
    return extracted


def make_site_page(site: str, page_id: int) -> tuple[tuple, str]:
    title, paragraphs = generate_text(page_id, 4), [
        generate_text(100 * page_id + i, 30) for i in range(1, 2 + page_id % 4)
    ]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    if page_id % 5 == 0:
        paragraphs += [generate_text(-page_id - 1, 3), generate_text(-page_id - 2, 3)]
        body += f"<ul><li>{paragraphs[-2]}<li>{paragraphs[-1]}</ul>"
    page = SITE_TEMPLATES[site].format(
        n=page_id,
        title=title,
        body=body,
        other=generate_text(9000 + page_id, 20),
        fixed=generate_text(77, 150),
    )
    return (page_id, f"https://{site}.example/{page_id}", page), " ".join(
        [title, *paragraphs]
    )


def infer_wrapper_expression(*pages: str) -> str:
    return from_json(
        infer_wrapper([to_json(build_pattern(tokenize(page).tokens)) for page in pages])
    ).expression()


def test_wrapper_generalizes_mismatches_to_slots_optionals_and_repeats():
    pages = "<h1>A</h1><ul><li>1</ul>", "<h1>B</h1><h2>b</h2><ul><li>1<li>2<li>3</ul>"
    assert (
        infer_wrapper_expression(*pages)
        == "<page><h1>#</>(<h2>#</>)?<ul>(<li>#</>)+</></>"
    )
    pages = "<dl><dt>a<dd>1</dl>", "<dl><dt>a<dd>1<dt>b<dd>2<dd>3</dl>", "<dl></dl>"
    assert infer_wrapper_expression(*pages) == "<page><dl>(<dt>#</>(<dd>#</>)+)*</></>"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a<b>b</B> &amp;lt;&nbsp;\n c&#233;<br>d<p>e", ["ab &lt; cé d", "e"]),
        (
            '<script>x="</p>"</script ><!-- <p>no --><p title="a>b">1 < 2</i></p><style>p{}',
            ["1 < 2"],
        ),
        ("<div>" * 5000 + "deep</div></div>end", ["deep", "end"]),
        ('text<a href="never closed', ["text"]),
    ],
    ids=["inline", "raw", "deep", "cut"],
)
def test_tokenizes_malformed_html(page, blocks):
    assert [text for text, _ in tokenize(page).blocks.values()] == blocks


@pytest.mark.parametrize("max_shapes", [32, 1])
def test_extracts_articles_from_all_sites_including_unseen_shapes(spark, max_shapes):
    pages = [make_site_page(site, n) for site in SITE_TEMPLATES for n in range(12)]
    result_df = extract_main_text(
        documents(spark, [row for row, _ in pages], PAGES_SCHEMA), max_shapes
    )
    assert {row.url: row.text for row in result_df.collect()} == {
        row[1]: text for row, text in pages
    }


def test_hard_articles_are_fully_extracted_and_match_reference(spark):
    pages = [
        page
        for name in HARD_ARTICLE_TEMPLATES
        for seed in range(3)
        for page in generate_site(name, seed)
    ]
    rows = [row for row, _ in pages]
    actual = {
        row.url: row.text
        for row in extract_main_text(documents(spark, rows, PAGES_SCHEMA)).collect()
    }
    assert actual == {row[1]: text for row, text in pages} == reference_extraction(rows)


def test_article_flags_per_page_do_not_grow_with_host_size(spark):
    def make_page(page_id: int) -> str:
        shared_div_id = "".join("abcdefghij"[int(digit)] for digit in str(page_id // 2))
        return f"<article><h1>{generate_text(page_id, 3)}</h1><div id={shared_div_id}><p>{generate_text(page_id, 20)}</div></article>"

    flags_df = article_flags(
        documents(
            spark,
            [(n, "http://one.example", make_page(n)) for n in range(2000)],
            PAGES_SCHEMA,
        )
    )
    assert count_rows(flags_df.selectExpr("string(kept)"), "*") == {
        ("[true, true]",): 1000
    }


def test_extracts_minority_layout_when_host_exceeds_max_shapes(spark):
    pages = [make_site_page("bare", n) for n in range(12)]
    for n in range(100, 500):
        (_, url, page), text = make_site_page("table", n)
        pages += [((n, url, f"{page}<div class={'x' * (1 + n % 40)}></div>"), text)]
    rows = [(n, f"https://mixed.example/{n}", page) for (n, _, page), _ in pages]
    shape_counts = Counter(
        to_json(build_pattern(tokenize(page).tokens)) for _, _, page in rows
    )
    assert not any("div.c" in shape for shape, _ in shape_counts.most_common(40))
    result_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    assert {row.page_id: row.text for row in result_df.collect()} == {
        row[0]: text for row, text in pages
    }


def test_static_sidebar_is_not_extracted_when_article_is_missing(spark):
    rows = [make_site_page("bare", n)[0] for n in range(12)]
    rows.append(
        (12, "https://bare.example/12", rows[0][2].partition("<div class=c>")[0])
    )
    assert (
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
        .filter("page_id = 12")
        .first()
        .text
        == ""
    )


def test_handles_edge_case_pages(spark):
    (_, _, page), text = make_site_page("semantic", 3)
    paragraphs = [generate_text(n, 20) for n in range(10_000)]
    cases = [
        ((1, None, None), ""),
        ((2, "not a url", ""), ""),
        ((None, None, "plain &quot;text&quot;"), 'plain "text"'),
        ((3, "http://menu.example", "<nav>only a menu</nav>"), ""),
        (
            (4, "http://long.example", "<p>".join(["<article>", *paragraphs])),
            " ".join(paragraphs),
        ),
        ((5, "http://deep.example", "<div>" * 5000 + "deep"), "deep"),
        *[((6, "http://copies.example", page), text)] * 5,
    ]
    result_df = extract_main_text(
        documents(spark, [row for row, _ in cases], PAGES_SCHEMA)
    )
    assert count_rows(result_df, "*") == Counter(
        (*row[:2], text) for row, text in cases
    )
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_query_returns_text_of_each_article_element(spark, sample_dir):
    expected = Counter()
    for page_id, url, page in stored(sample_dir, "pages", "page_id", "url", "html"):
        article = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert count_rows(page_main_text(spark, sample_dir), "*") == expected
