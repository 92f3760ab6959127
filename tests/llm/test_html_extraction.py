"""Tests that HTML extraction recovers the exact article text. All pages are synthetic."""

import re
from html import unescape
from random import Random

import pytest

from kerbside.llm import queries
from kerbside.llm.html_extraction import extract_main_text
from kerbside.llm.html_tokens import ROOT, parse_page
from kerbside.llm.page_slots import (
    EquivalenceClassMember,
    Template,
    main_text,
    build_template,
)
from tests.builders import make_df
from tests.comparison import records, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    generate_random_text,
    preserves_clashing_columns,
    with_clashing_columns,
)

PAGES_DDL = "page_id BIGINT, url STRING, html STRING"
TERMS_BOILERPLATE = (
    "All rights to this text stay with its makers, who ask you to read these long terms. "
    * 9
)

# Only the first layout uses semantic markup to distinguish content from boilerplate.
LAYOUTS = {
    "semantic": """<header><h1><a href="/">Site</a></h1></header><nav>{links}</nav>
        <div class="cookieBar">{aside}</div><main><article><header><h1>{title}</h1>
        <p class="byline">{aside}</p></header><div class="body">{head}<div class="ad-slot">{aside}
        </div>{tail}</div></article><section id="comments">{comments}</section></main>
        <aside>{aside}</aside><footer>{terms}</footer>""",
    "opaque": """<div class="x1">{links}</div><div class="x2"><div class="x3"><p>{terms}</p>
        <p>{aside}</p></div><div class="x4"><h1>{title}</h1>{head}<p>Tell a friend about us.</p>
        <div class="x5">{aside}</div>{tail}</div><div class="x6">{comments}</div></div>""",
    "untitled": """<div id="a">{terms}</div><div id="b">{head}{tail}</div>
        <div id="c">{comments}</div>""",
    "table": """<form><table><tr><td colspan=2 class=top>Site<tr><td class=l>{links}<td class=m>
        <h1>{title}</h1>{head}{tail}<td class=r>{aside}<tr><td class=end>{terms}</table></form>""",
}


def page(rng: Random, layout: str, paragraphs: list[str]) -> tuple[str, str]:
    title = generate_random_text(rng, 5)
    blocks = [f"<p>{text}</p>" for text in paragraphs]
    comment_template = '<div class="k"><div class="n">{}</div><p>{}</p></div>'
    html = LAYOUTS[layout].format(
        title=title,
        head=blocks[0],
        tail="".join(blocks[1:]),
        terms=TERMS_BOILERPLATE,
        aside=generate_random_text(rng, 9),
        links="".join(
            f'<a href="/{n}">{generate_random_text(rng, 2)}</a> ' for n in range(6)
        ),
        comments="".join(
            comment_template.format(
                generate_random_text(rng, 2), generate_random_text(rng, 40)
            )
            for _ in range(rng.randrange(9))
        ),
    )
    return html, "\n".join([title] * ("{title}" in LAYOUTS[layout]) + paragraphs)


def test_extracts_article_text_from_every_layout(spark):
    rng, rows, expected = Random(1), [], []
    shared_paragraphs = [generate_random_text(rng, 30), generate_random_text(rng, 30)]
    for layout in LAYOUTS:
        for i in range(12):
            unique_paragraphs = [
                generate_random_text(rng, rng.randint(20, 60))
                for _ in range(rng.randint(1, 5))
            ]
            html, text = page(
                rng, layout, unique_paragraphs + shared_paragraphs * (i % 3 > 0)
            )
            rows.append((len(rows), f"https://user@{layout}.Example.org:80/{i}", html))
            expected.append((len(expected), text))
    minimal_html = "<article><p>Only this.</p></article><footer>Not this.</footer>"
    edge_cases = [(None, minimal_html), ("", None), ("::", "")]
    edge_cases += [
        (f"//same.example/{n}", f"{minimal_html}<nav>{n}</nav>") for n in range(4)
    ]
    rows += [(100 + n, *row) for n, row in enumerate(edge_cases)] + rows[:1]
    expected += [
        (100 + n, "Only this." if html else "")
        for n, (_, html) in enumerate(edge_cases)
    ]

    result = extract_main_text(
        with_clashing_columns(make_df(spark, rows, PAGES_DDL))
    ).toArrow()
    assert to_sorted_tuples(result, "page_id", "text") == sorted(
        expected + expected[:1]
    )
    assert preserves_clashing_columns(records(result))


def test_article_text_shared_across_a_host_is_not_treated_as_boilerplate(spark):
    rng, notice = Random(2), "Tell a friend about us."

    def make_paragraphs(n_paragraphs: int) -> list[str]:
        return [generate_random_text(rng, 30) for _ in range(n_paragraphs)]

    quote = make_paragraphs(1)
    base_revision = make_paragraphs(6)
    articles_by_host = {
        "few-quote-alike": [make_paragraphs(3 + i) + quote for i in range(3)],
        "revisions": [base_revision + make_paragraphs(1) for _ in range(12)],
        "many-with-notice": [[*make_paragraphs(2 + i % 3), notice] for i in range(12)],
    }
    rows, expected = [], []
    for host, articles in articles_by_host.items():
        for title, *paragraphs in articles:
            html = f"<div>{TERMS_BOILERPLATE}</div><article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}"
            rows.append((len(rows), f"https://{host}.example/{len(rows)}", html))
            expected.append(
                "\n".join(text for text in (title, *paragraphs) if text != notice)
            )
    result_df = extract_main_text(make_df(spark, rows, PAGES_DDL))
    assert to_sorted_tuples(result_df, "page_id", "text") == list(enumerate(expected))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("no  markup &amp; 1 < 2&#33;", "no markup & 1 < 2!"),
        (
            "<P>a<B>b</b>\n\tc<br>d<p title='>'>e<!-- <p>f --><script>'</p>g'</script>",
            "ab c\nd\ne",
        ),
        (
            "<p>a <span hidden>b</span><a href=/x/>link</a> c<button>d</button>",
            "a link c",
        ),
        (
            "<p>text<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            "text\none\ntwo\na\nb",
        ),
        ("<p>text</p><ul><li><a href=a>one</a><li><a href=b>two</a></ul>", "text"),
        (
            "<div class='has-sidebar'><h1>Title</h1><p>text<div class=sidebar>no",
            "Title\ntext",
        ),
        (
            "<div class='sidebar-left'><h1>Title</h1><p>text<div id=sidebar>no",
            "Title\ntext",
        ),
        (
            "<div class='post tag-social'><p>text</p></div><div class=social>no</div>",
            "text",
        ),
        ("<div>one long part</div><h2>so</h2><div>two</div>", "one long part\nso\ntwo"),
        (
            "<section id=a><p>one long part</section><section id=b><p>two",
            "one long part\ntwo",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("</div></p><p>cut <a href='", "cut"),
        pytest.param("<div>" * 20_000 + "deep" + "<b " * 20_000, "deep", id="deep"),
        pytest.param("<p>long" * 30_000, "\n".join(["long"] * 30_000), id="long"),
    ],
)
def test_falls_back_to_page_structure_without_template(html, text):
    assert main_text(parse_page(html), Template()) == text


def test_template_excludes_text_only_and_non_nesting_equivalence_classes():
    def make_member(
        token: int, parent: int, tag: str | None, class_id: int
    ) -> EquivalenceClassMember:
        return EquivalenceClassMember(
            token, parent, tag, class_id, pages=4, occurrences=4, prose=8
        )

    root_class = [
        make_member(ROOT, ROOT, "body", 1),
        make_member(1, ROOT, "div", 1),
        make_member(2, 1, None, 1),
    ]
    optional = make_member(3, ROOT, "div", 2)
    text_only = make_member(4, 3, None, 3)
    non_nesting = [
        make_member(5, 1, "p", 4),
        make_member(6, 3, "p", 4),
        make_member(7, 5, None, 1),
    ]
    template = build_template([*root_class, optional, text_only, *non_nesting])
    assert (template.fixed, template.slots) == ({2}, {ROOT: 2, 1: 0, 3: 2})


def test_query_extracts_article_text_from_every_sample_page(spark, sample_folder):
    def extract_article(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    pages = to_sorted_tuples(
        run_sql(sample_folder, "SELECT page_id, url, html FROM pages")
    )
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert to_sorted_tuples(queries.page_main_text(spark, sample_folder)) == expected


def test_empty_input_returns_no_rows(spark):
    assert records(extract_main_text(make_df(spark, [], PAGES_DDL))) == []
