"""Tests for HTML table parsing on malformed and edge-case markup. All pages are synthetic."""

import time
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenledger.operators.html_tables import TableSelector, extract_table, table_rows
from tests.support import create_df, collect_rows

SINGLE_CELL_SELECTOR = TableSelector("data", width=1)


@pytest.mark.parametrize(
    ("body", "texts"),
    [
        ("<tr><td>Dub <b>letní</b>&nbsp;</td></tr>", ["Dubletní"]),
        ("<TR><TD>a <!-- <td>no</td> --> b</TD></TR>", ["ab"]),
        (
            "<tr><td>&lt;b&gt; &amp;amp; L&iacute;pa &#225;</td></tr>",
            ["<b> &amp; Lípa á"],
        ),
        ("<tr><td>a<td>b</tr><tr><td><i>c</td>d</tr>", ["ab", "c"]),
        ("<tr><td>a<br>b<input value='x>y'>c</span>d</td></tr>", ["abcd"]),
        ("<tr><td>1 < 2</td></tr><tr><th>head</th></tr>", ["1 < 2"]),
        (
            "<tr><td>a<table><tr><td>b</td></tr></table></td></tr><tr><td>c</td></tr>",
            ["ab", "b", "c"],
        ),
        ("<tr><td>a<script>x = '</td>'</script>b</td></tr>", ["ab"]),
        ("<tr><td/>a</tr>", [""]),
        ("<tr><td>a</div>b</td></tr><tr><td>c</td></tr>", ["a"]),
    ],
)
def test_cell_text(body, texts):
    page = f'<div><table class="data-nav"><tr><td>decoy</td></tr></table><table CLASS="x data">{body}</table></div>'
    assert [cells[0][0] for cells in table_rows(page, SINGLE_CELL_SELECTOR)] == texts


def test_extracts_first_link_with_href():
    page = "<table class=data><tr><td><a name=top>a</a><A HREF='?ID=1&amp;b=2'>b</A><a href=x>c</a>"
    assert table_rows(page, SINGLE_CELL_SELECTOR) == [[("abc", "?ID=1&b=2")]]


@pytest.mark.parametrize(
    "junk", ["<a ", "<a x='", "<!--", "<script>", "<b>", "</b>", "<b></i>", "<tr>"]
)
def test_malformed_markup_parses_in_linear_time(junk):
    start_time = time.process_time()
    assert table_rows(
        "<table class=data><tr><td>a</td></tr>" + junk * 50_000, SINGLE_CELL_SELECTOR
    ) == [[("a", None)]]
    assert time.process_time() - start_time < 10


class HtmlTreeParser(HTMLParser):
    """Parse HTML into a tree of (tag, attributes, children) tuples using the standard library parser."""

    def __init__(self, html: str):
        super().__init__()
        self.root = ("", {}, [])
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = (tag, dict(attrs), [])
        self.path[-1][2].append(element)
        if tag not in ("br", "input"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [depth for depth, element in enumerate(self.path) if element[0] == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1][2].append(("#text", {"text": data.strip()}, []))


def iter_descendants(elements: list, tag: str):
    for element in elements:
        for child in element[2]:
            if child[0] == tag:
                yield child
            yield from iter_descendants([child], tag)


def extract_reference_rows(html: str, selector: TableSelector) -> list:
    scope = [HtmlTreeParser(html).root]
    if selector.form_name:
        scope = [
            form
            for form in iter_descendants(scope, "form")
            if form[1].get("name") == selector.form_name
        ][:1]
    scope = [
        table
        for table in iter_descendants(scope, "table")
        if "data" in table[1].get("class", "").split()
    ][:1]
    if selector.prefer_body:
        scope = list(iter_descendants(scope, "tbody"))[:1] or scope

    def parse_cell(cell):
        links = (
            link[1]["href"]
            for link in iter_descendants([cell], "a")
            if "href" in link[1]
        )
        return "".join(
            text[1]["text"] for text in iter_descendants([cell], "#text")
        ), next(links, None)

    rows = (
        [parse_cell(cell) for cell in iter_descendants([row], "td")]
        for row in iter_descendants(scope, "tr")
    )
    return [cells[: selector.width] for cells in rows if len(cells) >= selector.width]


HTML_FRAGMENTS = [
    *(
        "<tr><td>",
        "</td><td>",
        "<tr>",
        "</tr>",
        "<TD class='n'>",
        "</td>",
        "<td />",
        "<tbody>",
        "</tbody>",
    ),
    *(
        "<table>",
        '<table class="a data">',
        "</table>",
        "<form name=f>",
        "<form name='g'>",
        "</form>",
        "<b>",
        "</b>",
    ),
    *(
        '<a href="?ID=1&amp;x">',
        "<a href=/p/>",
        "<a name=n>",
        "</a>",
        "<br>",
        '<input value=">">',
        "<!-- <td> -->",
    ),
    *("dub", " ", "&nbsp;", " L&iacute;pa\n"),
]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=40),
    st.integers(1, 2),
    st.booleans(),
)
def test_table_rows_match_reference_parser(pieces, width, in_form):
    page = (
        "<form name=f>" + pieces[0] + "<table class=data><tr><td>" + "".join(pieces[1:])
    )
    selector = TableSelector(
        "data", width, "f" if in_form else None, prefer_body=in_form
    )
    assert table_rows(page, selector) == extract_reference_rows(page, selector)


def test_extract_table_keeps_pages_without_a_table(spark):
    pages_df = create_df(
        spark,
        "html string, id int",
        [("<table class=data><tr><td>a", 1), ("<p>Error", 2), (None, 3)],
    )
    assert dict(collect_rows(extract_table(pages_df, SINGLE_CELL_SELECTOR))) == {
        1: [[{"text": "a", "href": None}]],
        2: [],
        3: [],
    }
