"""Test HTML text extraction on synthetic pages, many of them deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortloom.llm.html_text import extract_text, render_page
from cohortloom.llm.queries import page_texts
from tests.compare import assert_rows
from tests.llm import corpora

PAGES = {
    "spacing": (
        "<h1>A</h1><div>b\n <i>c</i>d</div><div>e<br>f</div><p>g",
        "A\n\nb cd\ne\nf\n\ng",
    ),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div></p>d", "a\n\nb\n\nc\n\nd"),
    "entities": (
        "a&nbsp;&lt;b&gt; &copy &#x41;&#0000000066; 1 < 2",
        "a <b> © AB 1 < 2",
    ),
    "markup in odd places": (
        '<!DOCTYPE x><script>"</p>"</script><!-- <p>x --><a title="a>b">a</a><style>p{}</style>b',
        "ab",
    ),
    "hidden": (
        '<p hidden>x<p>a<span style="DISPLAY: none !important">x<b>x</b></span><template><p>x'
        "</template><noscript>x</noscript><dialog>x</dialog>b",
        "a\n\nb",
    ),
    "style sheet": (
        '<p class="tab">x<p class="on tab">a<p id=ad class="on tab">x<p class=Tab>b<style>'
        "@import 'a'; .tab.on{display:block} /* p{display:none} */ P.tab, #ad{DISPLAY:none}",
        "a\n\nb",
    ),
    "cascade": (
        "<style>i{display:none}i{display:inline} b{display:none!important}#b{display:inline}"
        "u{display:none}</style><i>a</i><b id=b>x</b><u style=display:inline>b</u><u>x</u>",
        "ab",
    ),
    "doubtful rules hide nothing": (
        "<style media=print>p{display:none}</style><template><style>p{display:none}</style>"
        "</template><style>@media print{a{top:0}p{display:none}} nav p,p:empty,:is(a,p,b),.m"
        "{display:none} .open .m{display:block}</style><p>a<div class=open><p class=m>b",
        "a\n\nb",
    ),
    "visible again": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b>',
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x<p>x</details><details open>b</details>",
        "a\nb",
    ),
    "lists": (
        "<ol start=9><li>a<ul><li>b<br>c<li></ul><li>d<li value=3>e</ol><dl><dt>f<dd>g<dt>h</dl>",
        "9. a\n   - b\n     c\n10. d\n3. e\n\nf\n  g\nh",
    ),
    "preformatted": (
        "<pre>\r\n  a &amp;\n\n<b>\tb</b></pre><blockquote>c",
        "  a &\n\n\tb\n\n  c",
    ),
    "table": (
        "<table><caption>T<tr><th>name<th>n<tr><td>日本<td>1<tr><td>a<br>b<td>22</table>c",
        "T\nname  n\n日本  1\na     22\nb\n\nc",
    ),
    "spans": (
        "<table>stray<td rowspan=2>aa<td colspan=2>wide cell<tr><td>b<td>c<tr><td><td>ddd<td>e",
        "stray\naa  wide cell\n    b    c\n    ddd  e",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e",
        "a  b  c  e\n   d",
    ),
    "layout table": ("<table><tr><td>menu<td><p>a<p>b</table>", "menu\n\na\n\nb"),
    "self-closing": ("<svg><path hidden/><text>a</text></svg><script/><div/>b", "a\nb"),
    "cut off": ('a<a href="x', "a"),
}


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    html, expected_text = PAGES[name]
    assert render_page(html) == (None, expected_text)


TAGS = "p div b a li ul ol table tr td caption tbody h1 pre br dd select option svg".split()


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(TAGS)), max_size=40
    )
)
def test_tag_soup_preserves_all_words(tags):
    html = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    actual = [word for word in render_page(html)[1].split() if word.startswith("w")]
    assert sorted(actual) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "unit", ["<div>w ", "<table><td>w ", "<ul><li>w ", "<td>w ", "w < "]
)
def test_deeply_nested_and_wide_markup_preserves_all_words(unit):
    assert render_page("<table>" + unit * 2000)[1].count("w") == 2000


@pytest.mark.parametrize("unit", ["<a ", "<!--", '<a b="', "<", "&#9", "9", "="])
def test_unterminated_markup_parses_in_linear_time(unit):
    start = time.process_time()
    render_page("&#" + unit * 200_000)
    assert time.process_time() - start < 5


@pytest.mark.parametrize("unit", ["{", "}", "/*", "(", "[", "; ", " ", "a,"])
def test_malformed_css_parses_in_linear_time(unit):
    start = time.process_time()
    assert render_page(f"<style>{unit * 100_000}b{{display:none}}</style>w")[1] == "w"
    assert time.process_time() - start < 5


def test_extract_text_preserves_other_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp;\nB</title>c"),
        (3, "d"),
        (3, "d"),
    ]
    pages = corpora.create_docs_df(spark, rows).withColumnRenamed("text", "html")
    result = extract_text(corpora.add_colliding_columns(pages, "text", "title"))
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A & B", "c"),
        (3, None, "d"),
        (3, None, "d"),
    ]
    assert_rows(result.select("doc_id", "title", "text"), expected)
    assert corpora.colliding_columns_preserved(result.collect())
    assert extract_text(pages.limit(0)).collect() == []


def test_page_texts_query(spark, small_folder):
    rows = page_texts(spark, small_folder).collect()
    assert len(rows) == len(corpora.read_parquet_rows(small_folder, "pages"))
    assert not any(
        code in row.text for row in rows for code in ("track(", "margin:", "<p>")
    )
    assert (
        sum(row.text.startswith("- ") and "\n\n" in row.text for row in rows)
        > len(rows) / 2
    )
