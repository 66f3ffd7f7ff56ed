"""Main text of made-up pages."""

import random
import tracemalloc

from almacen.llm.order import OWN
from almacen.llm.page_text import Page, common, compared, extract, main_text, site_and_path, text_lines

PAGES = "page_id long, url string, html string"


def plain_lcs(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(300):
        a, b = (["".join(rng.choices("abcd", k=1)) for _ in range(rng.randint(0, 12))] for _ in range(2))
        found = [a[i] for i in sorted(common(a, b))]
        rest = iter(b)
        assert all(line in rest for line in found)
        assert len(found) == plain_lcs(a, b)


def test_declared_articles_lose_only_furniture():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu</a></ul></nav><!-- no --><div class="ad">Buy</div><header>Top</header>
    <article><header><h1>A &amp; B</h1></header><p><b>One\n  two<br><p>Thr<i>ee</i>&nbsp;&copy; four</p>
    <form>Mail <input><button>Go</button></form><aside>Side</aside><div class="cookie-notice">Accept</div>
    <section id="comments"><p>First!</p></section><p>End &lt;p&gt;</article><footer>Foot</footer></body></html>"""
    assert main_text(text_lines(html), []) == "A & B One two Three © four End <p>"


def test_wrappers_do_not_hide_the_article():
    for names in ('class="layout has-sidebar"', 'class="no-sidebar"', 'class="widget"', 'id="site-menu"'):
        html = f"<body><div {names}><div class='ad'>Buy</div><article><p>Story<div class='share'>Send</div></article></div>"
        assert main_text(text_lines(html), []) == "Story"
    assert main_text(text_lines("<div class='has-sidebar'><p>Text</div><div class='main-menu'>Home</div>"), []) == "Text"
    assert main_text(text_lines("<main>Text<div id='comments'><article>First!</article></div></main>"), []) == "Text"


def page(i, body):
    return f"<html><body><div>Site name</div><div>Home | News</div><div>{body}</div><div>All rights {2000}</div></body></html>"


def test_shared_lines_go_where_nothing_is_declared(spark):
    pages = [(i, f"https://a.org/news/{i}?x=1", page(i, f"Story number {i}")) for i in range(60)]
    pages += [(100, "https://b.org/x", page(0, "Alone")), (101, None, None), (102, "https://[bad", ""), (103, "", "just text")]
    got = {r["page_id"]: r["text"] for r in extract(spark.createDataFrame(pages, PAGES).repartition(6)).collect()}
    assert len(got) == len(pages)
    assert all(got[i] == f"Story number {i}" for i in range(60))
    assert got[100] == "Site name Home | News Alone All rights 2000"
    assert got[101] == got[102] == "" and got[103] == "just text"
    assert extract(spark.createDataFrame([], PAGES)).count() == 0


def test_pages_with_declared_parts_are_compared_too():
    def teasers(body):
        return text_lines(f"<div>Site</div><article>Read this</article><article>Or that</article><div>{body}</div>")

    assert main_text(teasers("The story<p>and its end"), [teasers("Another")]) == "The story and its end"
    inside = [text_lines(f"<p>Old {x}</p><main><p>Share this page</p><p>Story {x}</p><p>End {x}</p></main>") for x in "ab"]
    assert main_text(inside[0], inside[1:]) == "Story a End a"
    quoting = [text_lines(f"<div>Site</div><article><p>Story {x}</p><p>A quote</p></article>") for x in "ab"]
    assert main_text(quoting[0], quoting[1:]) == "Story a A quote"


def test_copies_do_not_delete_each_other():
    lines = text_lines("<p>One</p><p>Two</p><p>Three</p>")
    assert main_text(lines, [lines, text_lines("<p>One</p><p>Other</p>")]) == "Two Three"
    assert main_text(lines, [lines]) == "One Two Three"


def menu_page(*own):
    return "".join(f"<p>{x}</p>" for x in [*(f"Menu entry {i}" for i in range(12)), *own])


def test_a_long_menu_over_a_short_text_goes():
    one, two = (text_lines(menu_page(f"Story {x}", f"End {x}")) for x in "ab")
    assert main_text(one, [two]) == "Story a End a"


def test_edited_copies_do_not_delete_the_text_they_share():
    prose = [f"Sentence {i} of a long story that goes on for more than ten words" for i in range(9)]
    one, two = (text_lines(menu_page(*prose, f"Printed {x}")) for x in "ab")
    other = text_lines(menu_page("Another story"))
    assert main_text(one, [two, other]) == " ".join([*prose, "Printed a"])


def test_pages_in_a_run_of_copies_are_compared_with_one_beyond_it(spark):
    story = "One story of more than ten words that stands on many pages of the site"
    pages = [(i, f"https://a.org/{i:04}", menu_page(story)) for i in range(40)]
    behind = [(99, "https://a.org/9999", menu_page("Behind them"))]
    ahead = [(98, "https://a.org/", menu_page("Before them"))]
    for more in (behind, ahead, behind + ahead):
        rows = [Page(i, url, OWN, 0, site_and_path(url), text_lines(html)) for i, url, html in sorted(
            pages + more, key=lambda row: row[1])]
        got = {page.page_id: text for page, text in compared(rows)}
        assert got == dict.fromkeys(range(40), story) | {i: html.split("<p>")[-1][:-4] for i, _, html in more}
    alone = extract(spark.createDataFrame(pages, PAGES)).collect()
    assert len(alone) == 40 and all(r["text"].endswith(story) for r in alone)


def test_very_long_pages_are_aligned_in_little_memory():
    n = 100_000
    a, b = ([f"{i}" if i % 3 else f"{x}{i}" for i in range(n)] for x in "ab")
    tracemalloc.start()
    found = common(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {i for i in range(n) if i % 3}
    assert peak < 200e6
