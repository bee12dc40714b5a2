"""Page text: given pages, made-up layouts, and alignment against a plain table."""

import html
import random
import re

from local_tables import data_root
from text_tables import table  # a fixture

from threadloom.llm.html_text import Line, extract_text, page_texts, shared_lines, visible_lines
from threadloom.llm.tables import read


def _article(page):
    """The article's blocks, for pages whose only blocks in it are headings and paragraphs."""
    body = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
    blocks = re.split(r"</?(?:p|h1)>", body[1] if body else "")
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks)
    return "\n".join(filter(None, texts))


def test_every_page(spark, sf_dir):
    for folder in (sf_dir, f"{data_root()}/odd"):
        want = sorted((r.page_id, r.url or "", _article(r.html)) for r in read(spark, folder, "pages").collect())
        rows = page_texts(spark, folder).collect()
        assert sorted((r.page_id, r.url or "", r.text) for r in rows) == want
        assert all(r.n_chars == len(r.text) for r in rows)


def _length(a, b):
    """Length of a longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1]


def test_alignment_is_longest():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([Line(rng.choice("abcd"), False) for _ in range(rng.randint(0, 12))] for _ in range(2))
        in_a, in_b = shared_lines(a, b)
        assert [a[i] for i in sorted(in_a)] == [b[j] for j in sorted(in_b)]
        assert len(in_a) == len(in_b) == _length(a, b)


def test_shared_lines_go_where_markup_says_nothing(table):
    # Made-up pages without an article element; the first and last lines are their template.
    page = "<div>Site name</div><div>{}</div><p>{}</p><div>All about things</div>"
    rows = [(i, f"http://a.org/x/{i}", page.format(f"Story {i}", f"Long text number {i} &amp; more")) for i in range(6)]
    rows += [(9, "http://b.org/x/1", "<div>Site name</div><p>Alone</p>")]
    found = {r.page_id: r.text for r in extract_text(table(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nLong text number {i} & more" for i in range(6)} | {9: "Site name\nAlone"}


def test_copies_keep_their_text(table):
    rows = [(i, f"http://a.org/{i}", "<p>One.</p><p>Two.</p>") for i in range(4)]
    assert {r.text for r in extract_text(table(rows, "page_id long, url string, html string")).collect()} == {"One.\nTwo."}


def test_furniture_and_broken_markup():
    page = """<!doctype html><title>T</title><body class=has-menu><header>Head</header><!-- <p>no</p> --><nav>Menu
      <ul><li>a<li>b</ul></nav><div id="cookie-notice">Accept?</div><main><h1>Big&nbsp; <i>ti</i>tle</h1>
      <p class='ad'>Buy<p>First <b>bold</b>line<br>next &lt;b&gt; a < b &copy; <a title="x>y" href=u>link</a>
      <script>var p = "</p>";</script><form><p>Name</p></form><ul><li>one<li>two</ul>
      <table><tr><td>c1<td>c2</table><section class="comments"><article><p>Me first!</p></article></section>
      </main><aside>Side</aside><footer>Foot</footer> <p>tail &am"""
    assert [x.text for x in visible_lines(page)] == [
        "Big title", "First boldline next <b> a < b © link", "one", "two", "c1 c2", "tail &am",
    ]
    assert visible_lines("") == [] and visible_lines("<div><div") == []
    assert [x.text for x in visible_lines("a" * 100_000 + "<p " + "x='" * 20_000)] == ["a" * 100_000]


def test_null_and_repeated_rows(table):
    rows = [(1, None, None, "x"), (2, "http://a.org/", "", "x"), (3, "http://a.org/", "<p>Hi", "x"), (3, "http://a.org/", "<p>Hi", "x")]
    df = table(rows, "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_text(df).collect()) == [(1, "", 0), (2, "", 0), (3, "Hi", 2), (3, "Hi", 2)]
    assert extract_text(df.where("page_id > 5")).count() == 0
