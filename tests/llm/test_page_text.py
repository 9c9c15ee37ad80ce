"""Main text of pages: line comparison, markup, and copies. All pages are made up."""

from __future__ import annotations

import random
import tracemalloc
from functools import lru_cache

from dunlin.llm.page_text import common_lines, extract_text, read_lines


def longest(a, b) -> int:
    @lru_cache(None)
    def at(i, j):
        if i == len(a) or j == len(b):
            return 0
        return 1 + at(i + 1, j + 1) if a[i] == b[j] else max(at(i + 1, j), at(i, j + 1))

    return at(0, 0)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(9)
    for _ in range(400):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(14))] for _ in range(2))
        pairs = common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(pairs) == longest(tuple(a), tuple(b))


def texts(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string, place int")
    return {row["page_id"]: row["text"] for row in extract_text(df).collect()}


def test_lines_shared_with_other_pages_go(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><div>Top of site</div>{body}<p>All rights reserved</p></body></html>"
    own = ["<p>First story with words of its own.</p>", "<p>Second story, quite another one.</p><p>And its end.</p>",
           "<p>Third story about nothing much.</p>"]
    pages = [(i, f"http://h.example/{i}", page(body), None, None) for i, body in enumerate(own)]
    pages += [(7, "http://h.example/1?copy", page(own[1]), None, None), (8, None, None, None, None), (9, "http://h.example/9", "", None, None),
              (10, "http://alone.example/", page(own[0]), None, None)]
    assert texts(spark, pages) == {
        0: "First story with words of its own.", 1: "Second story, quite another one.\nAnd its end.", 2: "Third story about nothing much.",
        7: "Second story, quite another one.\nAnd its end.", 8: "", 9: "", 10: "Top of site\nFirst story with words of its own.\nAll rights reserved"}


def test_an_article_keeps_lines_that_its_copy_has(spark):
    html = ('<body class="has-menu"><nav>Menu</nav><div class="ad">Buy</div><article><header><h1>Title &amp; more</h1></header>'
            "<p><b>One<br>two\n three<p>Four <script>x='</p>'</script>five</p><footer>By me</footer>"
            '<section class="comments"><p>Nice!</p></section></article><aside>Side</aside><p>Loose</p></body>')
    found = texts(spark, [(1, "http://h.example/a", html, None, None), (2, "http://h.example/b", html, None, None)])
    assert found == dict.fromkeys((1, 2), "Title & more\nOne two three\nFour five\nLoose")  # no different page tells whose line the last is


def test_text_beside_a_teaser_stays_and_site_lines_inside_articles_go(spark):
    story = lambda i: f"Story {i} tells at length of things that happened in town number {i}."
    teaser = lambda i: f"<div><p>{story(i)}</p></div><article>Read on: {i}</article>"
    article = lambda i: f"<article><p>{story(i)}</p><p>Share this story</p></article>"
    pages = [(i, f"http://h.example/{i}", teaser(i), None, None) for i in range(3)]
    pages += [(i, f"http://other.example/{i}", article(i), None, None) for i in range(3, 6)]
    assert texts(spark, pages) == {i: f"{story(i)}\nRead on: {i}" if i < 3 else story(i) for i in range(6)}


def test_copies_and_short_pages_lose_site_lines(spark):
    page = lambda body: f"<div>Top of this site with a long name</div>{body}<p>All rights reserved by its many owners</p>"
    long = lambda i: f"<p>Story {i} is long enough that site lines are a small part of page {i}, as its words go on and on.</p>"
    pages = [(i, f"http://h.example/{i}", page(long(min(i, 4))), None, None) for i in range(3, 9)]
    pages += [(i, f"http://short.example/{i}", page(f"<p>No. {i}</p>"), None, None) for i in range(10, 16)]
    pages += [(i, f"http://short.example/{i}", page(long(i)), None, None) for i in (16, 17)]
    near = lambda i: page(long(1) + f"<p>Read {i} times</p>")
    pages += [(i, f"http://near.example/{i}", near(i), None, None) for i in (20, 21)] + [(22, "http://near.example/22", page(long(2)), None, None)]
    strip = lambda html: html[3:-4]
    assert texts(spark, pages) == {
        **{i: strip(long(min(i, 4))) for i in range(3, 9)}, **{i: f"No. {i}" for i in range(10, 16)}, **{i: strip(long(i)) for i in (16, 17)},
        **{i: strip(long(1)) + f"\nRead {i} times" for i in (20, 21)}, 22: strip(long(2))}


def test_broken_markup_is_read_to_its_end():
    assert [line.text for line in read_lines("</div><p>a<p>b</span></p></p>c &am")] == ["a", "b", "c &am"]
    assert len(read_lines("<p>x" * 20_000)) == 20_000
    assert read_lines("<div>" * 5_000 + "deep")[0].text == "deep"


def test_only_names_of_furniture_itself_mark_it():
    page = '<div class="{}">Side<article>Story</article></div><p>End</p>'
    for name in ("has-sidebar", "no-sidebar", "wide menu-open", "layout--sidebar", "banner__text"):
        assert [line.text for line in read_lines(page.format(name))] == ["Side", "Story", "End"]
    for name in ("sidebar", "wide site-footer", "ad_slot", "page__menu", "widget-area"):
        assert [line.text for line in read_lines(page.format(name))] == ["End"]


def test_near_copies_in_a_row_keep_their_story(spark):
    story = "".join(f"<p>Part {k} of a story that was sent to many papers, each of which printed it.</p>" for k in range(8))
    shell = lambda body: f"<div>Top of site</div>{body}<p>All rights reserved</p>"
    copy = lambda i, tag: shell(f"<{tag}>{story}<p>Read {i} times</p></{tag}>")
    other = "<p>Quite another page with a story of its own, longer than any line that the site has.</p>"
    pages = [(i, f"http://{tag}.example/{i:02d}", copy(i, tag), None, None) for i, tag in enumerate(["div"] * 12 + ["article"] * 12)]
    pages += [(99, "http://div.example/99", shell(other), None, None), (98, "http://article.example/98", shell(other), None, None)]
    found = texts(spark, pages)
    lines = story[3:-4].split("</p><p>")
    assert found == {i: "\n".join([*lines, f"Read {i} times"]) for i in range(24)} | dict.fromkeys((98, 99), other[3:-4])


def test_a_paragraph_gets_one_answer_on_all_pages(spark):
    quote = "<p>A quotation that two of the stories have.</p>"
    article = lambda i: f"<article><p>Story {i} goes on for a while, with words of its own.</p>{quote if i in (2, 3) else ''}<p>Share this</p></article>"
    found = texts(spark, [(i, f"http://h.example/{i}", article(i), None, None) for i in range(6)])
    assert [i for i, text in found.items() if "quotation" in text] == [2, 3] and not any("Share" in text for text in found.values())


def test_forms_around_a_page_and_reader_comments():
    assert [line.text for line in read_lines("<form><label>Name</label><input><p>A long story in a page-wide form.</p></form>")] == ["A long story in a page-wide form."]
    assert [line.text for line in read_lines("<p>A story told at length.</p><form><p>Sign up</p></form>")] == ["A story told at length."]
    for name in ("post-comments", "user-comments"):
        assert [line.text for line in read_lines(f'<p>Story</p><div class="{name}">Nice!</div>')] == ["Story"]


def test_long_pages_are_compared_in_little_memory():
    a, b = (list(range(i, 40_000, 2)) + list(range(10 ** 6, 10 ** 6 + 20_000)) for i in (0, 1))
    draw = random.Random(1)
    mix = lambda own: [x for x in own[20_000:] for x in ((x, draw.choice(own[:20_000])) if draw.random() < 0.5 else (x,))]
    a, b = mix(a), mix(b)
    tracemalloc.start()
    assert len(common_lines(a, b)) == 20_000
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()
