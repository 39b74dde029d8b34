"""Main text of pages, and secrets with their owners."""

from __future__ import annotations

import random
import time

import pytest

from embertrail.llm import page_text, secret_scan
from tests.llm.rows import documents

PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
<nav>Menu</nav><div class="cookie-notice">Accept</div><article><h1>Head &amp; line</h1><p>First <b>bold</b>
 text.<p>Second<br>half</article><section id="comments"><p>Nice!</section><footer>&copy;</footer></body></html>"""


def test_article_without_its_surroundings():
    assert page_text.main_text(PAGE, None) == "Head & line\nFirst bold text.\nSecond half"
    assert page_text.main_text(None, None) == page_text.main_text("<nav>x", None) == ""


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p>One<p class="notice">Cookies<p>Two<p>Three</article>', "One\nTwo\nThree"),
        ('<div class="layout has-sidebar"><article><p>Text</article></div>', "Text"),
        ('<article><h1 class="entry-header">Title</h1><p>Text</article>', "Title\nText"),
        ('<div class="sidebar"><article>Only text</article></div>', "Only text"),
        ('<ul class="menu"><li>A<li>B</ul><ol><li>One<ul><li>Inner</ul><li class=ad>Buy<li>Two</ol>', "One\nInner\nTwo"),
        ("<table><tr><td class=ad>Buy<td>Here<tr><td>There</table>", "Here\nThere"),
        ("a < b <i title='1>2'>c</i><!-- no --><script>1<2</script> d <b", "a < b c d <b"),
    ],
)
def test_end_tags_left_out_and_names_that_only_sound_like_site_parts(page, text):
    assert page_text.main_text(page, None) == text


@pytest.mark.parametrize("part", ['<a "', "<!", "<a<a", "<a '\"", "<li><ul>", "<div></p>", '"<b>'])
def test_long_broken_pages_take_no_longer_for_each_character(part):
    began = time.process_time()
    page_text.page_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 20


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        places = page_text.shared_lines(a, b)
        rest = iter(b)
        assert places == sorted(set(places)) and len(places) == best[-1][-1] and all(a[i] in rest for i in places)


def test_lines_of_the_site_go_where_no_article_is_marked(spark):
    rows = [(i, f"http://h.example/{i}", f"<p>Welcome to our site<p>Story {i} " + "long " * 9 * i + "<p>Write to us") for i in range(1, 5)]
    rows += [(9, None, None), (10, "http://h.example/1", rows[0][2]), (11, "not a url", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
    assert len(found) == len(rows) and found[9] == found[11] == ""
    assert found[4].startswith("Story 4") and "site" not in found[4] and "Write" not in found[4]
    assert page_text.extract(pages.limit(0)).count() == 0


def _site_page(story: str, host: str = "news") -> str:
    menu = "".join(f"<p>{host} menu entry {i} with a long name" for i in range(9))
    return f"{menu}<p>{story}<p>{host} imprint and terms of use"


def test_short_stories_keep_no_menus_and_versions_keep_their_story(spark):
    stories = {f"http://news.example/{i}": f"Brief {i}." for i in range(5)}
    long = "<p>".join(f"Sentence {i} of the long story." for i in range(40))
    stories |= {"http://news.example/7": long, "http://news.example/7?print": f"{long}<p>Printed."}
    rows = [(i, url, _site_page(story)) for i, (url, story) in enumerate(stories.items())]
    rows += [(20 + i, f"http://two.example/{i}", _site_page(f"Note {i}.", "two")) for i in range(2)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    expected = {i: story.replace("<p>", "\n") for i, story in enumerate(stories.values())}
    assert found == expected | {20: "Note 0.", 21: "Note 1."}


def test_boxes_of_the_site_inside_articles_go_and_shared_passages_stay(spark):
    teaser = "<article><h2>Our app</h2><p>Read us on the way.</article>"
    stories = [f"Letter {i} tells much that is new" + " and long" * 9 for i in range(6)]
    pages = [
        f"<main><div><h1>Weekly letter</h1></div><article><p>{story}<p>Yours truly"
        f"<div>Follow our channel</div><div>Note {i}</div></article>{teaser}</main>"
        for i, story in enumerate(stories)
    ]
    rows = [(i, f"http://news.example/{i}", page) for i, page in enumerate(pages)]
    # Hosts with one page, and with nothing but the same lines, keep all.
    rows += [(10, "http://one.example/", pages[0]), (11, "http://two.example/", teaser), (12, "http://two.example/2", teaser)]
    found = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert found[i] == f"Weekly letter\n{stories[i]}\nYours truly\nNote {i}"
    assert found[10].endswith("Follow our channel\nNote 0\nOur app\nRead us on the way.")
    assert found[11] == found[12] == "Our app\nRead us on the way."


def test_text_does_not_depend_on_where_the_sorted_pages_are_cut(spark):
    # Most pages of a host are the same, so whole parts have one text only.
    rows = [(i, f"http://h{i % 3}.example/{i:03}", _site_page(f"Brief {i}." if i > 84 else "Moved.")) for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    try:
        spark.conf.set(names[1], "false")
        for parts in (1, 40):
            spark.conf.set(names[0], parts)
            found = {r.page_id: r.text for r in page_text.extract(pages).collect()}
            assert found == {i: f"Brief {i}." if i > 84 else "Moved." for i in range(90)}
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_secrets_and_their_owners(spark):
    # Credentials made up for the test.
    own, shared = "Zx9" + "aB3dE5" * 4, "Yy8" + "cD4fG6" * 4
    texts = [f"é {own} secret = tok=abcdef", f"see {shared}", f"copy {shared}", None, "AKIA" + "Q7" * 8 + " " + "0af" * 9, "PassWord: short1 token=abc"]
    docs = documents(spark, [(i, t, "en", f"src{i}", "", 0) for i, t in enumerate(texts)])
    found = {r.doc_id: r.spans for r in secret_scan.document_secrets(secret_scan.find_secrets(docs)).collect()}
    assert found == {
        0: "mixed:2:29,assign:30:49",
        1: "",
        2: "",
        3: "",
        4: "access:0:20,hex:21:48",
        5: "assign:0:16",
    }
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0
