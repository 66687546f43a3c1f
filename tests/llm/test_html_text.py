"""Main texts of web pages: markup of all kinds, and what sites repeat."""

import pytest

from panelkit.llm.html_text import main_text, page_blocks

# Invented pages.
CASES = [
    ("", []), ("no markup,  just\n text", ["no markup, just text"]), ("<p>a<p>b</b></i>c", ["a", "bc"]), ("<p>1 < 2 &amp; 3 &gt 2 &#233;&nbsp;x", ["1 < 2 & 3 > 2 é x"]),
    ("<html><head><title>T</title><style>p{}</style></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Title</h1><p><b>One.<br><p>Two <i>th</i>ree.</p></article><footer>(c)</footer>", ["Title", "One.", "Two three."]),
    ("<script>if (a < b) document.write('<p>no</p>')</script><p>yes</p><!-- <p>no</p> --><p cla", ["yes"]),
    ("<main><header><h1>T</h1></header><ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>x<td>y<tr><td>z</table></main><p>outside</p>", ["T", "a", "b", "c", "x", "y", "z"]),
    ("<body class='no-sidebar'><header>site</header><div class='content no-sidebar'><p>own</p><form>mail <input></form><section id='comments'><p>first!</p></section></div>", ["own"]),
    ("<article>text<article class='comment'>reader</article></article><aside>more</aside>", ["text"]), ("<div hidden>no</div><svg><path/><text>no</text></svg>after", ["after"]),
    ("<p>" + "long " * 50_000, [("long " * 50_000).strip()]), ("<div>" * 3000 + "deep", ["deep"]),
]


@pytest.mark.parametrize("html,blocks", CASES, ids=range(len(CASES)))
def test_blocks(html, blocks):
    assert page_blocks(html)[0] == blocks


def page(own, template="<div><p>Read all our news</p></div>"):
    return f"<html><body>{template}<div><p>{own}</p><p>Yes.</p></div></body></html>"


def test_site_templates_go_and_copies_stay(spark):
    rows = [(i, f"https://News.example.com/{i}", page(f"story {i % 8}" if i else "said it all")) for i in range(16)]
    # Too few pages to tell; no host; a repeated id; nothing at all.
    rows += [(i, f"http://small.example.com/{i}", page("mine")) for i in range(20, 23)] + [(30, None, page("x")), (30, "not a url%%", page("y")), (31, "http://news.example.com", None)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = [tuple(r) for r in main_text(frame).collect()]
    by_id = {i: text for i, _, text, _ in got}
    assert len(got) == len(rows) and all(n == len(text) for _, _, text, n in got)
    assert by_id[0] == "said it all" and by_id[9] == "story 1"
    assert by_id[20] == "Read all our news\nmine\nYes." and by_id[31] == ""
    assert sorted(text for i, _, text, _ in got if i == 30) == ["Read all our news\nx\nYes.", "Read all our news\ny\nYes."]
    assert main_text(frame.where("false")).count() == 0
