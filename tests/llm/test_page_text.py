"""Page texts: articles put into made-up site templates must come back as they were."""

import html
import random

from turnstats.llm.html_text import extract_pages, main_text

SCHEMA = "page_id long, url string, html string"


def _texts(spark, rows, **options):
    return {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, SCHEMA), **options).collect()}


def _words(rng, n):
    return " ".join("".join(rng.choice("abcde&<é") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_articles_come_back_from_random_templates(spark):
    """Menus and boxes carry no telling names: only their recurrence gives them away."""
    rng = random.Random(12)
    rows, want = [], {}
    for host in range(4):
        line = lambda n: html.escape(_words(rng, n))
        menu = f"<div><ul>{''.join(f'<li>{line(2)}' for _ in range(5))}</ul></div>"
        box, end = f"<div class=x{host}><p>{line(12)}</p></div>", f"<section>{line(6)}</section>"
        for i in range(25):
            blocks = [_words(rng, rng.randrange(13, 60)) for _ in range(rng.randrange(1, 6))]
            inner = "".join(f"<p>{html.escape(b)}</p>" for b in blocks)
            middle = f"<article>{inner}{box}</article>" if host % 2 else f"<div>{inner}</div>{box}"
            rows.append((len(rows), f"http://h{host}.test/{i}", f"<body>{menu}{middle}{end}</body>"))
            want[len(rows) - 1] = "\n".join(blocks)
    assert _texts(spark, rows) == want
    off = _texts(spark, rows, min_pages=1000)
    assert all(off[i] != want[i] and set(want[i].split("\n")) < set(off[i].split("\n")) for i in want)


def test_copied_articles_stay_whole(spark):
    """One article on many pages of its host, with other adverts and dates around it."""
    inner = "<h1>Title</h1><div><p>The longest part of this article by far.</p></div><ul><li>One<li>Two</ul><table><tr><td>3</table>"
    want = "Title\nThe longest part of this article by far.\nOne\nTwo\n3"
    rows = [(i, f"http://a.test/{i}", f"<div class=ad>buy {i}</div><article>{inner}</article>") for i in range(30)]
    rows += [(100 + i, f"http://b.test/{i}", f"<div class=ad>buy {i}</div><div>{inner}</div><p>Day {i}</p>") for i in range(30)]
    got = _texts(spark, rows)
    assert all(got[i] == want and got[100 + i] == f"{want}\nDay {i}" for i in range(30))


def test_names_of_elements():
    inside = '<h2 class="section-header">A</h2><div class="social">B</div><div class="header">C</div>'
    readers = '<article class="comment">no</article><ol class="comment-list"><li><article>no</article></ol><div class=ad>no</div>'
    assert main_text(f"<article class=post>{inside}{readers}<p>D</article>") == "A\nB\nC\nD"
    assert main_text(f'<main>{inside}</main><section id="comments"><article>no</article></section>') == "A\nB\nC"
    assert main_text('<div id=header>no</div><p>A</p><div id=comments><article class=comment>no</article></div>') == "A"
    assert main_text("<div class=ad>not closed<article>A</article>") == "A"


def test_odd_rows(spark):
    box = "<div><p>On every page</p></div>"
    page = lambda i: f"{box}<div><p>What only page number {i} says</p></div>"
    rows = [(None if i % 2 else 7, f"http://a.test/{i}", page(i)) for i in range(20)] * 2
    rows += [(8, None, None), (9, "odd", ""), (9, "odd", "<p"), (10, "http://a.test/x", box)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", host int, main string")
    got = sorted((r.page_id or 0, r.url or "", r.text, r.n_chars) for r in extract_pages(table).collect())
    texts = [f"What only page number {i} says" for i in range(20)] * 2
    want = [(r[0] or 0, r[1], t, len(t)) for r, t in zip(rows, texts)] + [(8, "", "", 0), (9, "odd", "", 0), (9, "odd", "", 0)]
    assert got == sorted([*want, (10, "http://a.test/x", "", 0)])
    assert extract_pages(table.limit(0)).count() == 0
