"""Page texts and personal data on small made-up inputs with known results."""

from __future__ import annotations

import re
import time

from heatwatch.llm import html_extraction, personal_data

# Made-up pages of two sites, one without article elements.
POST = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<div class="post-%d with-sidebar"><h1>Tide &amp; wind</h1><p>First <b>bold</b>er   line<br>next<p>Second&nbsp;line a < b
<form>Name <input></form><div class="comments"><p>Great post, thanks a lot for all of this!</p></div></div>
<aside>Other</aside><footer>&copy; us</footer>"""
ARTICLE = "<body><nav>Menu</nav><div class='ad'>Buy</div><article><p><b>One.<br><p>Two.</p><!-- no --></article><footer>End</footer>"


def test_main_text(spark):
    pages = [(i, f"https://Blog.example.com:80/{i}", POST % i) for i in range(3)]
    pages += [(7, "http://a.example.org/x", ARTICLE), (7, "http://a.example.org/x", ARTICLE), (8, None, None), (9, "no address", "")]
    df = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, path string, host string")
    found = [(r.page_id, r.text) for r in html_extraction.main_text(df).orderBy("page_id").collect()]
    post = "Tide & wind First bolder line next Second line a < b"
    assert found == [(0, post), (1, post), (2, post), (7, "One. Two."), (7, "One. Two."), (8, ""), (9, "")]
    assert html_extraction.main_text(df.limit(0)).count() == 0


# Made-up chapters: a page without an article element, whose parts may have ids of their own.
CHAPTERS = """<body><header>Site</header><div class="menu">Menu</div><div class="post"><h1>Title</h1><p>Intro.</p>
<section class="chapter"%s><h2>One</h2><p>%s</p></section><section class="chapter"%s><h2>Two</h2><p>%s</p></section></div><footer>End</footer>"""


def plain_text(page, wanted):
    """The text between the words that mark a made-up page's article, without markup."""
    return " ".join(re.sub("<[^>]*>", " ", page[page.index(wanted[0]) : page.index(wanted[1])]).split())


def test_chapters_stay_with_their_title_and_introduction():
    short, long = "Few words.", "Many words about tides and winds. " * 20
    for ids in (("", ""), (' id="one"', ' id="two"')):
        for texts in ((long, long), (short, long), (long, short)):
            page = CHAPTERS % (ids[0], texts[0], ids[1], texts[1])
            path = max(found := html_extraction.scores(html_extraction.parse(page)), key=found.get)
            assert html_extraction.extract(page, path) == html_extraction.extract(page, None) == plain_text(page, ("Title", "</div><footer>"))


def test_a_page_with_another_template_returns_its_article(spark):
    own = "<body><div class='post'><p>Teaser of another page.</p></div><div class='story'><h1>Story</h1><p>" + "Long story. " * 30 + "</p></div>"
    usual = "<body><div class='post'><h1>Post</h1><p>" + "Usual text. " * 30 + "</p></div>"
    pages = [(i, "http://s.example/", usual) for i in range(5)] + [(9, "http://s.example/", own)]
    found = {r.page_id: r.text for r in html_extraction.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[0] == "Post " + ("Usual text. " * 30).strip() and "Story " + ("Long story. " * 30).strip() in found[9]


def test_deep_nesting_takes_linear_memory():
    containers = html_extraction.parse("<div class='a'>" * 20_000 + "text" + "</div></span>" * 20_000)
    assert len(containers) == 20_001 and sum(len(c.path) for c in containers) < 20_001 * 450
    assert html_extraction.extract("<div>" * 20_000 + "text", None) == "text"


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def test_personal_spans(spark):
    # Made-up addresses and numbers.
    texts = [
        "é🙂 write a.b@mail.example.com_x@y.org, or a@b@c.de!",
        "1.2.3.4.5.6.7.8 and 256.1.1.1 or 001.2.3.999999999999999999999",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111111",
        "+1 (415) 555-0199 and +12 3 and +44 20 7946 0958-",
        "mail jo[at]site[dot]com now; call (415) 555-0100",
        "9" * 30_000 + " " + "a" * 30_000 + "@",
        "",
        None,
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    found = {r.doc_id: r for r in personal_data.personal_spans(df).collect()}
    for i, text in enumerate(texts):
        short = text if text and len(text) < 1000 else ""
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, short) if right(k, m[0])]
        assert [tuple(s) for s in found[i].base] == expected
        assert set(found[i].base) <= set(found[i].spans)
    assert personal_data.personal_spans(df.limit(0)).count() == 0


def test_cards_beside_other_numbers(spark):
    # Made-up numbers that pass the checksum.
    card, grouped = "4111111111111111", "5500 0000 0000 0004"
    texts = {
        f"é {card} {card}": [card, card],
        f"card {grouped} {grouped}, then": [grouped, grouped],
        f"2024 {grouped} 123": [grouped],
        f"visa {card} 12 and {card[:-1]}2 {card[:-1]}3": [card],
        f"plain {card}": [card],
        card * 2: [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_spans(df).collect()}
    for i, (text, cards) in enumerate(texts.items()):
        assert [text[s.start : s.end] for s in found[i] if s.kind == "card"] == cards


def test_votes_that_agree_are_right():
    right = personal_data.reliabilities({(1, 1, 1): 80, (1, 1, 0): 20, (0, 0, 0): 100, (0, 1, 0): 10})
    assert right[1, 1, 1] > 0.95 and right[0, 0, 0] < 0.05
    weights = personal_data.span_classifier({(1, 1, 1): 80, (0, 0, 0): 100})
    assert sum(weights) > 0 > weights[-1]
    assert not any(personal_data.span_classifier({}))


def test_the_classifier_decides_on_more_than_votes():
    """Spans with the same votes: those that look like the certain ones are taken, the others aren't."""
    features = len(personal_data.FEATURES)
    like, unlike = (1,) * features, (0,) * features
    weights = personal_data.span_classifier({(1, 1, 1, *like): 90, (0, 0, 0, *unlike): 90, (1, 0, 0, *like): 3, (1, 0, 0, *unlike): 3})
    taken, left = (sum(w * x for w, x in zip(weights, (1, 0, 0, *f, 1))) for f in (like, unlike))
    assert taken > 0 > left


def test_a_text_of_very_many_numbers(spark):
    text = "; ".join(f"10.0.{i % 250}.7, a{i}@b.com +1 415 555 {i % 9000 + 1000} or (415) 555-{i % 9000 + 1000}" for i in range(5_000))
    df = spark.createDataFrame([(1, text), (2, ", ".join(str(i) for i in range(20_000)))], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r for r in personal_data.personal_spans(df).collect()}
    assert time.monotonic() - start < 60
    assert len(found[1].base) == 15_000 and found[2].base == []
    assert all(text[s.start : s.end].endswith("@b.com") == (s.kind == "email") for s in found[1].base[::997])
