"""Article texts of pages whose markup is careless, cut off or unlabelled; all pages are made up for the tests."""

import time

import pytest
from test_corpus_operators import prose, texts_of

from clickflow.llm.html_text import main_text

STORY = "one two three four"


@pytest.mark.parametrize(
    "page",
    [
        "<p>{}</p><script>var x = 1;",
        "<p>{}</p><!-- cut off <p>x",
        "<p>{}</p><a href='x",
        "<p>{}</p><div class='ad-wrapper'>buy</div><p><ins class=adsbygoogle>b<ins>c</ins></ins></p><div class='promo-box'>d</div>",
        "<p>{}</p><div class='user-comments'><p>reader</div>",
        "<svg class='i'/><p>{}</p><svg><path d='m'/><title>icon</title></svg>",
        "<svg><path><p>{}</p>",
        "<head><title>t</title><p>{}</p>",
        "<p title=it's>{}</p><p title=it's></p>",
        "<div class='has-ads no-comments'><p>{}</p></div>",
        "<table><tr><td>{}<td><div></table></div>",
    ],
)
def test_careless_markup(page):
    assert main_text(page.format(STORY), None) == STORY
    assert main_text(page.format("one <b>two</b> <td>three</td>\n<p>four"), None) == STORY


def test_text_is_not_markup():
    assert main_text("<p>a < b &lt;i&gt; <3</p>", None) == "a < b <i> <3"
    assert main_text("", None) == main_text(None, None) == main_text("<", "x")[1:] == ""


def test_long_pages_take_linear_time():
    start = time.process_time()
    assert main_text("<table>" + "<tr><td>a<td>b" * 10_000, None) == " ".join("ab" * 10_000)
    for repeated in ("<!-- a", "<", "<a b='", "<a ", "<p x = ", "<svg>", "</p>", "<ins class=ad>"):
        main_text(repeated * 20_000, None)
    assert time.process_time() - start < 20


def test_unlabelled_articles_are_told_from_what_the_host_repeats(spark):
    story = [" ".join(prose(k, 40)) for k in range(50, 62)]
    notice = "".join(f"<div><p>{' '.join(prose(k, 60))}</p></div>" for k in range(3))
    # ids of single pages, an optional box, and differing numbers of paragraphs
    pages = [
        f"<body><div class='x1'>{notice}</div><section id='post-{k}' class='q{k}'>{'<i>!</i>' * (k % 2)}<p>{s}</p><p>{s[::-1]}</p>{'<p>end</p>' * (k % 3 == 0)}</section>"
        for k, s in enumerate(story)
    ]
    want = [f"{'! ' * (k % 2)}{s} {s[::-1]}{' end' * (k % 3 == 0)}" for k, s in enumerate(story)]
    assert texts_of(spark, pages) == want


def test_a_repeated_text_among_the_paragraphs_is_left_out(spark):
    story = [" ".join(prose(k, 40)) for k in range(70, 80)]
    pages = [f"<body><div><p>{s}</p><p>Read on in the app</p>{f'<p>{s[:50]}</p>' * (k % 4)}</div>" for k, s in enumerate(story)]
    assert texts_of(spark, pages) == [" ".join([s, *[s[:50].strip()] * (k % 4)]) for k, s in enumerate(story)]
