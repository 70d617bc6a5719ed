"""Main text of pages: made-up pages with known articles."""

import random
import time

import pytest

from campusflow.llm.main_text import extract_main_text, main_text, stretches

STORY = ["The river rose in the night and took the lower bridge with it.", "By morning the square was dry again &amp; the market opened.",
         "Nobody could say who had moved the boats, but all of them were safe."]
TOLD = " ".join(STORY).replace("&amp;", "&")


def page(body: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>Site</title><style>p{{margin:0}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>{body}"
            f"<footer>&copy; 2024 A newspaper of the river towns, all rights kept.</footer></body></html>")


def test_marked_article():
    told = "".join(f"<p>{s}</p>" for s in STORY)
    assert main_text(page(f"<div class='ad'>Buy boats now, very cheap boats!</div><article>{told}</article>")) == TOLD


def test_article_without_marks_and_with_open_tags():
    body = "<div class='sidebar'><p>Most read stories of this long week are here.</p></div><div>" + "<br>".join(STORY)
    comments = "<div id='comments'><p>I was there and saw the boats move by themselves that night!</p></div>"
    assert main_text(page(f"{body}</div>{comments}")) == TOLD


def test_white_space_and_inline_tags():
    assert main_text("<article><p>A <b>bold</b>\n\n word&nbsp;here.</p><p></p><p>x</p></article>") == "A bold word here. x"


def test_names_in_any_spelling():
    told = f"<div class='articleBody has-sidebar comments-open'><p>{'</p><p>'.join(STORY)}</p></div>"
    around = ("<div class='site-header'>The river paper, printed every day of the week.</div>"
              "<div class='siteNav'>All the places where this paper is sold today.</div>")
    assert main_text(page(f"{around}{told}<div class='commentList'><p>{'I saw the boats, too! ' * 9}</p></div>")) == TOLD


def test_comments_marked_as_articles():
    comment = "<article class='comment'><p>I was there and saw it all.</p></article>"
    assert main_text(f"<article><p>The story.</p></article><section id='comments'>{comment}</section>") == "The story."
    assert main_text(f"<main><p>The story.</p></main>{comment}") == "The story."


@pytest.mark.parametrize("broken", ["<a href=\"", "<p title='x", "<a b", "<!", "<!--", "<script>", "<", "a\"b", "</script "])
def test_time_grows_with_the_page_however_broken(broken):
    begin = time.process_time()
    main_text("<p>" + broken * 100_000)
    assert time.process_time() - begin < 10


def test_marked_teaser_does_not_hide_the_story():
    told = "".join(f"<p>{s}</p>" for s in STORY)
    card = "<article><p>Read about the new bridge.</p></article>"
    assert main_text(page(f"<div>{told}</div>{card}")) == TOLD
    assert main_text(page(f"{card}<div>{told}</div>")) == TOLD


@pytest.mark.parametrize(("around", "part"), [
    ("{}", "<p>{}</p>"), ("<div>{}</div>", "<p>{}</p>"), ("<section><div>{}</div></section>", "<div><p>{}</p></div>")])
def test_adverts_inside_the_text_end_nothing(around, part):
    told = part.format("</p><p>".join(STORY * 4)) + "<div class='ad'><div>Buy boats!</div></div>" + part.format("The end.")
    assert main_text(page(around.format(told))) == " ".join([TOLD] * 4 + ["The end."])


def test_short_parts_between_long_ones_stay():
    long = f"<div>{'<br>'.join(STORY)}</div><form>Write to us</form>"
    assert main_text(page(f"{long}<div>A short word.</div><form>Vote</form>{long}")) == f"{TOLD} A short word. {TOLD}"


@pytest.mark.parametrize("anchor", ["<a name='top'>", "<a name='top'/>", "<a id=top href='#top'>", "<a href='/x'/>"])
def test_open_anchors_link_nothing_after_them(anchor):
    told = "".join(f"<p>{s}</p>" for s in STORY)
    assert main_text(page(f"<article>{anchor}{told}</article>")) == TOLD
    assert main_text(page(f"<div><p>{anchor}</p>{told}</div>")) == TOLD


@pytest.mark.parametrize("part", [
    "<h2 id='social-policy'>{}</h2>", "<h2 class='search-and-rescue'>{}</h2>", "<p id='comments-on-the-bridge'>{}</p>",
    "<ul><li><a href='/s'>{}</a></li></ul>", "<p>\n\t\t<a href='/s'>\n\t\t\t{}\n\t\t</a>\n</p>"])
def test_parts_of_an_article_stay_whatever_they_are_named_or_linked_to(part):
    told = f"<p>{STORY[0]}</p>{part.format('Who was saved')}<p>{STORY[2]}</p>"
    assert main_text(page(f"<article>{told}<p class='ad'>Buy boats!</p></article>")) == f"{STORY[0]} Who was saved {STORY[2]}"


def test_indented_markup_does_not_make_a_sentence_a_link():
    line = "<p>It was <a href='/m'>\n" + " " * 80 + "the market</a> that opened first on that day.</p>"
    assert main_text(page(f"<div>{line}</div>")) == "It was the market that opened first on that day."


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math>"
    assert main_text(page(f"<article><p>So {formula} holds.</p></article>")) == "So E=m holds."


def test_stretches_match_plain_counting():
    draw = random.Random(5)
    for _ in range(300):
        lengths = [draw.choice([0, 0, 0, draw.randint(1, 90)]) for _ in range(draw.randint(0, 40))]
        window, surge = draw.randint(1, 4), draw.randint(1, 120)
        full = [sum(lengths[i:i + window]) for i in range(len(lengths))]
        runs, begin = [], None
        for i, value in enumerate([*full, 0]):
            if value and begin is None:
                begin = i
            elif not value and begin is not None:
                runs += [(begin, i)] if max(full[begin:i]) >= surge else []
                begin = None
        assert stretches(lengths, window, surge) == runs


def test_stretches_lie_between_surge_and_dive():
    assert stretches([0, 10, 0, 50, 60, 0, 0, 0, 5, 0, 0, 0, 80], 3, 60) == [(0, 5), (10, 13)]


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "<p"), (4, "plain text only"), (5, "<p>" + "long text. " * 100_000), (6, "<nav>x</nav>"), (6, "<nav>x</nav>")]
    pages = spark.createDataFrame(rows, "page_id int, html string").selectExpr("*", "'x' AS text", "1 AS n_chars")
    found = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert [found[i].text for i in (1, 2, 4, 6)] == ["", "", "plain text only", ""]
    assert found[5].n_chars == len(("long text. " * 100_000).strip())
    assert extract_main_text(pages.limit(0)).count() == 0
