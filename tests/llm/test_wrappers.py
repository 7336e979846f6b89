"""Article extraction: wrappers of small sites that the tests make up, and broken markup."""

import random

import pytest

from pressroom.llm import markup, wrappers

WORDS = "ash birch cedar fir maple oak pine rowan willow yew".split()


def sentence(rng, n=12):
    return " ".join(rng.choices(WORDS, k=n)) + f" {rng.randrange(10**9)}."


def made_up_site(rng, host, n_pages, body):
    """Pages of one template: (url, html, article text)."""
    pages = []
    for number in range(n_pages):
        blocks = [sentence(rng, 4), *(sentence(rng) for _ in range(rng.randint(1, 6)))]
        article = "".join([f"<h1>{blocks[0]}</h1>", *(f"<p>{b}</p>" for b in blocks[1:])])
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in rng.sample(WORDS, rng.randint(2, 5)))
        pages.append((f"https://{host}/{number}", body.format(article=article, menu=menu, other=sentence(rng)), "\n".join(blocks)))
    return pages


TEMPLATES = {
    "plain.example": "<nav>{menu}</nav><article>{article}</article><footer>{other}</footer>",
    "notice.example": "<header>{other}</header><main><ul class='menu'>{menu}</ul>{article}<p>Read our other stories too.</p></main><div id='comments-12'><article>{other}</article></div>",
    "named.example": "<div class='side-bar sidebar'>{other}</div><div class='post post-77'>{article}<form><p>{other}</p></form></div><p>{other}</p>",
    "bare.example": "<div><ul>{menu}</ul></div><div>{article}</div><div class='cookie-notice'>{other}</div>",
}


def test_articles_of_made_up_sites(spark):
    rng = random.Random(6)
    pages = [page for host, body in TEMPLATES.items() for page in made_up_site(rng, host, 12, body)]
    pages += [page for i, body in enumerate(TEMPLATES.values()) for page in made_up_site(rng, f"single{i}.example", 1, body.replace("<p>Read our other stories too.</p>", ""))]
    pages += [("https://copies.example/a", "<article><p>Same text.</p></article>", "Same text.")] * 5
    pages += [(f"https://near.example/{i}", f"<article><p>Same long text.</p><p>{i}</p></article>", f"Same long text.\n{i}") for i in range(5)]
    pages += [(None, None, ""), ("no address", "", ""), ("https://plain.example/none", "<nav>menu</nav>", ""), (None, "<p>one</p>", "one")]
    rows = [(i, url, html, "x", 2) for i, (url, html, _) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string, region int").repartition(6)
    found = wrappers.main_texts(frame).collect()
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in found if r.url) == sorted((i, u, t, len(t)) for i, (u, _, t) in enumerate(pages) if u)
    assert len(found) == len(pages) and {r.text for r in found if not r.url} == {"", "one"}


def test_salted_wrappers_equal_those_of_all_pages(spark, monkeypatch):
    monkeypatch.setattr(wrappers, "SALTS", 5)
    pages = made_up_site(random.Random(2), "a.example", 60, TEMPLATES["notice.example"])
    rows = [("a.example", i, html) for i, (_, html, _) in enumerate(pages)]
    whole = wrappers.infer(wrappers.page_wrapper(markup.parse(html)) for _, _, html in rows)
    [row] = wrappers.host_wrappers(spark.createDataFrame(rows, "host string, page_id long, html string")).collect()
    assert wrappers.article_place(wrappers.pickle.loads(row.wrapper)) == wrappers.article_place(whole)
    assert wrappers.article_place(whole)[1] and whole.pages == 60


def shape(part):
    """A wrapper as a regular expression over tags: + repeated, ? optional, _ text slot, = fixed text."""
    if part.label == markup.TEXT:
        name = "_" if part.varies or part.repeated else "="
    else:
        name = f"{'' if part.label.startswith('(') else part.label}({' '.join(map(shape, part.parts))})"
    return name + "+" * part.repeated + "?" * part.optional


@pytest.mark.parametrize(
    "pages, wrapper",
    [
        (["<p>a</p>", "<p>a</p>"], "html(p(=))"),
        (["<p>a</p>", "<p>b</p>"], "html(p(_))"),
        (["<p>a</p><p>b</p><p>c</p>", "<p>d</p>"], "html(p(_)+)"),
        (["<h2>a</h2><p>b</p><h2>c</h2><p>d</p>", "<h2>e</h2><p>f</p>"], "html((h2(_) p(_))+)"),
        (["<h1>a</h1><p>b</p>", "<h1>a</h1><table><tr><td>x</table><p>c</p>"], "html(h1(=) table(tr(td(=)))? p(_))"),
    ],
)
def test_mismatches_become_slots_repeats_and_optional_parts(pages, wrapper):
    assert shape(wrappers.infer(wrappers.page_wrapper(markup.parse(page)) for page in pages)) == wrapper


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><p>a &amp; b<p>c<b>d</b>\n e<br>f</article>", "a & b\ncd e f"),
        ("<article><p>1 < 2 <i>x</i></p><script>if (a</p>b) '</article>'</script>z", "1 < 2 x\nz"),
        ("<article><a title='a > b' href=x>in</a> it's <!-- <p>no</p> -->so", "in it's so"),
        ("<article><div>one <span class=ad>buy<div>now</div></span> two", "one two"),
        ("<article><ul><li>a<li>b<ul><li>c</ul>d</ul><dl><dt>t<dd>d</dl>", "a\nb\nc\nd\nt\nd"),
        ("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after", "deep\nafter"),
        ("<article><p>&nbsp;x&#8217;s\t y</p></p></div>tail</article><aside>no", "x’s y\ntail"),
        ("<", "<"),
        ("<article><p style='display: none'>no</p><p hidden>no</p><p>yes", "yes"),
    ],
)
def test_broken_markup(html, text):
    page = markup.parse(html)
    assert wrappers.article(page, *((lambda place: (place[0], set(place[1])))(wrappers.article_place(wrappers.page_wrapper(page))))) == text


def test_empty_table(spark):
    assert wrappers.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
