"""The rendered site: Markdown, shared URLs, bylines and escaped titles."""

from pyspark.sql import functions as F

from pressroom.functions.markdown import markdown_html
from pressroom.operators.front_matter import parse_front_matter
from pressroom.plans import layouts, site
from pressroom.sources.tables import ASSET_FILES, AUTHORS, LAYOUTS, SOURCE_FILES

MARKDOWN = {
    "one _two_ a_b_c": "<p>one <em>two</em> a_b_c</p>",
    "# Head\r\ntext\r\n\r\n- a\r\n- b\r\nafter": "<h1>Head</h1>\n<p>text</p>\n<ul>\n<li>a</li>\n<li>b</li>\n</ul>\n<p>after</p>",
    "[_x_](/a_b_c?d=1&e) ![p_q_](i_j_k.png)": '<p><a href="/a_b_c?d=1&amp;e"><em>x</em></a> <img alt="p_q_" src="i_j_k.png"></p>',
    "x\n```sh\n# no head\n\n- _a_ <b>\n```\ny": "<p>x</p>\n<pre><code># no head\n\n- _a_ &lt;b&gt;\n</code></pre>\n<p>y</p>",
    "`a_b_ <i>`": "<p><code>a_b_ &lt;i&gt;</code></p>",
    "```\nopen": "<pre><code>open</code></pre>",
    "": "",
}


def test_markdown(spark):
    rows = spark.createDataFrame(list(MARKDOWN.items()), "body string, wanted string")
    for row in rows.select("wanted", markdown_html(F.col("body")).alias("html")).collect():
        assert row.html == row.wanted


def test_each_url_has_one_output(spark):
    def file(file_id, path, fields, body="text"):
        text = f"---\n{fields}\n---\n{body}"
        return file_id, path, path.rpartition("/")[0], text, len(text.encode()), None, None

    parsed = parse_front_matter(
        spark.createDataFrame(
            [
                file(5, "docs/a.md", "title: A <1>\nlayout: ' Post'\nauthor: ' ME'\npermalink: /same/".replace("'", ""), "{{ page.title }} {{ content }}"),
                file(7, "docs/b.md", "title: B\npermalink: /same/"),
                file(8, "_posts/2024-01-02-p.md", "title: P & Q\ndate: 2024-01-02\nlayout: none"),
                file(9, "docs/c.md", "title: C\npermalink: /img/x.png"),
            ],
            SOURCE_FILES,
        )
    )
    authors = spark.createDataFrame([(1, "me", "Mel  <M>", None, None, None)], AUTHORS)
    assets = spark.createDataFrame([(i, p, "image/png", 3, 1, 1, "h", None) for i, p in ((1, "img/x.png"), (2, "img/y.png"))], ASSET_FILES)
    # Made-up templates; the site's title imitates a placeholder.
    templates = spark.createDataFrame(
        [
            (1, "Default", None, "<title>{{ page.title }} | {{ site.title }}</title>{{ content }}{{ page.other }}"),
            (2, "inner", "default ", "<main>{{ content }}</main>"),
            (3, "post", "Inner", '<p class="author">{{ page.author }}</p>{{ content }}<a href="{{ page.url }}">#</a>'),
            (4, "home", "lost", "<h1>{{ site.title }}</h1>{{ content }}"),
        ],
        LAYOUTS,
    )
    full = layouts.with_pieces(layouts.nested(templates), {"title": "{{ page.url }} T&T"})
    found = {r["url"]: r for r in site.render(parsed, authors, assets, {"permalink": "/:year/:title/"}, full).collect()}
    assert {url: (r["kind"], r["source_id"]) for url, r in found.items()} == {
        "/same/": ("page", 5), "/2024/p/": ("page", 8), "/img/x.png": ("page", 9), "/": ("paginator", 1), "/img/y.png": ("asset", 2),
    }
    assert found["/same/"]["html"] == (
        '<title>A &lt;1&gt; | {{ page.url }} T&amp;T</title><main><p class="author">Mel &lt;M&gt;</p>'
        '<p>{{ page.title }} {{ content }}</p><a href="/same/">#</a></main>'
    )
    assert found["/2024/p/"]["html"] == "<p>text</p>"
    assert found["/"]["html"] == '<h1>{{ page.url }} T&amp;T</h1><ul>\n<li><a href="/2024/p/">P &amp; Q</a></li>\n</ul>'
