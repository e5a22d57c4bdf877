"""URL rules and their spread over aliases. All addresses are made up for the test."""

from lookbook.llm.urls import judge_urls

RULES = [("allow", "com/"), ("block", "bad.com/x/"), ("allow", "ok.bad.com/x/"), ("block", "net/es/")]
CANONICAL = '<html><head><link href="{}" rel="canonical"></head></html>'
PAGES = [
    ("https://bad.com/x/1", "", "block", "bad.com/x/"),
    ("https://OK.bad.com/x/1?q=1", "", "allow", "ok.bad.com/x/"),
    ("https://notbad.com/x/1", "", "allow", "com/"),
    ("http://mirror.org/1", CANONICAL.format("https://bad.com/x/1"), "block", None),
    ("http://www.mirror.org/1/#top", "", "block", None),
    ("http://copy.org/7.html", CANONICAL.format("/8"), "block", None),
    ("http://m.copy.org/8", CANONICAL.format("//far.net/es/2"), "block", None),
    ("http://both.org/", CANONICAL.format("http://far.net/es/3"), "allow", None),
    ("http://both.org/a", "", "allow", None),
    ("http://free.org/es/", "", "allow", None),
    ("http://shop.org/index.php?id=1", CANONICAL.format("http://far.net/es/4"), "block", None),
    ("http://shop.org/index.php?id=2", "", "allow", None),
    ("http://shop.org/index.php", "", "allow", None),
    ("http://www.shop.org/index.php?utm_source=x&id=1#top", "", "block", None),
    ("http://shop.org/a?id=3&v=1", CANONICAL.format("?v=2&amp;id=3"), "block", None),
    ("http://shop.org/a?v=2&id=3", CANONICAL.format("http://far.net/es/5?x=/com/"), "block", None),
    ("http://www.mirror.org/1?utm_source=x&gclid=2", "", "block", None),
    ("no address", "", "allow", None),
    (None, None, "allow", None),
    ("://", "", "allow", None),
]


def test_rules_and_aliases(spark):
    rows = [(i, url, html, "clash") for i, (url, html, *_) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    redirects = spark.createDataFrame([("http://both.org", "http://ok.bad.com/x/5")], "from_url string, to_url string")
    got = judge_urls(pages.union(pages), RULES, redirects).collect()
    assert len(got) == 2 * len(PAGES)
    for row in got:
        _, _, verdict, rule = PAGES[row.page_id]
        # The root page is reached by a redirect to an allowed address, which outweighs its blocked link.
        assert (row.verdict, row.rule) == (verdict, rule), row


def test_host_and_path(spark):
    urls = ["HTTPS://A.Com/B?c", "x://h#f/y", "x://h?f/y", "a://b://c/d", "x:/h/p"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path) for r in judge_urls(pages, RULES).collect()}
    assert got == {0: ("a.com", "/B"), 1: ("h", ""), 2: ("h", ""), 3: ("b:", "//c/d"), 4: ("", "")}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0
