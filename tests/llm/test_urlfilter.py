"""URL verdicts against a scan of all rules."""

from flowetl.llm.urlfilter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("shop.com", "", "block"), (None, "/", "block"), ("com", "/de/", "block")]
URLS = ["http://a.example.org/en/12?x=/es/", "https://EXAMPLE.ORG/en/2", "http://notexample.org/es/", "http://example.org",
        "http://x.com/de/1", "http://x.com/DE/1", "ftp://shop.com?q=http://b.org/", "no url", None, "", "://", "http:///de/",
        "http://com/fr/a#b", "http://a.example.org./es/", "mailto:a@b.org", "http://x.org/é/1", "http://x.com/de/1"]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *((max(fits)[3], max(fits)[2]) if fits else (None, "allow")))


def test_verdicts(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = [(i // 2, u, "x", "y") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert found == sorted(((i // 2, *plain(u)) for i, u in enumerate(URLS)), key=str)
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.where("false"), default="block").collect()} == {"block"}


def test_tables(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert sorted(map(str, (tuple(r)[1:] for r in found))) == sorted(str(plain(r.url)) for r in pages.collect())
