"""URL rules against a direct reading of them, and verdicts by the character models."""

import re

from loanlens.llm.url_filter import judged_urls

RULES = {"org/": "allow", "example.org/es/": "block", "com/": "block"}
URLS = ["http://a.org/x", "HTTP://Sub.Example.ORG/es/1?q#f", "http://example.org", "http://example.org/es", "http://forg/x", None, "no scheme", "://", "http://x.net/a://b", "http://é.net/ñ", "http://b.com?x/", "http://b.com/"]


def parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_and_model(spark):
    good = [f"http://gardenbooks{i}.{t}/reading/{i}" for i in range(60) for t in ("org", "net")]
    bad = [f"http://casinospins{i}.{t}/jackpot/{i}" for i in range(60) for t in ("com", "net")]
    urls = [*URLS, *good, *bad]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").repartition(4)
    got = {r.page_id: r for r in judged_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == parts(url)
        assert got[i].verdict == RULES.get(got[i].rule, got[i].verdict)
        if ".net/reading" in (url or "") or ".net/jackpot" in (url or ""):
            assert got[i].verdict == ("allow" if "reading" in url else "block")
    assert judged_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judged_urls(pages, {}).collect()} == {"allow"}


def test_score_reads_the_whole_url(spark):
    # URLs made up for the test: the query alone tells good from bad.
    taught = [f"https://{host}.org/p?{word}={i}" for i in range(40) for host, word in (("good", "paper"), ("bad", "casino"))]
    asked = ["https://new.net/p?paper=1", "https://new.net/p?casino=1", "new.net/p?paper=1", "new.net/p?casino=1"]
    pages = spark.createDataFrame(list(enumerate(taught + asked)), "page_id long, url string")
    rows = judged_urls(pages, {"good.org": "allow", "bad.org": "block"}).where(f"page_id >= {len(taught)}").collect()
    score = {r.page_id - len(taught): r.score for r in rows}
    assert score[0] > score[1] and score[2] > score[3]
