"""URL parts, rules and the learnt verdict."""

from __future__ import annotations

from cabwise.llm.urls import LABELLED_URLS, judge_urls

PAGES = "page_id long, url string, verdict string"


def judged(spark, urls):
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    return [tuple(r) for r in judge_urls(spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], PAGES), labelled).orderBy("page_id").collect()]


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.ORG/es/1?q=/en/": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "https://x.com/fr/?u=http://y.org/": ("x.com", "/fr/", "com/fr/", "allow"),
        "https://x.com/de/É": ("x.com", "/de/É", "com/de/", "block"),
        "x\ny://library.example.net": ("library.example.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    assert [r[1:5] for r in judged(spark, cases)] == list(cases.values())


def test_learnt_verdicts_carry_over_to_new_hosts(spark):
    bad = ["http://grand-casino.example.net/a", "http://pills-shop.example.net/cheap", "http://free-bets-now.example.net/b"]
    good = ["http://thesummer.example.net/en/51", "http://orchestra.example.net/concerts", "http://village.example.net/fr/8"]
    rows = judged(spark, bad + good + ["http://" + "long" * 20_000 + ".example.net/"])
    assert [r[4] for r in rows[:6]] == ["block"] * 3 + ["allow"] * 3
    assert all(0 <= r[5] <= 1 for r in rows) and judged(spark, []) == []
