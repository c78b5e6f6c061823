"""Rules and learned path templates on addresses made up for the tests."""

from paddock.llm.queries import URL_RULES
from paddock.llm.url_templates import judge_urls

SCHEMA = "page_id long, url string, host int, template string"


def judged(spark, urls, rules):
    table = spark.createDataFrame([(i, u, 1, "clash") for i, u in enumerate(urls)], SCHEMA)
    return judge_urls(table, rules).orderBy("page_id").collect()


def test_longest_rule_decides(spark):
    cases = {
        "https://www.Example.COM/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "ftp://com/#a": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?b/c": ("a.com", "", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "a\nb://É.NET/fr/\n?": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://x://a.com/": ("x:", "//a.com/", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.com:80/" + "deep/" * 3000: ("a.com:80", "/" + "deep/" * 3000, None, "allow"),
    }
    out = judged(spark, [*cases, None], URL_RULES)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in out] == [*cases.values(), cases[None]]
    assert judged(spark, [], URL_RULES) == []


def test_templates_generalise_and_reject(spark):
    """A host's shop is known to be bad by some pages; pages of the same template without a rule fall with them."""
    rules = {"a.org/shop/x": "block", "a.org/news/": "allow", "a.org/press/": "allow"}
    urls = [f"http://a.org/shop/x{'abcdefgh'[i % 8]}{'klmnopqr'[i // 8]}/{i}" for i in range(60)]
    urls += [f"http://a.org/shop/y{i}{'abcdefgh'[i % 8]}/{i}" for i in range(5)]
    urls += [f"http://a.org/{part}/{i}" for part in ("news", "press") for i in range(30)]
    urls += ["http://a.org/news", "http://a.org/other/1", "http://b.org/shop/ya/1"]
    out = judged(spark, urls, rules)
    assert {r["template"] for r in out[:60]} == {"/shop/*/#"}
    assert all(r["verdict"] == "block" and r["rule"] is None for r in out[60:65])
    assert {r["template"] for r in out[65:125]} == {"/news|press/#"}
    assert [r["verdict"] for r in out[125:]] == ["allow"] * 3
