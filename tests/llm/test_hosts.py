"""Url parts, rule choice and the flow of trust between hosts."""

from lawsift.llm import hosts

RULES = [hosts.Rule.parse("org/", "allow"), hosts.Rule.parse("bad.org/", "block"), hosts.Rule.parse("good.org/x/", "allow")]


def test_rules_then_links_decide(spark, scratch):
    link = '<a href="{}">x</a>'
    pages = spark.createDataFrame(
        [
            (1, "HTTP://A.Org/p?q", link.format("https://friend.net/")),
            (2, "http://bad.org/", None),
            (3, "http://farm.net/", link.format("//bad.org/buy")),
            (4, "http://friend.net#t", ""),
            (5, None, None),
            (6, "no url", ""),
            (7, "http://sub.bad.org/x/", ""),
            (8, "http://org.net:80/a://b/c", ""),
        ],
        "page_id long, url string, html string",
    )
    got = {r["page_id"]: tuple(r)[1:] for r in hosts.judge_urls(pages, RULES, scratch + "/h").collect()}
    assert got == {
        1: ("a.org", "/p", "org/", "allow"),
        2: ("bad.org", "/", "bad.org/", "block"),
        3: ("farm.net", "/", None, "block"),
        4: ("friend.net", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("sub.bad.org", "/x/", "bad.org/", "block"),
        8: ("org.net:80", "/a://b/c", None, "allow"),
    }
    assert hosts.judge_urls(pages.limit(0), RULES, scratch + "/none").count() == 0


def test_distrust_travels_far_in_a_large_collection(spark, scratch):
    """Most blocked hosts have no links, so the few linked ones hold a tiny share of all distrust."""
    chain = ["x0.bad.org", *(f"farm{i}.net" for i in range(5))]
    linked = [(i, f"http://{host}/", f'<a href="http://{to}/">x</a>') for i, (to, host) in enumerate(zip(chain, chain[1:]))]
    pages = spark.createDataFrame(linked + [(100 + i, f"http://x{i}.bad.org/", "") for i in range(5000)], "page_id long, url string, html string")
    verdicts = hosts.judge_urls(pages, RULES, scratch + "/h").where("page_id < 100").select("verdict").collect()
    assert [r[0] for r in verdicts] == ["block"] * 5
