import random
import re

import pytest

from tenderlake.llm.queries import URL_RULES
from tenderlake.llm.url_filter import judge_urls, build_rule_table
from tenderlake.operators import joins
from tests.building import make_df, rows_of

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def get_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    result = judge_urls(make_df(spark, PAGES_SCHEMA, enumerate(urls)), rules, **options)
    return [
        row[1:] for row in rows_of(result, "page_id", "host", "path", "rule", "verdict")
    ]


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://M.Example.ORG/es/a?b#c": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/1999": (
            "example.org",
            "/en/1999",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.com/de/?u=http://a.org/": ("É.com", "/de/", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_url_verdicts(spark, cases, build_rule_table(spark, URL_RULES)) == list(
        cases.values()
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_prefix_collisions_do_not_affect_verdicts(
    spark, monkeypatch, hot_keys, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10**6 if is_broadcast else 0)
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    pages = [generate_host_and_path() for _ in range(400)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]

    urls = [f"https://{host}{path}" for host, path in pages]
    result = get_url_verdicts(
        spark,
        urls,
        make_df(spark, RULES_SCHEMA, rules),
        prefix_bytes=1,
        default="review",
    )
    assert result == [get_expected_verdict(*page) for page in pages]


def test_handles_incomplete_rules_and_empty_rule_table(spark):
    rules = [("block", "A.example", None), ("block", None, "/"), (None, "example", "/")]
    rules += [("block", "", "/")]
    urls = ["http://a.example", "http://b.example/", "file:///etc"]
    verdicts = [
        row[2:]
        for row in get_url_verdicts(spark, urls, make_df(spark, RULES_SCHEMA, rules))
    ]
    assert verdicts == [("a.example", "block"), (None, "allow"), (None, "allow")]
    assert {
        row[2:] for row in get_url_verdicts(spark, urls, build_rule_table(spark, []))
    } == {(None, "allow")}


def test_plan_uses_broadcast_join_on_prefix_only_without_python_udfs(spark, capsys):
    judge_urls(
        make_df(spark, PAGES_SCHEMA, [(1, "http://a.org/")]),
        build_rule_table(spark, URL_RULES),
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(r"BroadcastHashJoin \[prefix#\w+\], \[prefix#\w+\]", plan)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
