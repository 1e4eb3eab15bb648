import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from lotledger.llm.url_filter import ALLOW, BLOCK, build_index, classify_urls
from lotledger.operators.relational import create_literal_df
from tests.llm.corpus import keeps_clashes, add_conflicting_columns
from tests.support import MANY_PARTITIONS_CONF

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/a/",
    "://",
    "http://a",
    "http://a?x=/a/",
    "HTTP://B.A/A/#/b",
    "http://Ä.a/é😀/a\nb",
    "http://ba/a/",
    "http://a:80/a/",
    "http://a./",
    "x://.a/://b/",
    f"http://{'a.' * 20_000}a/{'b/' * 50_000}",
]


def compute_reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = (
        match.groups()
        if (match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == BLOCK,
            domain + path_prefix,
            verdict,
        )
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, ALLOW)),
    )


def verdicts(spark, urls, index, **options) -> Counter:
    pages_df = add_conflicting_columns(
        create_literal_df(spark, zip(urls), "url string"),
        "host",
        "rule",
        "place",
        "blocks",
    )
    classified_rows = classify_urls(pages_df.repartition(2), index, **options).collect()
    assert all(map(keeps_clashes, classified_rows))
    return Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in classified_rows
    )


@pytest.mark.parametrize(
    "options",
    [
        {"segment_bytes": 500},
        {"digest": lambda rule: xxhash64(rule) % 3},
        {"max_index_bytes": 0},
    ],
    ids=["many segments", "colliding digests", "joined"],
)
def test_verdicts_match_brute_force_reference(spark, options):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/a", "/é", "/ab"], k=rng.randrange(3)))

    rules = [(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(90)]
    urls = [
        *EDGE_CASE_URLS,
        *(f"https://{''.join(generate_host_and_path())}?q=/a" for _ in range(600)),
    ]
    index = build_index(create_literal_df(spark, rules, RULES_SCHEMA), **options)
    assert verdicts(spark, urls, index) == Counter(
        compute_reference_verdict(url, rules) for url in urls
    )
    assert "segment_bytes" not in options or len(index.segments) > 2


def test_edge_case_rules_with_fewer_segments_than_tasks(spark, configure):
    configure({**MANY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": 13})
    rules = [
        (None, "/", BLOCK),
        ("", "", BLOCK),
        ("a", "/", None),
        ("B", None, BLOCK),
        ("c", "x", ALLOW),
    ]
    index = build_index(
        create_literal_df(spark, [*rules, ("c", "/x", BLOCK)], RULES_SCHEMA)
    )
    actual = verdicts(spark, [None, "x://a/", "x://b", "x://c/xy"], index)
    assert {row[0]: row[3:] for row in actual} == {
        None: (None, ALLOW),
        "x://a/": (None, ALLOW),
        "x://b": ("b", BLOCK),
        "x://c/xy": ("c/x", BLOCK),
    }
    assert not verdicts(spark, [], index)


def test_uses_default_verdict_without_rules(spark):
    index = build_index(create_literal_df(spark, [], RULES_SCHEMA))
    assert list(verdicts(spark, ["x://a/b"], index, default=BLOCK)) == [
        ("x://a/b", "a", "/b", None, BLOCK)
    ]
