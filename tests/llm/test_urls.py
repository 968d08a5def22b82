import re
from itertools import product

import pytest

from cohortml.llm import urls
from cohortml.llm.queries import URL_RULES
from cohortml.llm.urls import RULE_SCHEMA, apply_url_rules
from cohortml.operators import joins
from cohortml.runtime import create_local_dataframe
from tests.llm.corpora import lower_ascii, with_conflicting_columns
from tests.support.compare import assert_same_rows

# All URLs in this module are synthetic.
HOSTS = "com example.com WWW.Example.com a.www.example.com badexample.com x.net net.org É.net"
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/a?b=/fr/",
    "/es/1#x",
    "?/en/",
    "/fr/" + "x" * 5_000,
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com:80/en/",
    "a?u=http://x.net/fr/",
]
RULES = [
    *URL_RULES,
    ("block", "ORG", None),
    ("allow", "x.net", "/e"),
    ("block", "com", "/"),
]


def pages(spark, rows):
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string"
    ).repartition(3)


def reference_url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_text := suffix.lower() + (prefix or "")), verdict, rule_text)
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix.lower()}") and path.startswith(prefix or "")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes, broadcast_bytes", [(4, 1 << 20), (1, 0)])
def test_verdicts_match_reference(spark, monkeypatch, prefix_bytes, broadcast_bytes):
    """One-byte hash prefixes collide for most URL expressions, forcing a full digest comparison."""
    monkeypatch.setattr(urls, "DIGEST_PREFIX_BYTES", prefix_bytes)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    rules = [
        *RULES,
        *RULES[:2],
        *[("block", f"unused{n}.com", "/en/") for n in range(600)],
    ]
    page_urls = [
        f"https://{host}{path}" for host, path in product(HOSTS.split(), PATHS)
    ]
    rows = [
        *enumerate(page_urls + EDGE_CASE_URLS),
        (3, page_urls[3]),
        (None, page_urls[12]),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, rows), "host", "rule", "page", "winner", "prefix", "digest"
    )
    result_df = apply_url_rules(
        pages_df, create_local_dataframe(spark, rules, RULE_SCHEMA)
    )
    expected = [
        (page_id, *reference_url_verdict(url, rules), "mine") for page_id, url in rows
    ]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict", "page"), expected
    )


def test_empty_tables(spark):
    empty_rules_df = create_local_dataframe(spark, [], RULE_SCHEMA)
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a.com/")]), empty_rules_df, default="block"
    )
    assert_same_rows(result_df.select("rule", "verdict"), [(None, "block")])
    assert not apply_url_rules(
        pages(spark, []), create_local_dataframe(spark, RULES, RULE_SCHEMA)
    ).collect()


@pytest.mark.parametrize(
    "rule",
    [
        (None, "com", "/"),
        ("maybe", "com", "/"),
        ("block", None, "/"),
        ("block", "com", "x"),
    ],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="Unusable rule"):
        apply_url_rules(
            pages(spark, []), create_local_dataframe(spark, [rule], RULE_SCHEMA)
        )
