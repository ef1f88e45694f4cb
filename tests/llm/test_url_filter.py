import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strayscope.llm import queries
from strayscope.llm.url_filter import RuleTrie, apply_url_rules
from tests.llm.corpus import documents, collect_sorted_rows, with_conflicting_columns
from tests.tables import assert_same_rows, physical_plan, run_sql

# Synthetic test URLs, many of them deliberately malformed.
EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.net/en/",
        "://",
        "://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://a.net#/",
        "x://.net/",
    ],
    *[
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://example.net//en/",
    ],
    *[
        "http://myexample.net/en/",
        "http://planet/",
        "http://example.net:80/en/",
        "ftp://u@x.org/fr/",
        "ftp://É.net./",
    ],
    *[
        "http://x.com/?u=http://a.net/",
        "a\nb://x.org/fr/\n",
        "http://" + "a." * 9000 + "example.com/de/" + "b/" * 9000,
    ],
]

hosts = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
paths = st.lists(st.sampled_from(["/", "/x", "/xy"]), max_size=3).map("".join)


def make_rules_df(spark, *rules):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


@given(
    st.lists(st.tuples(hosts, paths, st.sampled_from(["allow", "block"])), max_size=30),
    hosts,
    paths,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        (len(rule_host), len(rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}")
        and (
            path == rule_path
            or path.startswith(
                rule_path if rule_path.endswith("/") else f"{rule_path}/"
            )
        )
    ]
    actual = RuleTrie(rules).longest_match(host, path)
    assert (actual and actual[2:]) == (
        max(matching_rules)[2:] if matching_rules else None
    )


@pytest.mark.parametrize("trie_bytes", [15, 10_000])
def test_rule_precedence_with_single_and_multiple_passes(spark, trie_bytes):
    rules = [
        ("A.com", None, "allow"),
        ("a.com", "/ads", "allow"),
        ("a.com", "/ads", "block"),
        ("m.a.com", "", "allow"),
    ]
    urls = [
        "http://a.com",
        "http://a.com/ads/1",
        "http://a.com/ads/1",
        "http://m.a.com/ads",
        "http://b.com/",
        None,
    ]
    pages_df = with_conflicting_columns(documents(spark, urls, [0, 1, 1, 2, 3, None]))
    verdicts_df = apply_url_rules(
        pages_df,
        make_rules_df(spark, *rules),
        url="text",
        default="block",
        trie_bytes=trie_bytes,
    )
    expected = [
        ("a.com", "allow"),
        *[("a.com/ads", "block")] * 2,
        ("m.a.com", "allow"),
        *[(None, "block")] * 2,
    ]
    assert [
        row[1:] for row in collect_sorted_rows(verdicts_df, "doc_id", "rule", "verdict")
    ] == expected
    assert verdicts_df.columns == pages_df.columns


def test_host_parsing_strips_userinfo_port_and_trailing_dot(spark):
    # These URLs and usernames are synthetic test data.
    obfuscated_urls = [
        "http://a.com:8080/x",
        "http://A.com./",
        "http://me:p@ss@a.com",
        "http://b.com@a.com.:/",
    ]
    allowed_url_hosts = {
        "http://a.com@b.com/": "b.com",
        "http://[::1]:80/": "[::1]",
        "http://[::1]/": "[::1]",
        None: "",
    }
    verdicts_df = apply_url_rules(
        documents(spark, [*obfuscated_urls, *allowed_url_hosts]),
        make_rules_df(spark, ("a.com", None, "block")),
        url="text",
    )
    expected = [("a.com", "block")] * len(obfuscated_urls) + [
        (host, "allow") for host in allowed_url_hosts.values()
    ]
    assert [
        row[1:] for row in collect_sorted_rows(verdicts_df, "doc_id", "host", "verdict")
    ] == expected


def test_empty_tables(spark):
    pages_df = documents(spark, ["http://a.com/"])
    assert collect_sorted_rows(
        apply_url_rules(pages_df, make_rules_df(spark), url="text"), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            pages_df.limit(0), make_rules_df(spark, *queries.URL_RULES), url="text"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("a/b", "/", "block"),
        ("a", "x", "block"),
        ("a", "/", None),
    ],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(ValueError, match="1 rules lack"):
        apply_url_rules(documents(spark, []), make_rules_df(spark, rule), url="text")


def test_verdicts_match_reference_sql_without_shuffle(spark, medium_dir, tmp_path):
    pq.write_table(
        pa.table({"page_id": range(len(EDGE_CASE_URLS)), "url": EDGE_CASE_URLS}),
        tmp_path / "pages.parquet",
    )
    for data_dir in (medium_dir, str(tmp_path)):
        verdicts_df = queries.page_verdicts(spark, data_dir)
        assert_same_rows(verdicts_df, run_sql(data_dir, queries.PAGE_VERDICTS_SQL))
        assert "Exchange" not in physical_plan(
            verdicts_df
        ) and "html" not in physical_plan(verdicts_df)
