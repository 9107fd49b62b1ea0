import re
from itertools import product

import pyarrow.parquet as pq

from amberline.llm.jobs import URL_RULES, url_verdicts
from amberline.llm.url_filter import apply_url_rules
from tests.llm.corpus import collect_sorted_by_id

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id long, url string, host string"


def reference_url_filter(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_sample_pages_match_reference(spark, medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], *reference_url_filter(page["url"], URL_RULES))
        for page in pages
    ]
    assert collect_sorted_by_id(url_verdicts(spark, medium_dir)) == expected
    assert {row[-1] for row in expected} == {"allow", "block"}


def test_handles_edge_case_urls_ties_and_prefix_collisions_without_broadcast(
    spark, as_if_large
):
    hosts = [
        "example.org",
        "A.b.EXAMPLE.org",
        "badexample.org",
        "org",
        "example.org:80",
        "É.com",
        "",
        "a.bc.",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/x",
        "/en/12?q=/de/",
        "#/de/",
        "/de/ü\n",
        "/x://example.org/es/",
        "/xy",
    ]
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://a.bc/xy",
        "h://" + "a." * 5000 + "org/" + "x" * 100_000,
    ]
    urls += [f"https://{host}{path}" for host, path in product(hosts, paths)]
    rules = [
        *URL_RULES,
        ("allow", "a.bc", "/"),
        ("block", "bc", "/xy"),
        ("allow", "com", "/de/"),
    ]
    rules += [("block", f"other{n}.org", "/") for n in range(300)]
    pages_df = spark.createDataFrame(
        [(n, url, "clash") for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), prefix_bytes=1
    )
    assert [row[1:] for row in collect_sorted_by_id(result_df)] == [
        reference_url_filter(url, rules) for url in urls
    ]


def test_handles_nulls_duplicates_and_empty_tables(spark):
    pages_df = spark.createDataFrame([(None, "http://a.net/x", None)] * 2, PAGE_SCHEMA)
    incomplete_rules = [(None, "a.net", "/"), ("allow", None, "/")]
    rules_df = spark.createDataFrame(
        [("block", "NET", None)] * 2 + incomplete_rules, RULE_SCHEMA
    )
    assert (
        apply_url_rules(pages_df, rules_df).collect()
        == [(None, "a.net", "/x", "net", "block")] * 2
    )
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), "block").collect()
        == [(None, "a.net", "/x", None, "block")] * 2
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
