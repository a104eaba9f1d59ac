"""Test URL rules and path templates against hand-computed results. All hosts and labels are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from gesso.llm import queries
from gesso.llm.url_filter import classify_urls
from tests.llm.corpus import documents, read_parquet_rows, to_sorted_tuples, word


def judged(spark, labelled_urls: list[tuple[str, bool | None]]) -> dict:
    rows = [(page_id, url, label) for page_id, (url, label) in enumerate(labelled_urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label boolean")
    return {
        row.host + row.path: row
        for row in classify_urls(pages, col("label"), queries.URL_RULES).collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.COM/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en", "example.com", "/en", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/fr/http://x\n/y", "net", "/fr/http://x\n/y", "net/fr/", "block"),
        ("ftp://ÉX.net/es/", "Éx.net", "/es/", "net/es/", "block"),
        ("http://x.org" + "/a" * 20_000, "x.org", "/a" * 20_000, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [*enumerate(cases), (2, cases[2]), (None, cases[2])]
    pages = documents(
        spark, [(page_id, case[0]) for page_id, case in rows], "page_id", "url"
    )
    result = classify_urls(
        pages, lit(None).cast("boolean"), queries.URL_RULES
    ).collect()
    assert to_sorted_tuples(row[:5] for row in result) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_merged_bad_templates_block_unlabelled_urls_on_same_host_only(spark):
    labelled_urls = [
        (f"http://site.org/{segment}/{i}", False)
        for segment in ("news", "blog")
        for i in range(60)
    ]
    labelled_urls += [
        (f"http://site.org/{segment}/{word(i)}", True)
        for segment in ("tag", "search")
        for i in range(30)
    ]
    labelled_urls += [
        (f"http://forum.org/u/{word(i)}/{page}", page == "ads")
        for i in range(30)
        for page in ("ads", "faq")
    ]
    labelled_urls += [(f"http://www.example.com/en/{i}", True) for i in range(30)]
    unlabelled_urls = ["site.org/tag/new", "site.org/news/777/", "other.org/tag/new"]
    unlabelled_urls += ["forum.org/u/new/ads", "forum.org/u/new/faq"]
    result = judged(
        spark,
        [
            *labelled_urls,
            ("http://once.org/a", True),
            *((f"http://{url}", None) for url in unlabelled_urls),
        ],
    )

    assert [(result[url].template, result[url].verdict) for url in unlabelled_urls] == [
        ("/search|+1/*", "block"),
        ("/blog|+1/*", "allow"),
        ("/*/*", "allow"),
        ("/*/*/ads", "block"),
        ("/*/*/faq", "allow"),
    ]
    host_bad_rate = (60 + 4 * 121 / 271) / (180 + 4)
    assert result["site.org/tag/new"].badness == pytest.approx(
        (60 + 4 * host_bad_rate) / (60 + 4)
    )
    assert (
        result["www.example.com/en/3"].badness > 0.9
        and result["www.example.com/en/3"].verdict == "allow"
    )


def test_single_bad_label_does_not_block_template(spark):
    labelled_urls = [(f"http://site.org/{i}", i < 10) for i in range(100)]
    assert {
        row.verdict
        for row in judged(spark, [*labelled_urls, ("http://once.org/a", True)]).values()
    } == {"allow"}


def test_empty_input_returns_no_rows(spark):
    assert judged(spark, []) == {}


def test_url_verdicts_classifies_every_page(spark, sample_folder):
    result = queries.url_verdicts(spark, sample_folder).collect()
    assert to_sorted_tuples(row[:1] for row in result) == to_sorted_tuples(
        read_parquet_rows(sample_folder, "pages", "page_id")
    )
    assert {row.verdict for row in result} == {"allow", "block"} and all(
        0 < row.badness < 1 for row in result
    )
