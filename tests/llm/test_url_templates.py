"""All URLs in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

from modelyard.llm import jobs, jobs_sql
from modelyard.llm.url_templates import TemplateTree
from modelyard.runtime.frames import create_literal_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_final_plan,
    to_indexed_pandas,
)


def pages(spark, rows):
    indexed_rows = [(page_id, *row) for page_id, row in enumerate(rows)]
    df = create_literal_table(
        spark, indexed_rows, "page_id long, url string, label int"
    )
    return df.select(
        "*",
        *(
            F.lit(0).alias(name)
            for name in ("host", "path", "template", "name", "uses", "rule")
        ),
    )


def test_templates_generalise_and_are_classified_by_purity(spark, tiny_broadcasts):
    train_rows = [
        *(
            (f"http://a.test/{segment}/{page}.html", 0)
            for segment in ("news", "sport")
            for page in range(300)
        ),
        *(
            (f"http://a.test/news/tag/{'xyz'[page % 3] * page}", 1)
            for page in range(1, 5)
        ),
        *((f"http://a.test/ads/{page}/click", 1) for page in range(60)),
        *(
            (f"http://b.test/{segment}/{page}", page % 2)
            for segment in ("x", "y")
            for page in range(40)
        ),
        *((f"http://spam.test/{page:032x}", 1) for page in range(80)),
        *((f"http://few.test/{page}", 1) for page in range(3)),
        *[("http://unknown.test/a/b/c/d/e", None), (None, 1), ("no scheme", 5)],
    ]
    tree = TemplateTree.fit(pages(spark, train_rows), max_depth=3)
    expected = {
        "https://A.test/ads/777/click?x=1": ("/ads/*/*", "block"),
        "http://a.test/sport/9999.html": ("/sport/*", "allow"),
        "http://b.test/x/5": ("/*/*", "allow"),
        "http://b.test/ads/7/click": ("/*/*/*", "allow"),
        "http://spam.test/new/kind/of/path": ("/*/*/*/**", "block"),
        "http://few.test/1": ("/*", "allow"),
        "http://new.test": ("", "allow"),
    }
    verdicts_df = tree.judge(pages(spark, [(url, None) for url in expected]))
    actual = to_indexed_pandas(verdicts_df, "page_id")
    assert list(zip(actual.template, actual.verdict)) == list(expected.values())
    prior_rate = (4 + 10 * tree.base_rate) / (604 + 10)
    assert actual.purity[0] == pytest.approx((60 + 10 * prior_rate) / (60 + 10))
    assert "Python" not in get_final_plan(
        verdicts_df
    ) and "Arrow" not in get_final_plan(verdicts_df)


def test_deep_branch_is_distinguished_from_siblings(spark):
    # Every first segment is too rare on its own; the deeper branches only have enough pages once those are merged.
    labeled_segments = list(enumerate(["news", "ads"]))
    rows = [
        (f"http://a.test/{'x' * page}/b/c/d/e/f/{segment}", label)
        for label, segment in labeled_segments
        for page in range(1, 61)
    ]
    pages_df = pages(spark, [*rows, ("http://a.test" + "/z" * 500, 0)])
    tree = TemplateTree.fit(pages_df)
    actual = to_indexed_pandas(tree.judge(pages_df), "page_id")
    assert list(actual.verdict) == ["allow"] * 60 + ["block"] * 60 + ["allow"]
    assert actual.template[60] == "/*/*/*/*/*/*/ads" and len(tree.levels) == 7


def test_longest_matching_rule_applies_to_host_and_subdomains(spark):
    expected = {
        "HTTP://Blog.Example.NET/en/É?q=/de/#top": (
            "blog.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.example.com/de/a://b\n": (
            "É.example.com",
            "/de/a://b\n",
            "example.com/de/",
            "block",
        ),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tree = TemplateTree.fit(pages(spark, []))
    verdicts_df = tree.judge(
        pages(spark, [(url, None) for url in expected] * 2), jobs.URL_RULES
    )
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )
    assert tree.judge(pages(spark, [])).count() == 0


def test_extract_visible_text_strips_markup(spark):
    html = '<head><title>t</title></head><script>x="</p>"</script><!-- ad --><p>One &amp; <b>two<br>three<style>cut'
    assert spark.range(1).select(jobs.extract_visible_text(F.lit(html))).first()[
        0
    ].split() == ["One", "two", "three"]


def test_job_matches_sql(spark, small_dir):
    verdicts_df = jobs.url_verdicts(spark, small_dir).drop("template", "purity")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, jobs_sql.URL_RULE_VERDICTS, small_dir)
