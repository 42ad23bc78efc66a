"""Test the URL filter. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from statloom.llm.queries import url_verdicts
from statloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    filter_urls,
    fit_url_model,
)
from tests.llm.corpus import random_words, with_conflicting_columns, write_tables
from tests.support import assert_rows, local_table, physical_plan

LABELLED_URL_SCHEMA = "url string, label int"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "https://WWW.Example.ORG/es/a?b#c": (
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://org/": ("org", "/", "org/", ALLOW),
        "http://a.com/fr/\n://b.org/": ("a.com", "/fr/\n://b.org/", "com/fr/", ALLOW),
        "http://a.com/de/#/fr/": ("a.com", "/de/", "com/de/", BLOCK),
        "http://a.org?/": ("a.org", "", None, BLOCK),
        "http://u@Å.org:80/": ("u@Å.org:80", "/", None, BLOCK),
        "http://cyborg/": ("cyborg", "/", None, BLOCK),
        "://": ("", "", None, BLOCK),
        "example.org/es/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
        f"x://a.org/{'é' * 200_000}": ("a.org", f"/{'é' * 200_000}", "org/", ALLOW),
    }
    pages = pa.table({"page_id": range(len(cases)), "url": list(cases)})
    blocked_only_df = local_table(
        spark, LABELLED_URL_SCHEMA, [("http://a.net/", 1), (None, 0), ("x", None)]
    )
    result_df = url_verdicts(
        spark, write_tables(tmp_path, pages=pages), blocked_only_df
    )
    assert_rows(
        result_df.drop("block_score"),
        [(n, *row) for n, row in enumerate(cases.values())],
    )


def test_model_classifies_unseen_urls_in_jvm_without_shuffle(spark):
    def make_labelled_url(rng):
        host, folder, page = random_words(rng, 3)
        host_term, path_term = rng.choice(
            [("casino", ""), ("", "free-pills"), *[("", "")] * 8]
        )
        return f"https://{host_term}{host}.test/{folder}{path_term}/{page}", int(
            host_term != path_term
        )

    rng = random.Random(1)
    train_df, test_df = (
        local_table(
            spark, LABELLED_URL_SCHEMA, [make_labelled_url(rng) for _ in range(400)]
        )
        for _ in "ab"
    )
    model = fit_url_model(train_df, max_labelled=300)
    correct_df = filter_urls(test_df, model).filter("(verdict = 'block') = (label = 1)")
    assert correct_df.count() >= 396
    plan = physical_plan(
        filter_urls(spark.range(9).selectExpr("string(id) AS url"), model)
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_handles_tied_rules_duplicate_rows_column_conflicts_and_empty_input(spark):
    rules = [UrlRule(BLOCK, "a.test", "/"), UrlRule(ALLOW, "test", "/xy")]
    pages_df = local_table(
        spark, "url string", [("x://a.test/xy",)] * 2 + [("x://b.test/",)]
    )
    empty_df = local_table(spark, LABELLED_URL_SCHEMA, [])
    pages_df = with_conflicting_columns(pages_df, "HOST", "rule", "verdict")
    result_df = filter_urls(pages_df, fit_url_model(empty_df), rules)
    assert_rows(
        result_df.select("rule", "verdict"), [("a.test/", BLOCK)] * 2 + [(None, ALLOW)]
    )
    assert filter_urls(empty_df, UrlModel((0.0,), 0.0), rules).isEmpty()
    with pytest.raises(ValueError, match="maybe"):
        UrlRule("maybe", "test")
