from __future__ import annotations

import random

import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_rows
from worklens.llm import urls
from worklens.llm.urls import build_rule_index, classify_urls, page_url_verdicts
from worklens.operators.frames import create_local_df

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x=/fr/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#top": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?next=http://a.net/es/": ("example.com", "", None, "allow"),
    "://net/es/\nmore": ("net", "/es/\nmore", "net/es/", "block"),
    "http://É..net/fr/": ("É..net", "/fr/", "net/fr/", "block"),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
    f"http://{'a.' * 200_000}net/es/": (
        f"{'a.' * 200_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_rule_index(spark, rules, **options):
    return build_rule_index(
        with_conflicting_columns(
            create_local_df(spark, rules, "rule string, verdict string"), "digest"
        ),
        **options,
    )


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_multi_segment_index_matches_linear_scan_despite_hash_collisions(
    spark, monkeypatch, digest_bits
):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        path = "".join(
            f"/{part}" for part in rng.choices(["", "x", "é"], k=rng.randint(0, 3))
        )
        return ".".join(rng.choices("abcd", k=rng.randint(2, 4))), path

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(200)
    }
    pages = [generate_host_and_path() for _ in range(400)]

    def classify_by_linear_scan(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "block")
        )

    monkeypatch.setattr(urls, "SEGMENT_BYTES", 1000)
    index = make_rule_index(
        spark,
        [("".join(rule), verdict) for rule, verdict in rules.items()],
        digest_bits=digest_bits,
    )
    assert len(index.segments) > 2
    classified_df = classify_urls(
        table(spark, "pages", enumerate(f"http://{''.join(page)}" for page in pages)),
        index,
        "block",
    )
    assert collect_sorted_rows(classified_df, "page_id", "rule", "verdict") == [
        (n, *classify_by_linear_scan(*page)) for n, page in enumerate(pages)
    ]


def test_handles_edge_case_rules_duplicate_rows_and_conflicting_columns(spark):
    rules = [
        ("A.test/", "allow"),
        ("a.test/", "block"),
        ("/", "block"),
        (None, "block"),
        ("b.test", None),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "pages", [(1, "x://a.test/")] * 2 + [(None, "x://b.test/")]),
        "HOST",
        "verdict",
    )
    index = make_rule_index(spark, rules)
    assert collect_sorted_rows(
        classify_urls(pages_df, index), "page_id", "verdict", "row"
    ) == [
        (None, "allow", "extra"),
        *[(1, "block", "extra")] * 2,
    ]
    assert classify_urls(table(spark, "pages"), index).collect() == []
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, make_rule_index(spark, [])), "rule", "verdict"
        )
        == [(None, "allow")] * 3
    )
    with pytest.raises(ValueError, match="max_bytes"):
        make_rule_index(spark, rules, max_bytes=10)
