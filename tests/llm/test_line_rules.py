"""Test text metrics and boilerplate removal against hand-computed cases and a reference implementation."""

import random
import re

from pyspark.sql import functions as F

from geopadron.llm.line_rules import (
    LineRules,
    apply_quality_rules,
    remove_frequent_lines,
    text_metrics,
)
from tests.llm.texts import (
    DOCUMENTS,
    assert_runs_in_jvm,
    make_documents_df,
    split_words,
)
from tests.support import frame, collect_sorted_rows


def test_text_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\n \n": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "x y z q x y\nz X y z": (10, 10, 0, 0, 6),
        "#1 🏠\u00a0<b>\n#1\n#1\n#1 ": (5, 13, 6, 1, 0),
        " ".join(f"w{n % 70_000:05d}" for n in range(100_000)): (
            100_000,
            600_000,
            0,
            0,
            60_000,
        ),
    }
    metrics_df = make_documents_df(spark, cases).select(
        "doc_id", F.inline(F.array(text_metrics(F.col("text"))))
    )
    assert collect_sorted_rows(metrics_df) == [
        (doc_id, *counts) for doc_id, counts in enumerate(cases.values())
    ]


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, any_size
):
    unique_lines = {
        prefix: " ".join(prefix + letter for letter in "abcdefgh")
        for prefix in "pqrstuv"
    }
    rows = [
        (1, f"Page 1 of 9\n{unique_lines['p']}\n\npage 2 of 9", "news"),
        (2, f"{unique_lines['q']}\n PAGE  22\tof 90", "news"),
        (3, "Page 3 of 9\nbye", "news"),
        (4, f"Page 1 of 9\n{unique_lines['r']}", "blog"),
        *(
            (n, f"Menu\n{unique_lines[prefix]}", None)
            for n, prefix in zip((5, 6, None), "stu")
        ),
        *[(8, unique_lines["v"], "news")] * 30,
        (9, None, "news"),
    ]
    docs = frame(spark, rows, DOCUMENTS).selectExpr(
        "*", "0 AS kept", "1 AS _document", "2 AS n_words", "3 AS line"
    )
    result = apply_quality_rules(docs, LineRules(max_documents=2, min_words=5))
    assert_runs_in_jvm(result)
    assert collect_sorted_rows(
        result.select(
            "doc_id",
            "clean_text",
            "removed_lines",
            "removed_words",
            "base_failed",
            "kept",
        )
    ) == [
        (1, f"{unique_lines['p']}\n", 2, 8, False, True),
        (2, unique_lines["q"], 1, 4, False, True),
        (3, "bye", 1, 4, False, False),
        (4, f"Page 1 of 9\n{unique_lines['r']}", 0, 0, False, True),
        (5, unique_lines["s"], 1, 1, False, True),
        (6, unique_lines["t"], 1, 1, False, True),
        *[(8, unique_lines["v"], 0, 0, False, True)] * 30,
        (9, None, 0, 0, True, False),
        (None, unique_lines["u"], 1, 1, False, True),
    ]


def test_removes_line_found_on_most_pages_of_small_host(spark):
    rows = [
        (n, f"footer\n{'x' * (n + 1)}", "small" if n < 5 else "large")
        for n in range(10)
    ]
    rows += [(n, "y" * n, "large") for n in range(10, 30)]
    modified_df = remove_frequent_lines(frame(spark, rows, DOCUMENTS)).filter(
        "removed_lines > 0"
    )
    assert collect_sorted_rows(modified_df.select("doc_id")) == [(n,) for n in range(5)]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def reference_clean_lines(rows, rules):
    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    lines_by_doc = {
        (host, text): set(map(normalize, text.split("\n"))) for _, text, host in rows
    }
    for doc_id, text, host in rows:
        host_docs, kept_lines, removed_lines = (
            [
                lines
                for (doc_host, _), lines in lines_by_doc.items()
                if doc_host == host
            ],
            [],
            [],
        )
        for line in text.split("\n"):
            doc_frequency = (
                sum(normalize(line) in lines for lines in host_docs)
                if split_words(line)
                else 0
            )
            exceeds_host_share = (
                doc_frequency >= rules.min_documents
                and doc_frequency > rules.max_host_share * len(host_docs)
            )
            (
                removed_lines
                if doc_frequency > rules.max_documents or exceeds_host_share
                else kept_lines
            ).append(line)
        removed_words = len(split_words(" ".join(removed_lines)))
        yield doc_id, "\n".join(kept_lines), len(
            removed_lines
        ), removed_words, removed_words > rules.max_removed_share * len(
            split_words(text)
        )


def test_frequent_line_removal_matches_reference(spark):
    rng = random.Random(6)

    def random_line():
        letter = "abcdefghijklmnopqrstuvwxyz"[min(int(rng.expovariate(0.15)), 25)]
        parts = [
            rng.choice([letter, letter.upper()]),
            str(rng.randrange(500)),
            *letter * (ord(letter) % 4),
        ]
        return rng.choice([" ", "  ", "\t"]).join(parts) if rng.random() < 0.9 else " "

    hosts = rng.choices(["large", "small", None], [10, 1, 3], k=200)
    rows = [
        (n, "\n".join(random_line() for _ in range(rng.randint(0, 6))), host)
        for n, host in enumerate(hosts)
    ]
    rows += [(200 + n, *rows[n % 3][1:]) for n in range(90)]
    expected = list(reference_clean_lines(rows, LineRules()))
    assert {
        (removed_words > 0, depleted) for *_, removed_words, depleted in expected
    } == {(False, False), (True, False), (True, True)}

    cleaned_df = remove_frequent_lines(frame(spark, rows, DOCUMENTS))
    assert (
        collect_sorted_rows(
            cleaned_df.select(
                "doc_id", "clean_text", "removed_lines", "removed_words", "depleted"
            )
        )
        == expected
    )
