import html
import re

import pytest

from tallyhouse import cli
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import COMMANDS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    exact_auc,
    collect_rows,
    load_reference_sql,
    fetch_sql_rows,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
    ],
)
def test_report_matches_reference_sql(spark, small_dir, query):
    result = query(spark, small_dir)
    with connect_duckdb(small_dir) as connection:
        expected = connection.sql(load_reference_sql(query))
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_toxicity_on_held_out_labels(spark, small_dir):
    labels = dict(fetch_sql_rows(small_dir, "SELECT doc_id, toxic FROM labels"))
    held_out = [
        row
        for row in queries.toxicity_scores(spark, small_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert exact_auc([(labels[row.doc_id] == 1, row.score) for row in held_out]) > 0.9
    assert sum(labels[row.doc_id] == row.predicted for row in held_out) > 0.95 * len(
        held_out
    )


def test_page_texts_extracts_article_text(spark, small_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in fetch_sql_rows(small_dir, "FROM pages")
    ]
    assert_same_rows(queries.page_texts(spark, small_dir), expected)


def test_detects_declared_licenses(spark, small_dir):
    phrases = {
        "All-rights-reserved": "all rights reserved",
        "Apache-2.0": "under the apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "under the gnu general public license version 3",
        "MIT": "under the mit license",
    }
    texts = fetch_sql_rows(
        small_dir,
        "SELECT doc_id, regexp_replace(lower(text), '[[:punct:][:space:]]+', ' ', 'g') FROM documents",
    )
    expected = [
        (doc_id, ",".join(name for name, phrase in phrases.items() if phrase in text))
        for doc_id, text in texts
    ]
    assert_same_rows(
        queries.declared_licenses(spark, small_dir).select("doc_id", "licenses"),
        expected,
    )


def test_source_mix_meets_per_source_targets(spark, small_dir):
    mix = queries.source_mix(spark, small_dir)
    sources = collect_rows(
        mix.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    assert all(
        size == total_words and sampled_words == int(target) <= 2 * size
        for _, size, target, total_words, sampled_words in sources
    )
    assert sum(source[2] for source in sources) == pytest.approx(
        1.5 * sum(source[1] for source in sources)
    )
    assert mix.filter("taken > 2 * size").isEmpty()


def test_line_dedup_leaves_no_duplicates(spark, small_dir):
    lines = [
        line.strip()
        for (text,) in collect_rows(queries.repeated_lines(spark, small_dir), "text")
        for line in text.split("\n")
    ]
    ((distinct_count,),) = fetch_sql_rows(
        small_dir,
        "SELECT count(DISTINCT line) FROM documents, unnest(split(text, chr(10))) AS t(line)",
    )
    assert (
        0.95 * distinct_count
        < len(set(lines) - {""})
        == len(list(filter(None, lines)))
        <= distinct_count
    )


def test_report_runs_from_cli(spark, tiny_dir, tmp_path):
    argv = [
        "report",
        "page_texts",
        "--data-dir",
        tiny_dir,
        "--output",
        f"{tmp_path}/out",
    ]
    cli.execute(spark, cli.build_parser(COMMANDS).parse_args(argv))
    assert spark.read.parquet(f"{tmp_path}/out").filter("n_chars > 0").count() == len(
        fetch_sql_rows(tiny_dir, "FROM pages")
    )
