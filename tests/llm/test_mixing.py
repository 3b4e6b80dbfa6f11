"""Test that source mixing meets its targets, favours quality, and runs entirely in the JVM."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, read_sample_table
from tests.support.results import collect_by_key, collect_rows
from voltlake.llm.corpus import build_training_mix
from voltlake.llm.mixing import (
    SYMBOL_RUN_PATTERN,
    WORD_PATTERN,
    exponential_key,
    mix_sources,
    round_robin_weights,
    word_count,
)
from voltlake.llm.queries import source_mix


def compute_expected_targets(source_sizes: dict) -> dict:
    """Allocate the budget by weight, redistributing any excess over twice a source's size."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while True:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    documents = read_sample_table(sample_dir, "documents").to_pylist()
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"])) for row in documents
    }
    rows_by_source = defaultdict(list)
    for row in collect_rows(source_mix(spark, sample_dir)):
        assert row["size"] == word_counts.pop(row["doc_id"])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        rows_by_source[row["source"]].append(row)
    assert not word_counts

    source_sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {row["source_size"] for row in rows} == {source_sizes[source]}
        assert [row["target"] for row in rows] == pytest.approx([target] * len(rows))
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(r["size"] for r in rows) / 2
        )
        assert (
            max(row["copies"] for row in rows) - min(row["copies"] for row in rows) <= 1
        )


def test_sampling_selects_lowest_keys_and_favours_quality(spark):
    documents_df = spark.range(6000).selectExpr("id AS doc_id", "'one' AS source")
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    lowest_keys_df = documents_df.orderBy(
        exponential_key(F.col("doc_id"), quality, 0)
    ).limit(600)
    expected_ids = {row.doc_id for row in lowest_keys_df.collect()}
    for input_df in (documents_df, documents_df.repartition(7)):
        mixed_df = mix_sources(
            input_df, round_robin_weights([1]), F.lit(10), quality, budget_share=1.1
        )
        copies = collect_by_key(mixed_df, "doc_id", "mix.copies")
        assert copies == {
            doc_id: 1 + (doc_id in expected_ids) for doc_id in range(6000)
        }
    counts_by_parity = Counter(doc_id % 2 for doc_id in expected_ids)
    assert 3 < counts_by_parity[0] / counts_by_parity[1] < 4.7


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b\tc\x0bd e", None, "é"),
        (2, None, None, "é"),
        (3, "", None, "silent"),
        (4, "word " * 200_000, None, "Z"),
        (5, "twice over", None, None),
        (5, "twice over", None, None),
        (None, "no id here", None, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    mixed_df = build_training_mix(documents_df, "result")
    assert mixed_df.columns == [*documents_df.columns, "result"]
    source_sizes = {"é": 4, "silent": 0, "Z": 200_000, None: 4, "": 3}
    actual = collect_rows(mixed_df.select("source", "result.*"))
    assert len(actual) == len(rows)
    assert {row["source"]: row["source_size"] for row in actual} == source_sizes
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(
        compute_expected_targets(source_sizes)
    )
    assert {row["copies"] for row in actual if row["source"] in ("é", None, "")} == {2}


def test_result_does_not_rescan_documents(spark, sample_dir):
    input_files = source_mix(spark, sample_dir).inputFiles()
    assert input_files and not any("documents.parquet" in path for path in input_files)


@pytest.mark.parametrize("columns", [["doc_id", "source"], ["key", "size", "_pool"]])
def test_column_projection_does_not_change_mix_decisions(spark, either_path, columns):
    rows = [
        (n, "word " * (n % 7) + "#1 " * (n % 3), None, "abc"[n % 3]) for n in range(60)
    ]
    rows += [
        rows[4],
        (4, "same id", None, "b"),
        (None, "no id", None, "b"),
        (60, "no source"),
    ]
    rows += [(61, None, None, "b"), (62, "", None, ""), (None, None)]
    documents_df = create_documents_df(spark, rows)
    projected_df = build_training_mix(documents_df, "result", columns)
    expected_df = build_training_mix(documents_df, "result").select(*columns, "result")
    assert projected_df.dtypes == expected_df.dtypes
    assert Counter(projected_df.collect()) == Counter(expected_df.collect())
    assert build_training_mix(documents_df.limit(0), "result", columns).collect() == []


@pytest.mark.parametrize(
    ("pattern", "as_ranges"),
    [
        (WORD_PATTERN, r"[^\x20\x09-\x0D]+"),
        (SYMBOL_RUN_PATTERN, r"[0-9#-&*+/<->@\[-`{-~]+"),
    ],
    ids=["words", "symbols"],
)
def test_patterns_without_ranges_match_range_based_equivalents(
    spark, pattern, as_ranges
):
    assert "-" not in pattern
    characters = [
        chr(codepoint)
        for codepoint in range(0x11000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        None,
        b"",
        b" \t\r\n",
        *(sep.join(characters).encode() for sep in ("", " ", "a")),
    ]
    # Synthetic invalid UTF-8.
    texts.append(b"\xff1 \xe2\x82 #\xc3\n\xf0\x9f$")
    raw_df = spark.createDataFrame([(text,) for text in texts], "raw binary")
    text = F.col("raw").cast("string")
    actual, expected = (
        F.regexp_extract_all(text, F.lit(p), 0) for p in (pattern, as_ranges)
    )
    assert raw_df.where(~actual.eqNullSafe(expected)).count() == 0


def test_source_without_weight_gets_zero_copies(spark):
    documents_df = create_documents_df(
        spark, [(1, "a b", None, "wanted"), (2, "c d", None, "other")]
    )
    size, quality = word_count("text"), F.lit(None)
    mixed_df = mix_sources(
        documents_df, lambda source: F.when(source == "wanted", 1), size, quality
    )
    assert collect_by_key(mixed_df, "doc_id", "mix.copies") == {1: 2, 2: 0}


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, capsys):
    mixed_df = build_training_mix(create_documents_df(spark, []))
    assert mixed_df.count() == 0
    mixed_df.explain(extended=True)
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
