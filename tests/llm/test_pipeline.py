"""Test that each pipeline stage removes exactly the expected documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import column
from understudy.llm.queries import load
from understudy.llm.stages import materialize
from understudy.session import create_local_df


def write_tables(spark, data_path, rows, labels, benchmark_rows) -> str:
    corpus(spark, rows).write.parquet(f"{data_path}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_path}/labels.parquet"
    )
    benchmark = create_local_df(spark, benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(f"{data_path}/benchmark.parquet")
    return str(data_path)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(20, 999)
    clean = [(i, generate_text(150, i), "en", f"source {i % 3}") for i in range(100)]
    # Deliberately low-quality texts.
    low_quality = [(100 + i, " | ".join(words(60, 200 + i))) for i in range(20)]
    injected = [(200, clean[0][1]), (201, apply_random_edits(clean[1][1], 1, 1))]
    injected += [
        (202, f"{generate_text(99, 300)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    labels = [(i, int(i < 100)) for i in range(0, 120, 2)]
    data_path = write_tables(
        spark, tmp_path, clean + low_quality + injected, labels, [(1, benchmark_text)]
    )

    docs = spark.read.parquet(f"{data_path}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, data_path)).rows
        assert output_df.columns == docs.columns
        removed_ids[name] = set(column(docs, "doc_id")) - set(
            column(output_df, "doc_id")
        )
        docs = output_df
    assert removed_ids["quality"] & set(range(9004)) == {
        *range(100, 120),
        9001,
        9002,
        9003,
    }
    assert removed_ids["near_duplicates"] == {200, 201} and removed_ids[
        "decontamination"
    ] == {202}
    # English is 43% of the words and 45% of the sample, so about half of its documents are dropped.
    assert 35 < len(removed_ids["mixing"] & set(range(100))) < 60
    assert not removed_ids["sharding"] and set(column(docs, "shard")) == set(range(8))


def test_mixing_downsamples_large_source(spark):
    rows = [
        (i, generate_text(20, i % 50), "en", "small" if i < 100 else "large")
        for i in range(1000)
    ]
    counts = Counter(
        column(corpus_pipeline.mix_sources(spark, corpus(spark, rows), ""), "source")
    )
    assert counts["small"] >= 97 and abs(counts["large"] - 400) < 50


def test_full_run_produces_balanced_shards_of_unmodified_documents(spark, small_dir):
    docs = load(spark, small_dir)
    result = corpus_pipeline.run(spark, small_dir)
    assert result.select(docs.columns).exceptAll(docs).isEmpty()
    sizes = Counter(column(result, "shard"))
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert 0.2 < sizes.total() / docs.count() < 0.6


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert {"doc_id", "text", "shard", "slot"} <= set(
        result.columns
    ) and not result.collect()
