"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages process text without truncation, return an
empty DataFrame for empty input, and pass through extra columns regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from understudy.llm.decontamination import decontaminate
from understudy.llm.jaccard import drop_near_duplicates
from understudy.llm.quality import fit_quality_model
from understudy.llm.queries import (
    SCORE_THRESHOLD,
    SHARDS,
    TOPIC_COLUMN,
    sample_to_mixture,
    load,
    load_training_labels,
)
from understudy.llm.sharding import assign_shards
from understudy.llm.stages import materialize


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or blank text.

    The filter depends only on text: duplicate rows get the same result and other nulls are ignored.
    """
    model = fit_quality_model(docs, load_training_labels(spark, sf_dir, "quality"))
    return model.keep_good(docs, SCORE_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID from each cluster of exact or near duplicates.

    A null ID is kept only if its cluster has no non-null ID, and ties are broken by text hash.
    Rows with null or empty text are never treated as duplicates and are all retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null or empty text never matches.

    The filter depends only on text: duplicate rows get the same result and other nulls are ignored.
    """
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus, by word count, to match the target mixture.

    A null source or language is its own category. Null or empty text has no words or topic and is
    sampled like any other document without a topic. Duplicate rows are sampled together. Raises
    an error if the targets cannot be approximately met.
    """
    sampled_df, _ = sample_to_mixture(docs)
    return sampled_df.drop(TOPIC_COLUMN)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, overwriting any columns with those names.

    A null source is its own category, and null or empty text gets no special handling. Duplicate
    rows are assigned separate slots.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs
