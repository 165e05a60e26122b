"""Predefined corpus jobs. Each takes a SparkSession and a data directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

import os
import zlib

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.sql import literal, with_columns
from understudy.llm.arrays import Ragged
from understudy.llm.decontamination import flag_contaminated
from understudy.llm.documents import TEXT_BYTES
from understudy.llm.embeddings import find_near_duplicates
from understudy.llm.jaccard import similarity_classes
from understudy.llm.lines import drop_repeated_lines
from understudy.llm.mixing import Marginal, fit_mixture
from understudy.llm.neighbours import VantagePointIndex
from understudy.llm.quality import fit_quality_model
from understudy.llm.repeats import remove_duplicate_substrings
from understudy.llm.sharding import assign_shards
from understudy.llm.tasks import Columns
from understudy.llm.token_files import map_tokens, write_tokens
from understudy.llm.topics import assign_topics
from understudy.llm.toxicity import fit_toxicity_model
from understudy.sources.scratch import scratch_folder

SCORE_THRESHOLD = 0.3
SHARDS = 8
NEIGHBOURS = 20
NEIGHBOUR_QUERIES = "vec_id % 20 = 0"
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

TOPICS = 8
TOPIC_COLUMN = "_mixture_topic"
_WORDS_COLUMN = "_mixture_words"
MAX_MIXTURE_GAP = 0.05

# Downweight large sources, languages and topics. Topics are word-based, so they are per language.
MIXTURE_MARGINALS = (
    Marginal("source", exponent=0.5),
    Marginal("lang", exponent=0.7),
    Marginal(TOPIC_COLUMN, exponent=0.5, within="lang", null_as_is=True),
)

# Select the documents that are held out of training to measure accuracy.
HOLDOUT_PREDICATES = {
    "quality": "crc32(binary(string(doc_id))) % 5 <=> 0",
    "toxic": "crc32(binary(string(doc_id))) % 4 <=> 2",
}


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load ``doc_id`` and ``label`` for the documents outside the holdout set."""
    labels = load(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATES[label_column]})"
    )
    return labels.selectExpr("doc_id", f"{label_column} AS label")


def sample_to_mixture(
    docs: DataFrame, token_share: float = 0.5
) -> tuple[DataFrame, float]:
    """Return rows sampled to ``MIXTURE_MARGINALS``, with ``TOPIC_COLUMN``, and the residual gap."""
    with_topics_df = assign_topics(docs, TOPICS).attach(
        docs, TOPIC_COLUMN, _WORDS_COLUMN
    )
    mixture = fit_mixture(
        with_topics_df, MIXTURE_MARGINALS, token_share, tokens=_WORDS_COLUMN
    )
    return (
        mixture.sample(with_topics_df, max_gap=MAX_MIXTURE_GAP).drop(_WORDS_COLUMN),
        mixture.gap,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and return removal statistics for each document."""
    return remove_duplicate_substrings(load(spark, data_dir), length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report which items match."""
    docs = load(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(docs, load(spark, data_dir, "benchmark")).drop("text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of three-word shingles, with a threshold of 0.9."""
    return similarity_classes(load(spark, data_dir), shingle_words=3, threshold=0.9)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors at a cosine similarity threshold of 0.9 and pick one to keep per cluster."""
    return find_near_duplicates(load(spark, data_dir, "embeddings")).rows


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(load(spark, data_dir), output_dir, tokenizer_path, END_ID)
    return map_tokens(
        spark, output_dir, _compute_checksums, "n_tokens long, ids_crc32 long"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model and predict each document's probability of being toxic."""
    docs = load(spark, data_dir)
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(docs), "toxic")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing eight shards by row count and source mix."""
    metadata_df = load(spark, data_dir).selectExpr(
        "doc_id",
        f"length({TEXT_BYTES}) + 1L AS size",
        f"crc32({TEXT_BYTES}) AS text_crc32",
        "source",
    )
    return assign_shards(metadata_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(load(spark, data_dir).select("doc_id", "text"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the corpus by word count, jointly meeting source, language and topic targets."""
    sample_df, gap = sample_to_mixture(load(spark, data_dir))
    return with_columns(sample_df, topic=TOPIC_COLUMN, mixture_gap=literal(gap)).drop(
        TOPIC_COLUMN
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and predict each document's probability of being good prose."""
    docs = load(spark, data_dir)
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(model.score(docs), "quality")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 inner-product neighbours, pruning to the target recall."""
    index = VantagePointIndex.build(load(spark, data_dir, "embeddings"))
    queries_df = index.own_queries(NEIGHBOUR_QUERIES)
    return index.search(
        queries_df, NEIGHBOURS, index.tune(queries_df, NEIGHBOURS).factor
    )


def _select_predictions(scored_df: DataFrame, label_column: str) -> DataFrame:
    prediction_expr = f"int(score >= {SCORE_THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATES[label_column]} AS held_out",
        "score",
        prediction_expr,
    )


def _compute_checksums(ids: Ragged) -> Columns:
    """Return each token id list's length and the CRC-32 of its little-endian uint32 encoding."""
    checksums = [zlib.crc32(ids[row].astype("<u4")) for row in range(len(ids))]
    return {"n_tokens": ids.sizes, "ids_crc32": checksums}
