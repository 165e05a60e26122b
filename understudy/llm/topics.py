"""Unsupervised topic clustering using only DataFrame operations and MLlib.

Each document is represented as a set of hashed words weighted by inverse document frequency (IDF).
Spherical k-means (Dhillon and Modha, 2001) fits the topic centroids, with one full pass over the
corpus per iteration. It over-clusters first, so that every topic is likely to get a cluster, and
then merges the most similar clusters. Each document is assigned the topic of its nearest centroid.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate, constant, with_columns
from understudy.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    normalized_text,
    once,
    restore_input_columns,
    prefix_input_columns,
)
from understudy.llm.stages import MaterializedTable, materialize
from understudy.session import create_local_df
from understudy.sources.scratch import scratch_folder

# The number of word hash buckets bounds the size of every table broadcast in this module.
NUM_HASH_BUCKETS = 1 << 15
MAX_TOPICS = 64
SEEDS_PER_TOPIC = 4
STEPS_BEFORE_MERGING, STEPS_AFTER_MERGING = 2, 3

# Every vector gets this tiny weight in an extra bucket, so that vectors matching no topic are
# assigned to the fallback centroid.
_SPARE_WEIGHT = 1e-9


@dataclass(frozen=True)
class TopicAssignments:
    """The ``topic`` and ``n_words`` of each document with at least one word, by document key."""

    assignments: MaterializedTable

    def attach(
        self, docs: DataFrame, topic_col: str = "topic", n_words_col: str = "n_words"
    ) -> DataFrame:
        """Add topic and word count columns, replacing any existing columns with those names."""
        joined = prefix_input_columns(docs, *DOC_KEY_EXPRS).join(
            self.assignments.lookup, DOC_KEY, "left"
        )
        return restore_input_columns(
            joined, **{topic_col: "topic", n_words_col: "coalesce(n_words, 0)"}
        )


def assign_topics(
    docs: DataFrame, num_topics: int, *, seed: int = 0
) -> TopicAssignments:
    """Assign each document to one of at most ``num_topics`` topics, numbered from 0.

    Word frequencies and centroids are computed from the full text of all documents. A text that is
    null or shares no word with any centroid gets a null topic. Duplicate rows get the same topic
    and count as a single document in its centroid.
    """
    if not 1 <= num_topics <= MAX_TOPICS:
        raise SettingsError(f"there may be from 1 to {MAX_TOPICS} topics")
    word_sets, vectors = _build_word_sets(docs)
    doc_keys = word_sets.filter("n_words > 0").select(DOC_KEY).distinct()
    sample_hash = expr(f"xxhash64({seed}L, {', '.join(DOC_KEY)})")
    seed_keys = (
        doc_keys.orderBy(sample_hash).limit(SEEDS_PER_TOPIC * num_topics).collect()
    )
    if not seed_keys:
        return TopicAssignments(
            MaterializedTable(
                word_sets.limit(0).selectExpr(
                    *DOC_KEY, "n_words", "int(NULL) AS topic"
                ),
                0,
            )
        )

    points = _build_unit_vectors(word_sets, vectors)
    seed_rows = [(*key, topic) for topic, key in enumerate(seed_keys)]
    seeds = create_local_df(
        docs.sparkSession, seed_rows, "doc long, text_hash long, topic int"
    )
    centroids = _Centroids.of(points.join(broadcast(seeds), DOC_KEY))
    centroids = centroids.refined(points, STEPS_BEFORE_MERGING).merged(num_topics)
    centroids = centroids.refined(points, STEPS_AFTER_MERGING)
    return TopicAssignments(
        materialize(
            centroids.nearest(points).select(*DOC_KEY, "n_words", "topic").distinct()
        )
    )


def _build_word_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write hashed word sets to Parquet and read them back as structs and as binary sparse vectors."""
    spark = docs.sparkSession
    words_expr = once(
        f"array_remove(split({normalized_text('text')}, ' '), '')", "words"
    )
    buckets_expr = f"sort_array(array_distinct(transform(words, word -> hash(word) & {NUM_HASH_BUCKETS - 1})))"
    vector_expr = f"""struct(0Y AS type, {NUM_HASH_BUCKETS + 1} AS size, slots AS indices,
                      array_repeat(1D, size(slots)) AS values) AS words"""
    word_sets = (
        docs.selectExpr(*DOC_KEY_EXPRS, "text")
        .selectExpr(*DOC_KEY, words_expr)
        .selectExpr(
            *DOC_KEY,
            "size(words) AS n_words",
            once(f"{buckets_expr} || array({NUM_HASH_BUCKETS})", "slots"),
        )
        .selectExpr(*DOC_KEY, "n_words", vector_expr)
    )
    path = scratch_folder(spark, "words")
    word_sets.write.parquet(path)
    vector_schema = word_sets.drop("words").schema.add("words", VectorUDT())
    return spark.read.schema(word_sets.schema).parquet(path), spark.read.schema(
        vector_schema
    ).parquet(path)


def _build_unit_vectors(word_sets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return non-empty rows with an IDF unit vector ``point``. Duplicates split a ``weight`` of 1."""
    buckets = word_sets.selectExpr("explode(words.indices) AS slot")
    idf_table = aggregate(
        buckets, ["slot"], f"ln(1 + {word_sets.count()} / count(*)) AS rarity"
    ).toArrow()
    idf = np.zeros(NUM_HASH_BUCKETS + 1)
    idf[idf_table["slot"].to_numpy()] = idf_table["rarity"].to_numpy()
    idf[NUM_HASH_BUCKETS] = _SPARE_WEIGHT
    duplicates = materialize(
        aggregate(word_sets, DOC_KEY, "count(*) AS copies").filter("copies > 1")
    )
    df = vectors.filter("n_words > 0").join(duplicates.lookup, DOC_KEY, "left")
    df = with_columns(df, weight="1 / coalesce(copies, 1)")
    idf_vector = Vectors.dense(idf)
    df = ElementwiseProduct(
        scalingVec=idf_vector, inputCol="words", outputCol="raw"
    ).transform(df)
    return Normalizer(inputCol="raw", outputCol="point").transform(df)


@dataclass(frozen=True)
class _Centroids:
    """A materialized table holding the vector sum of each ``topic`` in the ``point`` column."""

    sums: DataFrame

    @classmethod
    def of(cls, points: DataFrame) -> Self:
        """Compute centroids from points with a ``topic`` and ``weight``, dropping empty clusters."""
        weighted_sum = Summarizer.sum(col("point"), col("weight")).alias("point")
        return cls(
            materialize(points.groupBy("topic").agg(weighted_sum)).rows.filter(
                "topic IS NOT NULL"
            )
        )

    def nearest(self, points: DataFrame) -> DataFrame:
        """Add ``topic``: the centroid with the highest cosine similarity, or null if that is 0."""
        fallback_vector = array_to_vector(
            expr(
                f"transform(sequence(0, {NUM_HASH_BUCKETS}), i -> i DIV {NUM_HASH_BUCKETS})"
            )
        )
        fallback_centroid = points.sparkSession.range(0, 1, 1, 1).select(
            expr("int(NULL)"), fallback_vector
        )
        centroids = (
            self.sums.union(fallback_centroid).coalesce(1).sortWithinPartitions("topic")
        )
        # With k at least the row count and no iterations, KMeans uses the input rows as centroids.
        max_clusters = SEEDS_PER_TOPIC * MAX_TOPICS + 1
        kmeans = KMeans(
            k=max_clusters,
            maxIter=0,
            initMode="random",
            seed=0,
            distanceMeasure="cosine",
        )
        model = kmeans.setFeaturesCol("point").fit(centroids)
        cluster_topics = aggregate(
            model.transform(centroids), ["prediction"], "min(topic) AS topic"
        ).dropna()
        cluster_order = [
            cluster_id
            for cluster_id, _ in sorted(
                cluster_topics.collect(), key=lambda row: row.topic
            )
        ]
        index_expr = f"int(array_position({constant(cluster_order, 'array<int>')}, prediction)) - 1"
        assigned = model.transform(points).selectExpr("*", once(index_expr, "place"))
        return with_columns(assigned, topic="nullif(place, -1)")

    def refined(self, points: DataFrame, steps: int) -> Self:
        centroids = self
        for _ in range(steps):
            centroids = self.of(centroids.nearest(points))
        return centroids

    def merged(self, num_topics: int) -> Self:
        """Merge the pair that loses the least total cosine similarity until ``num_topics`` remain."""
        table = (
            self.sums.withColumn("point", vector_to_array("point"))
            .toArrow()
            .sort_by("topic")
        )
        sums = np.stack(table["point"].to_numpy())
        inner_products = sums @ sums.T
        membership = np.eye(len(sums))
        while len(membership) > num_topics:
            gram = membership @ inner_products @ membership.T
            squared_norms = np.diag(gram)
            merged_norms = np.sqrt(
                np.add.outer(squared_norms, squared_norms) + 2 * gram
            )
            losses = (
                np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
                - merged_norms
            )
            np.fill_diagonal(losses, np.inf)
            # Always merge into the lower index so that rounding errors cannot renumber the topics.
            target, source = sorted(np.unravel_index(losses.argmin(), losses.shape))
            membership[target] += membership[source]
            membership = np.delete(membership, source, axis=0)
        topic_mapping = dict(
            zip(table["topic"].to_pylist(), membership.argmax(axis=0).tolist())
        )
        topic_expr = f"{constant(topic_mapping, 'map<string, int>')}[string(topic)]"
        return self.of(with_columns(self.sums, topic=topic_expr, weight="1D"))
