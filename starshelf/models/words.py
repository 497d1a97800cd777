"""Skip-gram word embeddings for product titles, with title embeddings and nearest neighbour search.

A fitted model is a table of ``word``, ``n_occurrences`` and ``vector``. It is stored, loaded and joined
like any other table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from starshelf.concurrency import compute_partition_count
from starshelf.functions.text import tokens
from starshelf.functions.vectors import cosine
from starshelf.models import SEED
from starshelf.operators.kernels import WordVectorLookup, broadcast
from starshelf.operators.neighbors import approximate_neighbors, exact_neighbors
from starshelf.operators.ranking import top_k
from starshelf.operators.skew import skew_join
from starshelf.sources.scratch import materialize
from starshelf.sources.tables import create_local_df

MIN_COUNT = 100
# MLlib copies the weights to every executor. At this limit, each of its two layers takes 1 GiB.
MAX_WEIGHTS = 2**28
# Title vectors cluster tightly, so probing this many cells gives a recall of about 96% or higher.
TITLE_PROBES = 3

_MIN_PARTITIONS = 4
_MIN_TOKENS_PER_PARTITION = 500_000
_MAX_TOKENS_PER_PARTITION = 50_000_000
# Fixed, so that the model does not depend on cluster size.
_NOMINAL_CORES = 32


@dataclass(frozen=True)
class SkipGramConfig:
    """Word2Vec hyperparameters. If ``n_partitions`` is 0, it is derived from the token count."""

    size: int = 16
    min_count: int = MIN_COUNT
    window: int = 5
    passes: int = 1
    seed: int = SEED
    n_partitions: int = 0

    def estimator(self, n_tokens: int) -> Word2Vec:
        """Build the Word2Vec estimator. Its partition count affects the model, so it is independent of the cluster."""
        auto_partitions = compute_partition_count(
            n_tokens,
            _MIN_TOKENS_PER_PARTITION,
            _MAX_TOKENS_PER_PARTITION,
            _NOMINAL_CORES,
        )
        return Word2Vec(
            inputCol="tokens",
            vectorSize=self.size,
            minCount=self.min_count,
            windowSize=self.window,
            maxIter=self.passes,
            seed=self.seed,
            numPartitions=self.n_partitions or max(auto_partitions, _MIN_PARTITIONS),
        )


def tokenize_titles(products: DataFrame) -> DataFrame:
    """Explode each title into one row per token, with its position."""
    return products.select(
        "asin", posexplode(tokens("title")).alias("position", "token")
    )


def build_vocabulary(products: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the title words with at least ``min_count`` occurrences, with their term and document frequencies."""
    # Append each title's distinct tokens to its token list, so that a single aggregation yields both counts.
    titles = products.select(tokens("title").alias("tokens")).select(
        array_size("tokens").alias("n_tokens"),
        concat("tokens", array_distinct("tokens")).alias("both"),
    )
    is_occurrence = col("position") < col("n_tokens")
    return (
        titles.select("n_tokens", posexplode_outer("both").alias("position", "word"))
        .groupBy("word")
        .agg(
            count_if(is_occurrence).alias("n_occurrences"),
            count_if(~is_occurrence).alias("n_titles"),
        )
        .filter(col("n_occurrences") >= max(min_count, 1))
    )


def fit_word_vectors(
    products: DataFrame,
    config: SkipGramConfig = SkipGramConfig(),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Train Word2Vec on all titles and return one vector per vocabulary word. An empty vocabulary returns no rows.

    ``store`` writes the table and returns the stored DataFrame; the default writes to scratch space.
    """
    vocabulary = materialize(
        build_vocabulary(products, config.min_count).drop("n_titles")
    )
    n_words, n_tokens = vocabulary.agg(count("*"), F.sum("n_occurrences")).first()
    if not n_words:
        return store(vocabulary.withColumn("vector", lit(None).cast("array<double>")))
    if n_words * config.size > MAX_WEIGHTS:
        raise ValueError(
            f"a vocabulary of {n_words} words is too large to train; raise min_count"
        )

    titles = products.filter(col("title").isNotNull()).select(
        tokens("title").alias("tokens")
    )
    model = config.estimator(n_tokens).fit(titles)
    word_vectors = model.getVectors().select(
        "word", vector_to_array("vector").alias("vector")
    )
    return store(vocabulary.join(word_vectors, "word").hint("rebalance"))


def embed_titles(
    products: DataFrame, word_vectors: DataFrame, size: int = SkipGramConfig.size
) -> DataFrame:
    """Return only ``asin`` and the columns added by :func:`with_title_vectors` for each product."""
    return with_title_vectors(
        products.select("asin", "title"), word_vectors, size
    ).drop("title")


def with_title_vectors(
    products: DataFrame, word_vectors: DataFrame, size: int = SkipGramConfig.size
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``title_vector`` (the mean token vector) without a shuffle.

    Out-of-vocabulary tokens count as zero vectors, and a null title gets a null vector. The model is broadcast,
    subject to the same ``MAX_WEIGHTS`` limit as in training.
    """
    model = (
        word_vectors.select("word", col("vector").cast("array<float>"))
        .limit(MAX_WEIGHTS // size + 1)
        .toArrow()
    )
    if model.num_rows * size > MAX_WEIGHTS:
        raise ValueError(
            f"a word model of over {MAX_WEIGHTS} weights is too large to broadcast"
        )
    broadcast_lookup = broadcast(
        products.sparkSession, WordVectorLookup(model["word"], model["vector"], size)
    )

    @arrow_udf("n_tokens int, n_known int, title_vector array<double>")
    def embed_tokens(title_tokens: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            broadcast_lookup.value.average(title_tokens),
            ["n_tokens", "n_known", "title_vector"],
        )

    # Sort the tokens so that the floating-point sum does not depend on word order.
    embedded_df = products.withColumn(
        "_embedded", embed_tokens(sort_array(tokens("title")))
    )
    return embedded_df.select(*products.columns, "_embedded.*")


def find_synonyms(
    word_vectors: DataFrame, probe_words: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest other words for a small set of query words. An unknown word gets one row with rank 0."""
    query_vectors = dict(
        word_vectors.filter(col("word").isin(*probe_words))
        .select("word", "vector")
        .collect()
    )
    unknown_rows = [
        (word, 0, None, None) for word in set(probe_words) - query_vectors.keys()
    ]
    placeholders = create_local_df(
        word_vectors.sparkSession,
        unknown_rows,
        "word string, rank int, synonym string, similarity double",
    )
    if not query_vectors:
        return placeholders
    similarities = array(
        *[
            struct(lit(word), cosine(lit(vector), "vector"))
            for word, vector in query_vectors.items()
        ]
    )
    scored_df = word_vectors.select(
        col("word").alias("synonym"), inline(similarities).alias("word", "similarity")
    )
    synonyms = top_k(
        scored_df.filter(col("word") != col("synonym")),
        ["word"],
        [desc("similarity"), "synonym"],
        k,
    )
    return placeholders.unionByName(synonyms)


def find_word_neighbors(word_vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of every word, excluding the word itself, ranked from 1."""
    vectors = word_vectors.select(col("word").alias("id"), "vector")
    neighbors = vectors.join(exact_neighbors(vectors, vectors, k + 1), "id")
    return neighbors.select(
        "id",
        "vector",
        posexplode(_top_matches_excluding_self("id", k)).alias("place", "match"),
    ).select(
        col("id").alias("word"),
        (col("place") + 1).alias("rank"),
        col("match.id").alias("neighbor"),
        col("match.similarity").alias("similarity"),
        col("vector").alias("word_vector"),
    )


def find_similar_titles(
    title_vectors: DataFrame, k: int = 5, probes: int = TITLE_PROBES
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours by title for each product with an in-vocabulary title word.

    A placeholder title can be shared by a large part of the catalogue. Queries are therefore deduplicated
    by vector, and each distinct vector contributes at most ``k + 1`` candidate products, which is enough to
    fill any neighbour list after excluding the product itself.
    """
    fingerprint = concat_ws(
        " ", xxhash64("title_vector"), xxhash64(lit(1), "title_vector")
    )
    embedded_df = title_vectors.filter(col("n_known") > 0)
    titles = materialize(
        embedded_df.select("asin", "title_vector", fingerprint.alias("fingerprint"))
    )
    candidates = materialize(top_k(titles, ["fingerprint"], ["asin"], k + 1))

    vector = col("title_vector").cast("array<float>").alias("vector")
    queries = candidates.filter(col("rank") == 1).select(
        col("fingerprint").alias("id"), vector
    )
    neighbors = approximate_neighbors(
        queries, candidates.select(col("asin").alias("id"), vector), k + 1, probes
    )
    matched_df = skew_join(
        titles, neighbors.withColumnRenamed("id", "fingerprint"), "fingerprint"
    )
    return matched_df.withColumn(
        "matches", _top_matches_excluding_self("asin", k)
    ).select(
        "asin",
        "title_vector",
        col("matches.id").alias("neighbors"),
        col("matches.similarity").alias("similarities"),
    )


def _top_matches_excluding_self(id_col: str, k: int) -> Column:
    return F.slice(F.filter("matches", lambda match: match["id"] != col(id_col)), 1, k)
