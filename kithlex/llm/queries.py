"""Predefined queries that each apply one operator to a full table in a data directory.

When an operator's output is as large as its input, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlex.llm import (
    bpe,
    documents,
    html,
    language_id,
    lm,
    packing,
    repeats,
    search,
    sharding,
    similarity,
    word_tokens,
)
from kithlex.llm.word_cache import ID_TYPE
from kithlex.sources.tables import repartition_if_small, table_path
from kithlex.storage.scratch import materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
N_NEIGHBOURS = 20
N_SHARDS = 24


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table, with enough partitions to keep all cores busy."""
    path = table_path(data_dir, name)
    return repartition_if_small(spark.read.parquet(path), path)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability using a bigram model trained with a 10% holdout."""
    docs = load(spark, data_dir, "documents")
    held_out = _assign_fold(10).eqNullSafe(0)
    scores = lm.score(docs, lm.fit(docs.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate 200-byte substring coverage per document and hash the remaining text."""
    return repeats.remove_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Uses a Jaccard similarity threshold of 0.75 on five-word shingles.
    """
    return similarity.near_duplicates(
        load(spark, data_dir, "documents"), count_links=True
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by integer inner product."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantise(F.col("embedding")).alias("embedding")
    )
    return search.top_k(vectors.where("vec_id % 20 = 0"), vectors, N_NEIGHBOURS)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its token ids and their checksum."""
    ids = word_tokens.encode(documents.text(), WORD_TOKENIZER)
    return packing.pack_documents(docs, ids, SEQUENCE_LENGTH, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return pack_for_training(load(spark, data_dir, "documents")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    round_trip = bpe.round_trip(documents.text(), BYTE_TOKENIZER)
    return (
        load(spark, data_dir, "documents")
        .select("doc_id", round_trip.alias("both"))
        .select(
            "doc_id",
            (F.length("both.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
            F.sha2("both.ids", 256).alias("ids_sha256"),
            F.sha2("both.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 25% holdout."""
    docs = load(spark, data_dir, "documents")
    held_out = _assign_fold(4).eqNullSafe(2)
    prediction = language_id.identify_language(
        documents.text(), language_id.fit(docs.where(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    pages = load(spark, data_dir, "pages")
    extracted = pages.select(
        "page_id", "url", html.extract(F.col("html")).alias("page")
    )
    return extracted.select("page_id", "url", "page.title", "page.text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards, and its shard after scaling to 25."""
    doc_metadata = load(spark, data_dir, "documents").select(
        documents.doc_id(),
        (F.octet_length(documents.text()).cast("long") + 8).alias("size"),
        F.crc32(documents.text()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    new_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.ShardTree.uniform(N_SHARDS + 1)
    )
    assignments = sharding.assign_shards(
        materialize(doc_metadata), sharding.ShardTree.uniform(N_SHARDS)
    )
    return assignments.withColumn("grown_shard", new_shard)
