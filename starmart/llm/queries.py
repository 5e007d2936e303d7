"""Queries that run each corpus operator with production settings on a directory of input tables.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `pages`
(page_id, url, html), `labels` (doc_id, toxic), `benchmark` (item_id, text) and `embeddings`
(vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    decontamination,
    graph_search,
    html_templates,
    language,
    near_duplicates,
    neighbour_graph,
    packing,
    secret_formats,
    secret_scan,
    token_counts,
    token_shards,
    toxicity,
)
from starmart.llm.encoding import Encoder, resolve_tokenizer_path
from starmart.operators.narrowing import with_keys
from starmart.sources.scratch import scratch_path

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_encoder() -> Encoder:
    return Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = language.train(documents.filter("NOT held_out"))
    return language.identify(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in characters."""
    texts = html_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def sequence_packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and offset."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(documents, load_training_encoder(), SEQUENCE_LENGTH)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 20% marked `held_out` are not used in training.

    Labels supply only the confirmed positives and the class prior; there are no negative labels.
    """
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positives = with_keys(documents, labels.filter("toxic = 1").select("doc_id"))
    model = toxicity.train(positives, documents, prior)
    return toxicity.score(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate credentials in the documents and classify each as a secret or not."""
    model = secret_scan.train(secret_formats.generate_synthetic_findings(spark))
    return secret_scan.scan(
        read_table(spark, data_dir, "documents"), model, path="source"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_path)
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token matrices and return a segment manifest read from the files."""
    documents = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "matrices")
    matrices = token_shards.write_matrices(
        documents, path, load_training_encoder(), SEQUENCE_LENGTH
    )
    return token_shards.build_segment_manifest(matrices)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the matched item and alignment."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all other vectors, for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = neighbour_graph.build_graph(embeddings)
    return graph_search.search(graph, embeddings.filter("vec_id % 50 = 0"), k=5)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
