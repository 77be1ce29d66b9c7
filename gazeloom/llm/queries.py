"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables, and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from gazeloom.llm import byte_bpe, language, lm_scoring, packing, toxicity
from gazeloom.llm.corpus import is_held_out
from gazeloom.llm.embedding_dedup import PStableLSH, find_similar_vectors
from gazeloom.llm.exact_dedup import find_duplicate_groups_in_files
from gazeloom.llm.jaccard_join import find_similar_documents
from gazeloom.llm.shingles import Similarity
from gazeloom.llm.subwords import tokenizer_file
from gazeloom.llm.token_store import TokenStore
from gazeloom.llm.unigrams import UnigramModel
from gazeloom.operators.lookup import lookup_join
from gazeloom.runtime import unique_folder_path
from gazeloom.sources.tables import load

SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.5


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents.

    ``score`` is the margin over the second-best language. ``lang_accepted`` is ``und`` when the margin is too small.
    """
    docs = load(spark, data_dir, "documents")
    predictions_df = language.identify_language(
        docs, language.fit_dictionaries(docs.where(~is_held_out(5)))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        col("closest").alias("lang_pred"),
        col("margin").alias("score"),
        col("language").alias("lang_accepted"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, token count and checksum."""
    docs = load(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    store = TokenStore.write(
        docs, unique_folder_path(spark, "tokens"), tokenizer_path, end_id=1
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the document to keep."""
    groups_df = find_duplicate_groups_in_files(spark, f"{data_dir}/documents.parquet")
    return groups_df.select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and connected component (Jaccard >= 0.9 on 3-word shingles)."""
    components_df = find_similar_documents(
        load(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` a position in a 1024-token sequence, replacing its token ids with a checksum."""
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit decreasing."""
    return build_packing_plan(load(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and the decoded bytes."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.round_trip(load(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95), connected component and keep flag."""
    return find_similar_vectors(
        load(spark, data_dir, "embeddings"), PStableLSH(min_cosine=0.95)
    )


def fit_predict_toxicity(docs: DataFrame, data_dir: str) -> Column:
    """Fit a toxicity model on the labeled ``docs`` that are not held out, and return a column that scores ``text``."""
    train_labels_df = load(docs.sparkSession, data_dir, "labels").where(~is_held_out(5))
    return toxicity.fit(docs, train_labels_df).score(docs.sparkSession)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = load(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        fit_predict_toxicity(docs, data_dir).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability under an attention model and a word baseline, both of nine tenths of them."""
    docs = load(spark, data_dir, "documents")
    is_training = ~is_held_out(10)
    unigram_model = UnigramModel.fit(docs.where(is_training))
    baseline_df = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    corpus = lm_scoring.SubwordCorpus.of(docs, tokenizer_file("word_bpe_49k.json"))
    scored_df = lm_scoring.train(corpus.where(is_training)).score(corpus)
    return lookup_join(
        baseline_df, scored_df.dropDuplicates(["row_key"]), ["row_key"]
    ).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    )
