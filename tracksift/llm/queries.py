"""Text-preparation operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.llm import (
    language_quality,
    lexical_search,
    near_duplicates,
    packing,
    quality_rules,
    shingle_join,
    source_mix,
    token_files,
    toxicity,
    url_filter,
    vector_search,
)
from tracksift.llm.tokens import tokenizer_path
from tracksift.sources.storage import store, work_dir

URL_RULES = [
    url_filter.UrlRule("org/", "allow"),
    url_filter.UrlRule("example.org/es/", "block"),
    url_filter.UrlRule("example.org/en/1", "block"),
    url_filter.UrlRule("com/fr/", "allow"),
    url_filter.UrlRule("com/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a host and path rule list allows or blocks, and by which rule."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length, symbol and repetition counts and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), lang="lang")
    base = F.exists("failed_rules", lambda r: r.isin("too_short", "repeated_passages"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (F.size("failed_rules") == 0).alias("kept"), "failed_rules",
    )


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    return source_mix.mix_shares(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to coded files in key order and check them by reading them back."""
    path = work_dir(spark, "token-files")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(documents, tokenizer_path(), path, end_id=2)
    return token_files.read_token_files(spark, path, digest=True).select(
        F.col("doc_key").alias("doc_id"), "start", "n_tokens", F.col("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack(documents, tokenizer_path(), end_id=0).withColumnRenamed("row_id", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by 4-word shingles, and whether it is the one to keep."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(documents, shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of documents that share nine tenths of their 3-word shingles."""
    return shingle_join.join_similar(_table(spark, data_dir, "documents").select("doc_id", "text"))


def labels_to_learn_from(labels: DataFrame) -> DataFrame:
    """Labels but for a fifth, by a hash of the key, that is held out to measure accuracy."""
    return labels.where(~_held_out())


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a network trained on the labels that are not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on_labels(documents, labels_to_learn_from(_table(spark, data_dir, "labels")))
    return toxicity.score_texts(documents, model).select("row.doc_id", "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, on a grid of 1/64."""
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select("vec_id", grid.alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, "vec_id", "vector", 20).withColumnRenamed("id", "vec_id")


def language_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the texts labelled good, and whether it is kept."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    good = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    trusted = store(documents.join(good, "doc_id"), "trusted-texts")
    return language_quality.judge(documents, trusted).select("row.doc_id", "row.lang", "perplexity", "limit", "kept")


def lexical_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by the words they share."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lexical_search.search(documents, _table(spark, data_dir, "benchmark"))
