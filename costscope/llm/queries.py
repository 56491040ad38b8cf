"""One function per operator that applies it to the tables of a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm import languages, licenses, mixing, neighbours, packing, ppm, quality, repeats, simhash, toxicity
from costscope.sources.tables import table_path


#: Bytes that Spark hands to Python at once, unless the session sets a limit: texts can be long.
BATCH_BYTES = 4 << 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.sparkContext.getConf().contains(limit):
        spark.conf.set(limit, str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that people labelled good and harmless."""
    return _table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, score and verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return quality.rate_documents(docs, quality.fit_ratio(docs, trusted_documents(spark, data_dir)))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of every document, the number of words, of those in repeated passages, and a digest of the others."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents"), min_words=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a byte model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = ppm.fit(docs.where(~held_out))
    return ppm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = languages.detect_languages(docs, languages.fit_field(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 4,096, with checksums of the tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer, end_token=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and in which order a more even mix of sources uses every document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", mixing.n_words().alias("n_words"), "pass", "place")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings, by inner product, of every twentieth."""
    index = neighbours.build_index(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", copies=21)
    asked = _table(spark, data_dir, "embeddings").where("vec_id % 20 = 0")
    queries = neighbours.usable(asked, "vec_id", "embedding").select(F.col("id").alias("query_id"), "vector")
    return neighbours.search_index(index, queries, k=20).withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from the labels of two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
