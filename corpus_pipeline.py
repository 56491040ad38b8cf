"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` applies
them in order to the documents of a data directory and stores what each returns.
All stages but the last return the columns of ``docs``:

1. documents that the quality rules reject go;
2. of each group of near-duplicates, one document stays;
3. passages that still occur more than once are cut out of the texts;
4. small sources are repeated until the mix of sources is more even;
5. the texts are tokenized and packed into sequences of 4,096 tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm import mixing, packing, quality, queries, repeats, simhash
from costscope.llm.storage import stored
from costscope.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.fit_ratio(docs, queries.trusted_documents(spark, data_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cut = repeats.remove_repeats(docs, min_words=35)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_token=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed training sequences from the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
