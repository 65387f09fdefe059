"""A training corpus from raw documents: identify, filter, deduplicate, mix, pack.

Each stage is written as Parquet and read again before the next one starts, so a
lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm import language_id, mixing, near_duplicates, packing, quality_rules
from platewise.llm.token_ids import tokenizer_file
from platewise.llm.words import bound_arrow_batches
from platewise.session import materialize

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.4
#: Python workers live on from stage to stage, and each holds a batch of texts several times over.
BATCH_BYTES = 1 << 20
#: Encoding a text takes many times its own room.
ENCODED_BYTES = 1 << 18


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a known language."""
    bound_arrow_batches(spark, BATCH_BYTES)
    model = language_id.fit(docs)
    found = docs.select(F.struct(*docs.columns).alias("row"), language_id.identify(model, F.col("text")).alias("found"))
    return found.where((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that are usual for their language and source."""
    bound_arrow_batches(spark, BATCH_BYTES)
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    bound_arrow_batches(spark, BATCH_BYTES)
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes sources by weight; a document may come several times."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in full training sequences."""
    bound_arrow_batches(spark, ENCODED_BYTES)
    return packing.pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
