"""Training corpus pipeline: language ID, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last returns rows of ``docs`` with all columns unchanged, including any
extra columns. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language_id import LanguageModel
from shoptrail.llm.mixing import mix_documents
from shoptrail.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from shoptrail.llm.queries import (
    MIX_CONFIG,
    NUM_SHARDS,
    load_piece_vocabulary,
    read_corpus_table,
)
from shoptrail.llm.sharding import write_shards
from shoptrail.storage.scratch import IterationState, new_scratch_location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents with no confident match.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a row from
    training.
    """
    return LanguageModel.fit(docs, load_piece_vocabulary()).recognised(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster and deduplicate identical rows.

    Texts without words and rows without an id are not clustered and are retained.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice to match the source weights, and interleave the sources.

    Null is treated as its own source. Texts without words are excluded.
    """
    return mix_documents(docs, MIX_CONFIG)


def cut_into_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all rows to shards of similar byte size and return them with ``shard`` and ``slot``."""
    return write_shards(
        docs, NUM_SHARDS, destination or new_scratch_location(spark)
    ).read()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Shards are written to ``destination``, which must be unused, or to scratch space by default.
    """
    *preprocessing_stages, (_, sharding_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in preprocessing_stages:
        docs = state.keep_only(spark, partial(stage, spark, docs, sf_dir))
    return sharding_stage(spark, docs, sf_dir, destination)
