"""Corpus operators with production settings, applied to the tables in a data directory.

The directory contains ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``, each
as ``<name>.parquet``. Vocabularies are read from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.embedding_duplicates import (
    CosineSearchConfig,
    find_embedding_duplicate_groups,
)
from shoptrail.llm.html_examples import generate_example_pages
from shoptrail.llm.html_extraction import MainTextExtractor
from shoptrail.llm.language_id import LanguageModel, Vocabulary
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.lm_scoring import compute_cross_entropy_difference
from shoptrail.llm.mixing import MixConfig, plan_mix
from shoptrail.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from shoptrail.llm.rows import with_lookup_join_hint
from shoptrail.llm.sharding import ShardManifest, get_row_size_bytes
from shoptrail.llm.token_counts import TokenCounter
from shoptrail.sources.tables import table_location
from shoptrail.storage.scratch import new_scratch_location

MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, epochs=2)
NUM_SHARDS = 24
CONTEXT_TOKENS = 2048

# Connected components in DuckDB: the minimum id reachable from each `a`. `links` must be symmetric.
_COMPONENTS_SQL = """
reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
roots AS (SELECT a, min(b) AS root FROM reach GROUP BY a)"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(table_location(data_dir, table_name))


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary used for language identification."""
    return Vocabulary.of_sentencepiece(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98 and flag one to keep per group."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_embedding_duplicate_groups(
        embeddings, CosineSearchConfig(threshold=0.98)
    )


EMBEDDING_NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y USING (label)
    WHERE a <> b AND if(len(x.v) = len(y.v), list_cosine_similarity(x.v, y.v), 0) >= 0.98),
{_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN roots ON roots.a = vec_id"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference: those labelled high quality vs. the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    return compute_cross_entropy_difference(
        docs, docs.join(with_lookup_join_hint(positive_ids), "doc_id", "semi")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_licenses(docs).select("doc_id", "license", "dice", "licenses")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, removing boilerplate."""
    extractor = MainTextExtractor.from_examples(generate_example_pages())
    texts = extractor.extract(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with 3-word shingle Jaccard >= 0.85 and flag one to keep per group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


TEXT_NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(generate_series(1, greatest(len(w) - 2, 1)),
                                   lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2]))) AS shingle
    FROM split WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (shingle) WHERE a <> b
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))),
{_COMPONENTS_SQL}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       coalesce(root, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents d LEFT JOIN roots ON a = doc_id"""


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of each document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = LanguageModel.fit(
        docs.filter(~is_held_out), load_piece_vocabulary(tokenizer_dir)
    )
    return model.identify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    tokenizer_path = _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    counter = TokenCounter.from_file(tokenizer_path, drops_white_space=True)
    return counter.count(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched word count and item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "matched_words", "item_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample from each document for a data mix with fixed source weights."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the table's files into 24 shards and return each document's shard and slot."""
    manifest = ShardManifest.of_table(
        spark, table_location(data_dir, "documents"), NUM_SHARDS
    )
    return (
        manifest.reshard(NUM_SHARDS, new_scratch_location(spark))
        .read()
        .select(
            "doc_id",
            get_row_size_bytes(F.col("text")).alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.lit("bytes").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
