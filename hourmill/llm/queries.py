"""Predefined corpus queries, each applying one operator to full tables in a data directory."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from hourmill.llm.decontamination import find_contamination
from hourmill.llm.jaccard_join import jaccard_components
from hourmill.llm.line_chunks import remove_repeated_chunks
from hourmill.llm.packing import tokenize_and_split, pack_pieces
from hourmill.llm.passages import remove_repeated_passages
from hourmill.llm.pii import detect_pii
from hourmill.llm.pii_patterns import PATTERN_KINDS
from hourmill.llm.quality_classifier import classify_quality
from hourmill.llm.quality_rules import evaluate_quality
from hourmill.llm.sharding import assign_shards
from hourmill.llm.url_filter import classify_urls
from hourmill.operators.reshape import create_local_dataframe
from hourmill.sources.tables import read_table

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

N_SHARDS = 40
N_FOLDS = 5
QUALITY_SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB reference SQL that defines the expected results of two of the queries.
URL_VERDICTS_SQL = (files(__package__) / "sql/url_verdicts.sql").read_text()
SIMILARITY_COMPONENTS_SQL = (
    files(__package__) / "sql/similarity_components.sql"
).read_text()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, the matching items, and the spans to remove."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's connected component at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=4, percent=85).drop("row_key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def serialise_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(serialise_spans(pattern_spans), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, perplexity, and quality verdict."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("row_key")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 shards balanced by byte size, with a text checksum."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("passages").cast("long").alias("n_passages"),
        "n_removed_chars",
        array_sort(array_distinct(col("passages").source_id)).alias("source_doc_ids"),
        "passages",
        "text",
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks that appear earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    trusted = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    return classify_quality(read_table(spark, data_dir, "documents"), trusted).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each piece's position."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position and checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
