"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the table directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from hourmill.llm.decontamination import drop_contaminated
from hourmill.llm.jaccard_join import drop_near_duplicates
from hourmill.llm.line_chunks import remove_repeated_chunks
from hourmill.llm.quality_rules import drop_low_quality
from hourmill.llm.queries import packing_manifest
from hourmill.sources.tables import read_table
from hourmill.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range.

    Null and empty texts are dropped. IDs are ignored, and duplicate rows get the same result.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents with no lines left.

    Null and empty texts pass through unchanged, and duplicate rows get the same output text.
    """
    row_without_text = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    is_changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if dtype := dict(docs.dtypes).get("n_chars"):
        n_chars = when(is_changed, length("text").cast(dtype)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.filter(~is_changed | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Duplicate rows collapse to one. Rows with no words or no ID are never grouped and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Rows are evaluated independently; null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
