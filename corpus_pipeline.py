"""Pipeline that turns raw documents into packed training sequences. Part of ``basketloom.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages but the last preserve their input columns, including extra ones. Every stage accepts empty
input. The first stage drops null texts and the third drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.byte_bpe import ByteBpe
from basketloom.llm.decontamination import drop_contaminated
from basketloom.llm.minhash import MinHash
from basketloom.llm.near_duplicates import drop_near_duplicates
from basketloom.llm.outliers import drop_outliers
from basketloom.llm.packing import pack_documents
from basketloom.llm.queries import read_table
from basketloom.llm.similar_lines import remove_similar_lines
from basketloom.scratch import Spool


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_outliers(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    is_modified = F.col("n_removed") > 0
    doc = F.col("doc")
    cleaned = remove_similar_lines(docs).filter(
        ~is_modified | doc["text"].rlike(r"[^\x20\x09-\x0D]")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length(doc["text"])).otherwise(doc["n_chars"])
        cleaned = cleaned.withColumn("doc", doc.withField("n_chars", n_chars))
    return cleaned.select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Eight consecutive words of an item count as a match, since line dedup may have removed the rest.
    Items too short for fuzzy matching must match exactly, on word boundaries.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), short_items=True
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences. A null or empty text yields an empty chunk."""
    return pack_documents(docs, ByteBpe())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    spool = Spool()
    for _, stage in STAGES:
        docs = spool.advance(stage(spark, docs, sf_dir))
    return docs
