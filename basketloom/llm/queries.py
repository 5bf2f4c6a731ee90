"""Queries that run the operators over full tables with production settings.

``source`` is a directory containing ``<table>.parquet`` for each table that a query reads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.byte_bpe import ByteBpe
from basketloom.llm.chat_windows import conversation_digests, format_windows
from basketloom.llm.decontamination import contamination_report
from basketloom.llm.discriminant import document_vectors, fit_discriminant
from basketloom.llm.minhash import MinHash
from basketloom.llm.near_duplicates import near_duplicate_groups
from basketloom.llm.outliers import quality_verdicts
from basketloom.llm.packing import pack_documents
from basketloom.llm.repeated_phrases import remove_repeated_phrases
from basketloom.llm.similar_lines import remove_similar_lines
from basketloom.llm.suffix_ranks import remove_repeated_bytes
from basketloom.llm.token_counts import fit_to_budget, prefix_table

TOKEN_LIMIT = 1024
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's statistics and flag outliers by language and source."""
    return quality_verdicts(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with up to 10% of the item edited."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Return digests of each conversation, reconstructed from its 1,024-token windows."""
    return conversation_digests(format_windows(turns, budget=TOKEN_LIMIT))


def token_budgets(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the size of its longest prefix within 1,024 tokens."""
    prefix_fit = fit_to_budget(
        prefix_table(F.col("text"), ByteBpe(tokenizer)), TOKEN_LIMIT
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, source, "documents")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), prefix_fit.alias("fit")
    ).select(
        "doc_id",
        "n_bytes",
        "fit.n_tokens",
        (F.col("fit.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "fit.fit_chars",
        "fit.fit_tokens",
    )


def phrase_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated 35-word passages; return counts and a cleaned-text digest per document."""
    return remove_repeated_phrases(
        read_table(spark, source, "documents"), window=35
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that are at least 80% similar to an earlier line."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    cleaned = remove_similar_lines(docs, threshold=0.8)
    return cleaned.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


def minhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles."""
    scheme = MinHash(shingle_words=4, threshold=0.8)
    return near_duplicate_groups(read_table(spark, source, "documents"), scheme)


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen 100-byte substrings; return counts and a digest of what remains."""
    return remove_repeated_bytes(
        read_table(spark, source, "documents"), threshold=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score how likely each document is to be high quality, holding 25% of ids out of training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    labels = read_table(spark, source, "labels").filter(~held_out)
    vectors = document_vectors(read_table(spark, source, "documents"))
    model = fit_discriminant(
        vectors, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return model.score(vectors).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def packed_sequences(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign each document's tokens to sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, source, "documents"), ByteBpe(tokenizer))
