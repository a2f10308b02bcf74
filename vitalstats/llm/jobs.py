"""Ready-to-run jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstats.llm import (collocations, decontamination, language_id, lexical_search, line_duplicates, mixing,
                            near_duplicates, piece_encoding, quality, sharding, token_counts, token_files)
from vitalstats.sources.tables import read_table

#: Weights of the sources in a mix, by name; they repeat.
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
SHARDS = 16


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.tokens_by_line(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out("doc_id")))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score",
                        F.size("spans").cast("bigint").alias("n_spans"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of near equal bytes; another shard count deals them anew."""
    found = sharding.shard(read_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat a line kept elsewhere, exactly or nearly."""
    return line_duplicates.repeated_lines(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.words_taken(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of every document, written and read back."""
    return token_files.token_table(read_table(spark, folder, "documents"))


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    found = piece_encoding.decode(piece_encoding.encode(read_table(spark, folder, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))
