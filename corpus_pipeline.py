"""Clean a document corpus for language-model training, stage by stage, and encode what is left.

Each stage is written to the session's shared work folder before the next one
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm import byte_bpe, decontaminate, personal_data, simhash, toxicity
from cabtrail.llm.queries import table, tokenizer
from cabtrail.session import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.5 or more for toxicity; null and empty texts stay."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells rows apart whatever their ids, and its name, which no column of ``docs`` has.

    The numbers are written once and read back: worked out anew for each scan, they would change with
    the number of executors.
    """
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    path = new_work_folder(docs.sparkSession, "numbered")
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, the first such row if ids repeat.

    Null and empty texts are alike, so one of them stays.
    """
    rows, number = numbered(docs)
    groups = simhash.near_duplicates(rows, shingle=3, max_bits=3, id_col=number).select(F.col("doc_id").alias("at"), "component_id")
    ranks = rows.select(F.struct(F.isnull("doc_id"), "doc_id", F.col(number).alias("at")).alias("rank"))
    members = groups.join(ranks, groups["at"] == ranks["rank.at"]).select("at", "component_id", "rank")
    first = members.groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.at")
    extra = groups.join(first, "at", "left_anti").select(F.col("at").alias(number))
    return rows.join(extra, number, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item; null and empty texts stay."""
    rows, number = numbered(docs)
    found = decontaminate.benchmark_overlap(rows, table(spark, sf_dir, "benchmark"), id_col=number)
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias(number)), number, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters anew; a null text stays null."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, as packed little-endian unsigned 32-bit integers; a null or empty text has none."""
    ids = byte_bpe.encode_documents(docs, tokenizer("byte_bpe_50k.tiktoken"))
    return ids.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("byte-level encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the encoded documents."""
    docs = table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
