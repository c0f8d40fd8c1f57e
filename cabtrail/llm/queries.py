"""Each operator over the tables of a folder: functions of a session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm import (
    alignment,
    byte_bpe,
    decontaminate,
    personal_data,
    shards,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
    vector_search,
    weak_labels,
)
from cabtrail.llm import quality_rules as rules
from cabtrail.operators.enrich import sized_for_join
from cabtrail.session import new_work_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document and the text they decode to, as digests."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(table(spark, root, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, whether they exceed a budget of 512, and how much text fits it."""
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"), 512)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "chars_within_limit")


def hilbert_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of equal row counts, along a curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = shards.hilbert_shards(docs, ["lang", "source", "size"], ["doc_id"], 24)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
        "curve",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and which items those are."""
    found = decontaminate.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document is in, by SimHash of three-word shingles."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, read the files back, and digest each document's ids."""
    path = new_work_folder(spark, "token-files")
    token_files.write_token_files(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), 2, path)
    back = token_files.read_token_files(spark, path)
    return back.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def weak_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from heuristics that vote."""
    found = weak_labels.weak_quality(table(spark, root, "documents"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumn("kept", F.col("score") >= 0.5)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Form statistics of every document and whether the quality rules keep it."""
    return rules.judge_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are for testing only."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the labels of held-out documents are not used."""
    scored = toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out(F.col("doc_id")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where each span stands."""
    found = personal_data.personal_data(table(spark, root, "documents"))
    base = personal_data.KINDS[:4]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, and how usual their links are in the corpus."""
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    found = alignment.linked_documents(table(spark, root, "documents"), *paths)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every vector in four bytes, with what that loses for it and for all vectors of its label."""
    coded, books = vector_codes.compress_vectors(table(spark, root, "embeddings"), keep=("label",))
    path = new_work_folder(spark, "vector-codes")
    coded.write.parquet(path)
    coded = spark.read.schema(coded.schema).parquet(path)
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    errors = sized_for_join(errors, errors.count())
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256")
    )
