"""The operators applied to a data folder with production settings.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet, and
returns one row per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import personal_data
from ledgerline.llm.benchmark_index import find_benchmark_passages
from ledgerline.llm.byte_pairs import decode_texts, encode_texts
from ledgerline.llm.hamming_search import nearest_codes, sign_code
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import score_quality
from ledgerline.llm.resampling import resample
from ledgerline.llm.sharding import shuffle_into_shards
from ledgerline.llm.vector_codes import compress_vectors
from ledgerline.llm.warc import read_archives, write_archives
from ledgerline.session import fresh_path
from ledgerline.sources.tables import read_table


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 embeddings nearest by sign code to every 50th embedding."""
    codes = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six folds in seven."""
    return score_texts(read_table(spark, folder, "documents"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and harmless."""
    return read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as toxic, however well written."""
    return read_table(spark, folder, "labels").where("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity, toxicity and verdict for every document."""
    documents = read_table(spark, folder, "documents")
    return score_quality(documents, trusted_documents(spark, folder), toxic=toxic_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    archives = fresh_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    records = read_archives(spark, archives)
    page = r"^urn:page:(.*)$"
    # What was stored is hashed again; a revisit can only name its digest.
    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1))
    return records.select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of a uniform shuffle, and the size
    and checksum of its text as it arrived there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shuffle_into_shards(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _span_list(kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, by kind and start, joined by commas."""

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    return F.array_join(F.concat(*[listed(k) for k in kinds]), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(_span_list(personal_data.KINDS), 256).alias("base_sha256"),
        _span_list((*personal_data.KINDS, "term")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, threshold=0.8)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item."""
    found = find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without lines that others share."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every embedding."""
    return compress_vectors(read_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6)


def document_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and of the text they give
    back. The rank file defaults to the multilingual one in TOKENIZER_DIR."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = encode_texts(documents, rank_file).drop("text")
    return decode_texts(tokens, rank_file).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
