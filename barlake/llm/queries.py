"""One job per operator over a table folder: reads the whole table, applies the operator and reports
its result per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    decontamination,
    main_text,
    ngram_join,
    packing,
    piece_codec,
    quality_model,
    quality_rules,
    substring_dedup,
    suffix_dedup,
    token_files,
    token_links,
    url_rules,
)
from barlake.llm.tokens import tokenizer_path
from barlake.session import new_work_dir, ship_package


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats elsewhere byte for byte, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages repeated elsewhere, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def urls_judged(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the rules on its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(url_rules.RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_rules_applied(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.apply_quality_rules(docs, read_table(spark, folder, "labels"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *base, "base_failed", "kept")


#: Documents whose labels the quality model never sees.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 3 = 1, false)"


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that are not held out."""
    return read_table(spark, folder, "labels").where(f"not {HELD_OUT}")


def quality_scored(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model fitted to the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = training_labels(spark, folder)
    scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, labels))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenised document stands in the packed sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files_written(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and report what they hold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = f"{new_work_dir(spark, 'tokens')}/documents"
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    sums = token_files.with_checksums(token_files.read_token_files(spark, path))
    return sums.select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with a benchmark item."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.benchmark_overlaps(docs, read_table(spark, folder, "benchmark")).drop("key_a", "key_b")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return ngram_join.group_similar(docs).select("doc_id", "n_shingles", "component_id")


def tokens_linked(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return token_links.link_tokens(docs, *paths, digest=True).withColumnRenamed("groups", "groups_sha256")


def pieces_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    path = tokenizer_path("piece_bpe_32k.model")
    decoded = piece_codec.decode_ids(piece_codec.encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
