"""The jobs on the tables of a folder: ``(spark, folder)`` in, a DataFrame out.

Each runs one operator of this package over its whole table with production settings and
returns one row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm import byte_pairs, decontamination, fill_in_middle, language, packing, personal_data, quality, secret_scan, simhash
from pluvia.llm import token_archive, warc, whitening
from pluvia.llm.storage import staged
from pluvia.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the labelled ones is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = language.train_language_model(docs.filter(~held_out))
    return language.predict_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    rows = staged(quality.measured(_table(spark, folder, "documents")), "measures")
    return quality.judge(rows, quality.cutoffs_from_labels(rows, _table(spark, folder, "labels")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in every document, and how many there are of each strict kind."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_span_classifier(docs))
    strict = personal_data.KINDS[:4]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secret_scan.span_digest("spans", strict), 256).alias("base_sha256")
    slim = found.select("doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("spans"))
    return slim.select("doc_id", *map(count, strict), digest, secret_scan.span_digest().alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The places of credentials in every document, and how many there are of each known form."""
    found = secret_scan.secret_spans(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    known = secret_scan.KINDS[:3]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secret_scan.span_digest("spans", known), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, known), digest, secret_scan.span_digest().alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = decontamination.words_hit()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 tokens, similar ones together."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from an archive of its token ids."""
    path = new_work_dir(spark, "token-archive")
    token_archive.write_token_archive(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_archive.read_token_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id of its group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a web archive."""
    path = new_work_dir(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    rows = warc.read_archive(spark, path)
    full = F.col("record_type") == "response"
    return rows.select(
        "page_id",
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_pairs.decode_documents(byte_pairs.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in up to 32 uncorrelated components of variance 1, a row for each component."""
    table = _table(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(table)
    white = whitening.whiten(table, fitted)
    error = whitening.identity_error(white, fitted)
    explained = F.array(*map(F.lit, fitted.explained if fitted else [])).cast("array<double>")
    rows = white.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it, as digests."""
    examples = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    length = lambda part: F.length(part).cast("long").alias(f"{part}_chars")
    return examples.select(
        "doc_id",
        "n",
        "form",
        length("prefix"),
        length("middle"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"),
    )
