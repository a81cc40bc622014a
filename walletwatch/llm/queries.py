"""Jobs over a data folder: each reads its whole table through one operator.

Every function takes ``(spark, data_dir)``; tables lie in ``data_dir`` as Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.llm.alignment import align_documents
from walletwatch.llm.bpe import encode_documents
from walletwatch.llm.language import fit_languages, identify_languages
from walletwatch.llm.neighbours import build_index, search_index
from walletwatch.llm.packing import pack_documents
from walletwatch.llm.quality import judge_documents
from walletwatch.llm.secrets import THRESHOLD, scan_secrets
from walletwatch.llm.sentence_pieces import encode_pieces
from walletwatch.llm.simhash import near_duplicate_groups
from walletwatch.llm.toxicity import fit_toxicity, score_toxicity
from walletwatch.tables import read_table


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to, to compare tokenizer versions."""
    decoded = encode_documents(read_table(spark, data_dir, "documents"), decode=True)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the basic ones."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge_documents(read_table(spark, data_dir, "documents"), measures=measures)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept", "rejected_by")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a quarter of the documents held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(documents.where(~held_out))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, with a third of the labels held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    found = score_toxicity(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding, to watch how well the index finds them."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.where("vec_id % 20 = 0"), count=20)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates for secrets in all documents, masked, with the chance that each is one."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), path_col="source")
    shown = F.concat(F.substring("value", 1, 4), F.lit("..."))
    return found.select(F.col("key").alias("doc_id"), "start", F.length("value").alias("length"), shown.alias("value_start"), "score", (F.col("score") >= THRESHOLD).alias("secret"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well two tokenizers' tokens match in every document, to carry a model over from one to the other."""
    aligned = align_documents(read_table(spark, data_dir, "documents"), show=_digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to, to compare library versions."""
    decoded = encode_pieces(read_table(spark, data_dir, "documents"), decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
