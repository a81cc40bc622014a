"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns; the last returns pieces of training sequences. Stages are written as Parquet and
read again, so a failed one can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.llm.language import fit_languages, language
from walletwatch.llm.packing import pack_documents
from walletwatch.llm.quality import keep_good
from walletwatch.llm.secrets import mask_secrets
from walletwatch.llm.simhash import keep_one_of_each
from walletwatch.llm.stored import stored
from walletwatch.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule; NULL and empty texts do not."""
    return keep_good(docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is recognisably in one of the corpus's languages.

    The languages are learned from the documents that name theirs; if none does, all stay. Else NULL
    texts and those without a letter go, and repeated rows are judged alike.
    """
    model = fit_languages(docs)
    if not model.members:
        return docs
    found = language(F.col("text"), model)
    return docs.where(found["known"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; NULL and empty texts are one group."""
    return keep_one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, those with a NULL or empty text as they are."""
    masked = mask_secrets(docs, path_col="source" if "source" in docs.columns else None)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out over training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
