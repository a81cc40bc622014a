"""Licences of files: their own, or that of the nearest directory above them.

Licence files as a whole, and the passages of every file that speak of a licence,
are compared with the texts, headers and statements of known licences by the cosine of
their TF-IDF weights. A file that comes close enough has that licence. Licence files (LICENSE, COPYING ...) pass theirs on to
every file below their directory that has none and no nearer licence file.

Everything runs as DataFrame operations. Equal passages are compared once, however
many files hold them, and inheritance is worked out for directories, not files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.llm.license_texts import TEMPLATES
from walletwatch.llm.stored import stored

#: A passage without any of these says nothing of a licence; every template has one.
CUES = r"(?i)licen[cs]e|copying|spdx|public domain|creative commons|redistribution|hereby granted"

#: What marks a line as a comment.
COMMENT_MARKS = r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|--+|;+|<!--+)"

#: Names of files that speak for their directory.
LICENSE_FILES = r"(?i)^(licen[cs]e|copying)([.-].*)?$"

#: Least cosine at which a passage counts as a licence or its statement.
MIN_COSINE = 0.6


def terms(text: Column) -> Column:
    """Lower-case words and numbers, a version number as one."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def passages(text: Column) -> Column:
    """The parts of a text that may speak of a licence, comment marks removed: blocks between empty lines, and their lines and sentences."""
    blocks = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda block: block.rlike(CUES))
    plain = F.transform(blocks, lambda block: F.regexp_replace(block, COMMENT_MARKS, " "))
    lines = F.flatten(F.transform(plain, lambda block: F.split(block, "\n")))
    sentences = F.flatten(F.transform(plain, lambda block: F.split(F.regexp_replace(block, r"\s+", " "), "(?<=[.!?;:]) ")))
    return F.array_distinct(F.concat(plain, F.filter(F.concat(lines, sentences), lambda part: part.rlike(CUES))))


def match_templates(texts: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """The closest template of each distinct ``passage``: its ``digest``, ``license`` and ``cosine``."""
    known = texts.sparkSession.createDataFrame([(name, text) for name, several in templates.items() for text in several], "license string, passage string")
    both = texts.select(F.lit(None).cast("string").alias("license"), "passage").union(known.coalesce(1))
    both = both.select(F.md5("passage").alias("digest"), "license", F.explode(terms(F.col("passage"))).alias("term"))
    counts = both.groupBy("digest", "license", "term").count()
    spread = counts.groupBy("term").agg(F.count("*").alias("in_texts"))
    total = F.lit(float(texts.count() + 1))
    weights = counts.join(spread, "term").withColumn("weight", F.col("count") * (1 + F.log(total / F.col("in_texts"))))
    weights = stored(weights.select("digest", "license", "term", "weight"), "license-terms")
    lengths = weights.groupBy("digest", "license").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    own, own_lengths = (frame.where("license is null").drop("license") for frame in (weights, lengths))
    # The templates are a constant or an argument, so they are small whatever the texts are.
    theirs, their_lengths = (
        F.broadcast(frame.where("license is not null").withColumnsRenamed({"digest": "template", "weight": "other", "length": "other_length"}))
        for frame in (weights, lengths)
    )
    products = own.join(theirs, "term").groupBy("digest", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("product"))
    products = products.join(own_lengths, "digest").join(their_lengths, ["template", "license"])
    cosine = F.col("product") / (F.col("length") * F.col("other_length"))
    best = F.max(F.struct(cosine.alias("cosine"), F.col("license"))).alias("best")
    return products.groupBy("digest").agg(best).select("digest", "best.license", "best.cosine")


def folders_above(folder: Column) -> Column:
    """The folder itself and every folder above it, the root ("") included."""
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    return F.array_distinct(F.concat(above, F.array(F.lit(""))))


def find_licenses(files: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES, min_cosine: float = MIN_COSINE, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file: ``id_col``, ``path``, ``license``, ``cosine`` and ``found_in``.

    ``found_in`` is ``file`` for a licence of the file's own, else the folder whose licence
    file it inherits from; all three are NULL where neither is found. Of several statements
    the closest counts, and on ties the one whose identifier comes last in the alphabet. A
    file without a path inherits nothing; NULL and empty texts state nothing. Repeated rows
    are answered once for each; other columns are ignored.
    """
    base = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    whole = F.when(F.coalesce(name.rlike(LICENSE_FILES), F.lit(False)), F.array("text")).otherwise(F.array().cast("array<string>"))
    speaks = F.col("text").rlike(CUES)
    said = base.where(speaks).select("id", "path", F.explode(F.array_distinct(F.concat(whole, passages(F.col("text"))))).alias("passage"))
    said = stored(said.withColumn("digest", F.md5("passage")), "license-passages")
    matched = match_templates(said.select("passage").distinct(), templates).where(F.col("cosine") >= min_cosine)
    best = F.max(F.struct("cosine", "license")).alias("own")
    own = stored(said.join(matched, "digest").groupBy("id", "path").agg(best), "file-licenses")

    speaking = own.where(name.rlike(LICENSE_FILES)).groupBy(folder.alias("above")).agg(F.max("own").alias("passed"))
    folders = base.select(folder.alias("folder")).where("folder is not null").distinct()
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "passed")).alias("nearest")
    inherited = folders.select("folder", F.explode(folders_above(F.col("folder"))).alias("above")).join(speaking, "above").groupBy("folder").agg(nearest)

    answered = base.select("id", "path", folder.alias("folder")).join(
        own.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "own"),
        F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")),
        "left",
    ).join(inherited, "folder", "left")
    chosen = F.coalesce("own", "nearest.passed")
    found_in = F.when(F.col("own").isNotNull(), F.lit("file")).otherwise(F.col("nearest.above"))
    return answered.select(F.col("id").alias(id_col), "path", chosen["license"].alias("license"), chosen["cosine"].alias("cosine"), found_in.alias("found_in"))
