"""Secrets in texts: candidates by their form, false positives removed by a random forest.

A candidate is a long run of letters and digits with at least one digit, or
whatever is assigned to the name of a secret. The forest looks at its length,
how often it changes between kinds of characters, how much of it is made of
words, the path of its text and the words around it. It is trained on labelled
findings; where nobody has labelled any, :func:`seed_labels` takes those whose
form leaves no doubt, and made-up examples see to it that both kinds are there.

Everything runs as DataFrame and MLlib operations.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletwatch.llm.secret_examples import examples
from walletwatch.llm.stored import stored

#: A name of a secret with the sign that assigns a value to it, up to the value. Bounded, so that it can stand in a lookbehind.
NAME = r"(?i:token|secret|passw(?:or)?d|passphrase|pwd|api[_-]?key|access[_-]?key|credential|bearer)[\"']?\s{0,4}[=:>]{1,3}\s{0,4}[\"']?"
NAMED = NAME + "$"

#: Forms of a candidate: a long run with a digit, and any value of a secret's name, in quotes or up to the next blank.
RUN = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}"
VALUE = r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?<![\"'])[^\s\"'=:>](?:[^\s\"']*[^\s\"'.,;])?)"
CANDIDATE = rf"(?<=[=:>]\s{{0,4}}[\"']?)(?<={NAME}){VALUE}|{RUN}"

#: Characters of context kept on either side.
CONTEXT = 48

#: Values that stand for something else: nothing, a type, a variable, a call or a gap to fill in.
REFERENCE = r"(?i)^(none|null|nil|true|false|undefined|str|string|int|bool|bytes|any|optional.*)$|^[$<{%]+\w|^\w+\(|^[a-z_]\w*(\.[a-z_]\w*)+[(\[]*"

#: Prefixes that only issued keys have.
ISSUED = r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-|^sk_live_"

#: Findings from which a kind has its full weight; depth of the trees.
FULL_WEIGHT = 100
MAX_DEPTH = 8

#: Score from which a finding is a secret.
THRESHOLD = 0.5

#: Different texts that must hold a word before it is in their dictionary.
MIN_TEXTS = 50

MASK = "[secret]"

#: Setting for the size up to which Spark puts the rows of an Arrow table into the plan.
IN_PLAN = "spark.sql.execution.arrow.localRelationThreshold"

FEATURES = ("length", "changes", "digits", "capitals", "symbols", "words", "reference", "dictionary", "test_path", "settings_path", "key_word_before", "assigned", "quoted", "word_after")


class SecretFilter(NamedTuple):
    """A fitted forest; None keeps every candidate."""

    forest: PipelineModel | None


def candidates(df: DataFrame, key: Column, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row for each place of a candidate: ``key``, ``value``, ``start`` (from 1), ``before``, ``after``, ``path``."""
    path, text = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string"), F.col(text_col)
    holding = df.where(text.rlike(CANDIDATE)).select(key.alias("key"), path.alias("path"), F.split(text, CANDIDATE, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("values"))
    # Each value with the gap before it and that after it, and the value on the other side of either.
    shifted = F.concat(F.array(F.lit("")), "values")
    parts = F.arrays_zip(F.col("values").alias("value"), F.col("gaps").alias("gap"), shifted.alias("last"), F.slice("gaps", 2, F.size("values")).alias("next_gap"), F.slice("values", 2, F.size("values")).alias("next"))
    starts = F.aggregate(
        F.zip_with("gaps", "values", lambda gap, value: F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("value"))),
        F.struct(F.lit(1).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda done, part: F.struct((done["at"] + part["gap"] + part["value"]).alias("at"), F.concat(done["starts"], F.array(done["at"] + part["gap"])).alias("starts")),
        lambda done: done["starts"],
    )
    each = holding.select("key", "path", parts.alias("parts"), starts.alias("starts")).select("key", "path", F.explode(F.arrays_zip("parts", "starts")).alias("found"))
    part = F.col("found.parts")
    return each.where(part["value"].isNotNull()).select(
        "key",
        "path",
        part["value"].alias("value"),
        F.col("found.starts").cast("long").alias("start"),
        F.right(F.concat(part["last"], part["gap"]), F.lit(CONTEXT)).alias("before"),
        F.left(F.concat(part["next_gap"], F.coalesce(part["next"], F.lit(""))), F.lit(CONTEXT)).alias("after"),
    )


def dictionary(df: DataFrame, text_col: str = "text", min_texts: int = MIN_TEXTS) -> DataFrame:
    """Lower-case ``word`` of at least three letters that stand in about ``min_texts`` different texts or more.

    Candidates are left out, so that a key in many texts does not make words of its own parts.
    """
    prose = F.lower(F.regexp_replace(text_col, CANDIDATE, " "))
    words = df.select(F.xxhash64(text_col).alias("text"), F.explode(F.array_distinct(F.split(prose, r"[^\p{L}]+"))).alias("word")).where(F.length("word") >= 3)
    return words.groupBy("word").agg(F.approx_count_distinct("text").alias("texts")).where(F.col("texts") >= min_texts).select("word")


def describe(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates. ``words`` is a dictionary of lower-case words."""
    value = F.col("value")
    length = F.length("value").cast("double")
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known"))

    def says(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    return found.join(covered, "value", "left").select(
        "*",
        length.alias("length"),
        (F.regexp_count(value, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]")) / length).alias("changes"),
        (F.regexp_count(value, F.lit("[0-9]")) / length).alias("digits"),
        (F.regexp_count(value, F.lit("[A-Z]")) / length).alias("capitals"),
        (F.regexp_count(value, F.lit("[^A-Za-z0-9]")) / length).alias("symbols"),
        (F.length(F.array_join(F.regexp_extract_all(value, F.lit("(?<![A-Za-z0-9])[A-Za-z][a-z]{2,}(?![A-Za-z0-9])"), F.lit(0)), "")) / length).alias("words"),
        says("value", REFERENCE).alias("reference"),
        (F.coalesce("known", F.lit(0)) / length).alias("dictionary"),
        says("path", "(?i)test|example|sample|mock|fixture|docs?/").alias("test_path"),
        says("path", r"(?i)\.env|config|settings|credential|secret").alias("settings_path"),
        says("before", r"(?i)(token|secret|passw(or)?d|passphrase|pwd|key|credential|bearer)\W*$").alias("key_word_before"),
        says("before", r"[=:>]\s*[\"']?$").alias("assigned"),
        says("before", "[\"']$").alias("quoted"),
        says("after", r"^[^\w\n]*\p{L}{2,}\b").alias("word_after"),
    )


def seed_labels(described: DataFrame) -> DataFrame:
    """Findings whose form leaves no doubt, with ``label`` 1 for secrets and 0 for others.

    Issued keys are secrets, and so are values of a secret's name that are in quotes or mix digits
    with other characters. References are not, nor are plain numbers and values made of dictionary
    words that no such name stands before. Other findings are left out.
    """
    issued, named, refers = F.col("value").rlike(ISSUED), F.col("before").rlike(NAMED), F.col("reference") == 1
    secret = issued | (named & ~refers & ((F.col("quoted") == 1) | F.col("digits").between(0.01, 0.99)))
    harmless = ~issued & (refers | (~named & (F.col("value").rlike("^[0-9+/_-]+$") | (F.col("dictionary") > 0.6))))
    return described.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def fit_filter(*labelled: DataFrame, max_labelled: int | None = None) -> SecretFilter:
    """Train the forest on findings with the columns of :func:`describe` and a ``label`` of 0 or 1.

    All findings of a kind in a table together weigh the same, however rare the kind is; only kinds of
    under ``FULL_WEIGHT`` findings weigh less. With ``max_labelled``, about half as many of each are drawn. Without findings of both kinds nothing can be told apart, and every candidate is kept.
    """
    drawn, kinds = [], set()
    for table in labelled:
        sizes = {row["label"]: row["count"] for row in table.groupBy("label").count().collect()}
        for label, size in sizes.items():
            share = min(1.0, max_labelled / 2 / size) if max_labelled else 1.0
            rows = table.where(F.col("label") == label).select("label", *FEATURES)
            drawn.append((rows.sample(share, seed=5) if share < 1 else rows).withColumn("weight", F.lit(FULL_WEIGHT / max(FULL_WEIGHT, size * share))))
        kinds |= set(sizes)
    if not kinds >= {0.0, 1.0}:
        return SecretFilter(None)
    forest = RandomForestClassifier(numTrees=20, maxDepth=MAX_DEPTH, seed=3, labelCol="label", featuresCol="features", weightCol="weight")
    return SecretFilter(Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(reduce(DataFrame.unionByName, drawn)))


def judge(described: DataFrame, model: SecretFilter) -> DataFrame:
    """Add ``score`` (0 to 1), the forest's chance that a candidate is a secret."""
    if model.forest is None:
        return described.withColumn("score", F.lit(1.0))
    scored = model.forest.transform(described)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def example_texts(spark: SparkSession) -> DataFrame:
    """The made-up examples: ``text`` and ``label``.

    They come from an Arrow table, since a list of tuples would be read by Python processes of its own on the
    executors. They are kept out of the plan: rows in it change how joins are done, and so the order in which the forest draws findings.
    """
    texts, labels = zip(*examples())
    limit = spark.conf.get(IN_PLAN)
    spark.conf.set(IN_PLAN, "0")
    try:
        return spark.createDataFrame(pa.table({"text": texts, "label": labels})).coalesce(1)
    finally:
        spark.conf.set(IN_PLAN, limit)


def _judged(df: DataFrame, model: SecretFilter | None, key: Column, text_col: str, path_col: str | None) -> DataFrame:
    """Every place of a candidate with a score of its own."""
    found = stored(candidates(df, key, text_col, path_col), "secret-candidates")
    words = stored(dictionary(df, text_col), "secret-words")
    described = stored(describe(found, words), "secret-findings")
    if model is None:
        shown = describe(candidates(example_texts(df.sparkSession), F.col("label")), words).withColumn("label", F.col("key"))
        model = fit_filter(seed_labels(described), shown)
    return judge(described, model)


def scan_secrets(df: DataFrame, model: SecretFilter | None = None, key: Column | None = None, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """Every candidate of every whole text with its score.

    Columns ``key`` (``doc_id`` unless given), ``path``, ``value``, ``start`` (from 1),
    ``before``, ``after``, the forest's inputs, and ``score``; from ``THRESHOLD`` on it is a secret. A value
    that a text repeats is one finding for each place, and all have the highest score among them. Without a ``model`` the forest learns from the seed labels of ``df`` and from
    made-up examples of both kinds.
    NULL and empty texts hold no finding.
    """
    judged = _judged(df, model, F.col("doc_id") if key is None else key, text_col, path_col)
    return judged.withColumn("score", F.max("score").over(Window.partitionBy("key", "value")))


def _hide(text: Column, value: Column) -> Column:
    """Replace a long value wherever it stands, and one that may be a common word only where a secret's name stands before it."""
    literal = F.concat(F.lit("\\Q"), F.replace(value, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    named = F.regexp_replace(text, F.concat(F.lit(f"(?<={NAME})"), literal, F.lit("(?![A-Za-z0-9])")), F.lit(MASK))
    return F.when(value.rlike(f"^{RUN}$"), F.replace(text, value, F.lit(MASK))).otherwise(named)


def mask_secrets(df: DataFrame, model: SecretFilter | None = None, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``df`` with every secret in its texts replaced by ``[secret]``; no row is lost.

    Texts without a candidate pass through untouched. The others meet their secrets by a hash
    of the text, so rows need no id; a secret of another text with the same hash does no harm.
    """
    key = F.xxhash64(text_col)
    secrets = _judged(df, model, key, text_col, path_col).where(F.col("score") >= THRESHOLD)
    listed = secrets.groupBy(F.col("key").alias("secret_key_")).agg(F.collect_set("value").alias("secret_values_"))
    suspect = F.coalesce(F.col(text_col).rlike(CANDIDATE), F.lit(False))
    # The longest value first, so that a secret within another leaves nothing behind.
    ordered = F.reverse(F.array_sort(F.transform("secret_values_", lambda v: F.struct(F.length(v).alias("size"), v.alias("value")))))
    masked = F.aggregate(ordered, F.col(text_col), lambda text, v: _hide(text, v["value"]))
    joined = df.where(suspect).join(listed, key == F.col("secret_key_"), "left")
    changed = joined.withColumn(text_col, F.when(F.col("secret_values_").isNull(), F.col(text_col)).otherwise(masked))
    return df.where(~suspect).unionByName(changed.select(df.columns))
