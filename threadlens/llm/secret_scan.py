"""Secret scanning with a random forest that removes false findings.

Long runs of key characters are candidates.  A forest trained on labelled
findings decides from their length, the changes between kinds of characters, the
part that dictionary words cover, the path of the text and the words around.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import stored

# Runs of at least 16 characters that keys are made of, with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}"
# Changes from letter to digit and back, from small to capital letter, and next to a sign.
CHANGES = {
    "to_digit": "(?<=[A-Za-z])(?=[0-9])", "to_letter": "(?<=[0-9])(?=[A-Za-z])", "to_capital": "(?<=[a-z])(?=[A-Z])",
    "to_sign": "(?<=[A-Za-z0-9])(?=[+/_=-])",
}
LISTED_WORDS = 20_000  # dictionary words up to which they are written into the plan; more are joined, with the same result


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate of ``docs(doc_id, text, path)``, numbered within its text, with the text around it."""
    between = F.split("text", CANDIDATE, -1)
    around = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("candidate"),
        F.transform(between, lambda x: F.right(x, F.lit(60))).alias("before"),
        F.transform(between, lambda x: F.left(x, F.lit(30))).alias("after"))
    n = F.size("candidate")
    return around.select("doc_id", "path", F.posexplode(F.arrays_zip(
        "candidate", F.slice("before", F.lit(1), n).alias("before"), F.slice("after", F.lit(2), n).alias("after"))).alias("number", "x")) \
        .select("doc_id", "path", "number", "x.candidate", "x.before", "x.after")


def _with_covered(findings: DataFrame, dictionary: list[str] | DataFrame) -> DataFrame:
    """Add ``covered``: how many characters of each candidate belong to words of the dictionary."""
    words = F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))
    if isinstance(dictionary, list):
        known = F.filter(words, lambda w: w.isin(dictionary or [""]))
        return findings.withColumn("covered", F.aggregate(known, F.lit(0), lambda total, w: total + F.length(w)))
    covered = findings.select("candidate").distinct().select(F.col("candidate").alias("of"), F.explode(words).alias("word")) \
        .join(dictionary, "word").groupBy("of").agg(F.sum(F.length("word")).cast("int").alias("covered"))
    return findings.join(covered, F.col("candidate") == F.col("of"), "left").drop("of").fillna(0, ["covered"])


def _features(findings: DataFrame, dictionary: list[str] | DataFrame) -> DataFrame:
    found, size = F.col("candidate"), F.greatest(F.length("candidate"), F.lit(1))
    names = lambda text, mark: F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z]+|[=:\"']"), F.lit(0)),
                                           lambda w: F.concat(F.lit(mark), w))
    return _with_covered(findings, dictionary).select(
        *findings.columns, F.length(found).cast("double").alias("length"), (F.col("covered") / size).alias("covered"),
        (F.regexp_count(found, F.lit("[0-9]")) / size).alias("digits"),
        *[(F.regexp_count(found, F.lit(rule)) / size).alias(name) for name, rule in CHANGES.items()],
        F.concat(F.slice(F.reverse(names(F.col("before"), "<")), 1, 4), F.slice(names(F.col("after"), ">"), 1, 2),
                 names(F.col("path"), "/")).alias("words"))


def train_forest(findings: DataFrame, dictionary: list[str] | DataFrame, seed: int = 3) -> PipelineModel | None:
    """Fit on all ``findings(candidate, before, after, path, label)``, label 1 for a true secret; None unless both labels occur."""
    usable = findings.where("candidate is not null and label in (0, 1)").select("candidate", "before", "after", "path", "label")
    # In a fixed order, since the forest draws its samples by the rows' places.
    ordered = _features(usable, dictionary).orderBy(F.xxhash64("candidate", "before"), "label")
    rows = stored(ordered.drop("candidate", "before", "after", "path"), "labelled-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    numbers = ["length", "covered", "digits", *CHANGES]
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="around", numFeatures=256, binary=True),
        VectorAssembler(inputCols=[*numbers, "around"], outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=8, seed=seed),
    ]).fit(rows.withColumn("label", F.col("label").cast("double")))


def scan_secrets(docs: DataFrame, findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(doc_id, number, candidate, score, is_secret)`` per candidate of ``docs(doc_id, text, path)``.

    ``findings`` are labelled earlier ones, ``dictionary(word)`` holds ordinary words.  Null and empty texts have no candidates; a null path or
    context adds no feature.  Repeated rows give their findings each.  Without
    findings of both labels every candidate counts as a secret, with score 1.
    """
    words = dictionary.select(F.lower("word").alias("word")).where("length(word) > 2").distinct()
    listed = [row.word for row in words.limit(LISTED_WORDS + 1).collect()]
    if len(listed) <= LISTED_WORDS:
        words = sorted(listed)
    model = train_forest(findings, words)
    found = find_candidates(docs)
    if model is None:
        return found.select("doc_id", "number", "candidate", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    score = vector_to_array("probability")[1]
    return model.transform(_features(found, words)) \
        .select("doc_id", "number", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"))
