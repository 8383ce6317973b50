"""Topics of a text collection, learned with Spark ML's latent Dirichlet allocation."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.datasets import stored

VOCABULARY = 20_000  # most frequent words that topics are made of
BATCH = 2_000  # texts that a learning step looks at, about


def learn_topics(texts: DataFrame, topics: int = 8, words: int = 10, passes: int = 40, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Topics of ``texts(words)``: ``(topic, terms)``, and ``texts`` with ``mixture``, the share of each topic.

    Words in fewer than two texts or in more than half of them tell nothing and are
    left out, as are texts without any other word.  Learning steps work on samples
    of the texts, every text gets its mixture.  An empty collection has no topics.
    """
    # Stored before it is filtered: a filter would make Spark work the words out twice.
    texts = stored(texts, "topic-texts").where(F.size("words") > 0)
    total = texts.count()
    spark = texts.sparkSession
    common = texts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().where(F.col("count").between(2, max(2, total // 2)))
    if common.isEmpty():
        return (spark.createDataFrame([], "topic int, terms array<string>"),
                texts.where("false").withColumn("mixture", F.array().cast("array<double>")))
    counted = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=VOCABULARY, minDF=2, maxDF=max(2, total // 2)).fit(texts)
    told = counted.transform(texts).where(F.aggregate(vector_to_array("counts"), F.lit(0.0), lambda a, x: a + x) > 0)
    model = LDA(k=topics, maxIter=passes, seed=seed, featuresCol="counts", topicDistributionCol="topic_shares",
                subsamplingRate=min(1.0, max(BATCH / total, 1e-6)), docConcentration=[0.1], topicConcentration=0.05).fit(told)
    terms = [(row.topic, [counted.vocabulary[i] for i in row.termIndices]) for row in model.describeTopics(words).collect()]  # a row for each topic
    mixed = model.transform(told).withColumn("mixture", vector_to_array("topic_shares")).drop("counts", "topic_shares")
    # Stored, because each use of a mixture would infer it anew.
    return spark.createDataFrame(terms, "topic int, terms array<string>"), stored(mixed, "topic-mixtures")


def topic_shares(mixed: DataFrame, by: str) -> DataFrame:
    """``(by, topic, texts, share)``: how much of each group's texts is about each topic; shares of a group sum to 1."""
    return mixed.select(by, F.posexplode("mixture").alias("topic", "part")) \
        .groupBy(by, "topic").agg(F.count("*").alias("texts"), F.avg("part").alias("share"))
