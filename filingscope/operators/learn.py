"""Text models over activities: an issue-code classifier and keyword suggestions for topics.

Both run on Spark: tokenization, hashing and counting are DataFrame or
Spark ML stages distributed over the activities; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .topics import TopicDictionary

CODE_PATTERN = r"^[A-Z]{3}$"
TRAIN_UNTIL_YEAR = 2022


def clean_code(code):
    return F.upper(F.trim(code))


def issue_code_model(train: DataFrame, features: int = 1 << 14):
    """Fit tokenizer -> hashed term counts -> IDF -> multinomial logistic regression on (description, label)."""
    indexer = StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        indexer,
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    # The indexer is for training only: it drops rows whose code is missing or new to it.
    *text_stages, index, classifier = model.stages
    return PipelineModel([*text_stages, classifier]), index.labels


def issue_code_classifier(activities_slice: DataFrame, train_until: int = TRAIN_UNTIL_YEAR):
    """Train on years up to ``train_until``, test on later years.

    Returns (test_predictions, scored_unlabelled): the first has activity_id,
    actual and predicted; the second predicts a code for every activity whose
    own code is missing or malformed, also for those without a description.
    """
    activities = activities_slice.select(
        "activity_id", "filing_year", F.coalesce("description", F.lit("")).alias("description"),
        clean_code(F.col("general_issue_code")).alias("actual"))
    # Every stage of the training reads them again.
    activities = checkpointed(activities)
    has_code = F.coalesce(F.col("actual").rlike(CODE_PATTERN), F.lit(False))
    labelled = activities.filter(has_code & (F.trim("description") != ""))
    train = labelled.filter(F.col("filing_year") <= train_until)
    test = labelled.filter(F.col("filing_year") > train_until)
    # Each training step sums one gradient per partition, however few rows it holds: no more of them than there are cores.
    examples = train.select("description", F.col("actual").alias("label_code")).coalesce(train.sparkSession.sparkContext.defaultParallelism)
    model, labels = issue_code_model(examples)
    to_code = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    predictions = to_code.transform(model.transform(test))
    filled = to_code.transform(model.transform(activities.filter(~has_code)))
    return predictions.select("activity_id", "actual", "predicted"), filled.select("activity_id", "predicted")


def topic_keyword_suggestions(activities: DataFrame, tags: DataFrame, dictionary: TopicDictionary,
                              per_topic: int = 10, min_docs: int = 5) -> DataFrame:
    """Words that mark a topic's tagged activities apart from all others.

    Each word (three or more letters, not already a keyword of the topic)
    is scored by the smoothed log-odds of appearing in the topic's tagged
    activities versus the remaining ones; the best ``per_topic`` words per
    topic with support in at least ``min_docs`` tagged activities are kept.
    """
    spark = activities.sparkSession
    words = activities.select("activity_id", F.explode(F.array_distinct(
        F.filter(F.split(F.lower(F.coalesce("description", F.lit(""))), r"[^\p{L}]+"), lambda w: F.length(w) >= 3)
    )).alias("word"))
    total_docs = activities.agg(F.count(F.lit(1)).alias("n_docs"))
    doc_freq = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    topic_sizes = tags.groupBy("topic_key").agg(F.count_distinct("activity_id").alias("n_topic"))
    in_topic = tags.select("activity_id", "topic_key").distinct().join(words, "activity_id").groupBy(
        "topic_key", "word").agg(F.count(F.lit(1)).alias("tf"))
    known = spark.createDataFrame(
        [(t.key, w) for t in dictionary.topics for k in t.keywords for w in k.lower().split()],
        "topic_key string, word string")
    from .coverage import with_scalar_row
    scored = (with_scalar_row(in_topic.join(doc_freq, "word").join(topic_sizes, "topic_key"), total_docs)
              .join(known, ["topic_key", "word"], "left_anti")
              .filter(F.col("tf") >= min_docs))
    p_in = (F.col("tf") + 0.5) / (F.col("n_topic") + 1.0)
    p_out = (F.col("df") - F.col("tf") + 0.5) / (F.col("n_docs") - F.col("n_topic") + 1.0)
    scored = scored.withColumn("score", F.log(p_in / (1 - p_in)) - F.log(p_out / (1 - p_out)))
    rank = F.row_number().over(Window.partitionBy("topic_key").orderBy(F.desc("score"), F.asc("word")))
    top = scored.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= per_topic)
    return top.select("topic_key", "rank", "word", F.col("tf").alias("tagged_activities"),
                      (F.col("df") - F.col("tf")).alias("other_activities"), "score")
