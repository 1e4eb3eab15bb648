"""Severity classification and topic clustering for violation descriptions.

Descriptions are highly repetitive, so both models use distinct descriptions weighted by their `count`.
"""

import math

from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    when,
)

from lotledger.models import training
from lotledger.models.training import Predictions
from lotledger.operators.relational import (
    join_group_summary,
    join_on,
    create_literal_df,
)
from lotledger.operators.violations import VIOLATION_CLASSES, join_lot_managers
from lotledger.workspace import materialize, materialize_as_table

# Size of the hashed feature vectors used for clustering.
WORD_DIMENSIONS = 2**14
WORDS_PER_LABEL = 5
STARTING_POINTS = 2000
NO_TOPIC_ID, NO_TOPIC = 0, "other"


def _extract_words() -> Column:
    text = lower(coalesce("description", lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}{2,}"), 0))


def _word_array_literal(words: list[str]) -> Column:
    return F.split(lit(" ".join(words)), " ")


def _predict_classes(texts: DataFrame) -> DataFrame:
    """Return the `predicted_class` of each `text_id`, given its `words` and one column of training counts per class.

    Word counts are joined from a table rather than collected, so the vocabulary can be arbitrarily large.
    """
    class_sums = [
        coalesce(F.sum(label), lit(0)).alias(label) for label in VIOLATION_CLASSES
    ]
    tokens = texts.withColumn("word", explode_outer("words"))
    is_training_token = isnotnull("word") & (sum(map(col, VIOLATION_CLASSES)) > 0)
    word_counts = materialize_as_table(
        tokens.filter(is_training_token).groupBy("word").agg(*class_sums)
    )
    class_counts = texts.agg(*class_sums).first()
    word_totals = word_counts.agg(*class_sums, count("*").alias("vocabulary")).first()

    def log_score(label: str) -> Column:
        log_likelihood = log1p(label) - math.log(
            max(word_totals[label] + word_totals.vocabulary, 1)
        )
        return coalesce(
            F.sum(log_likelihood.cast("decimal(20, 12)")), lit(0)
        ) + math.log(class_counts[label])

    candidates = [
        struct((-log_score(label)).alias("cost"), lit(label).alias("name"))
        for label in VIOLATION_CLASSES
        if class_counts[label]
    ]
    best_class = (
        array_min(array(*candidates))["name"]
        if candidates
        else lit(VIOLATION_CLASSES[0])
    )
    tokens_with_counts = join_on(
        tokens.select("text_id", "word"), word_counts, ["word"], "left"
    )
    return tokens_with_counts.groupBy("text_id").agg(
        best_class.alias("predicted_class")
    )


def classify_severity(violations: DataFrame, is_held_out: Column) -> Predictions:
    """Predict each violation's class from its description using naive Bayes."""
    violation_class = col("violation_class")
    label = when(violation_class.isin(*VIOLATION_CLASSES), violation_class)
    split = training.used_for(label.isNotNull(), is_held_out)
    examples = materialize(
        violations.select(
            "violationid", label.alias("label"), split.alias("used_for"), "description"
        )
    )
    train_label = when(col("used_for") == training.TRAIN, col("label"))
    texts = examples.groupBy("description").agg(
        *(count_if(train_label == name).alias(name) for name in VIOLATION_CLASSES)
    )
    texts = materialize_as_table(
        texts.withColumns(
            {"words": _extract_words(), "text_id": monotonically_increasing_id()}
        )
    )

    text_predictions = (
        texts.select("text_id", "description")
        .join(_predict_classes(texts), "text_id")
        .drop("text_id")
    )
    predictions = join_on(
        examples, materialize_as_table(text_predictions), ["description"], "left"
    ).drop("description")
    is_correct = (col("predicted_class") == col("label")).cast("double")
    metrics = training.filter_split(predictions, training.TEST).agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    return Predictions(predictions, metrics.first().asDict())


def _label_topics(clustered: DataFrame) -> DataFrame:
    """Map each `cluster` to a `topic_id` and a `topic` label made of that topic's most frequent words.

    A cluster's keywords are the words in over a third of its rows. A cluster whose keywords are a superset of
    another's is merged into that cluster's topic. Having the same label is not enough for clusters to be merged.
    """
    totals = clustered.groupBy("cluster").agg(F.sum("count").alias("total"))
    word_counts = (
        clustered.withColumn("word", explode("words"))
        .groupBy("cluster", "word")
        .agg(F.sum("count").alias("rows"))
    )
    word_counts = materialize(
        join_on(word_counts, totals, ["cluster"]).withColumn(
            "leads", 3 * col("rows") > col("total")
        )
    )
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("rows"), "word")
    )
    top_words = (
        word_counts.withColumn("place", rank)
        .filter(col("place") <= WORDS_PER_LABEL)
        .drop("place")
    )

    keywords: dict[int, set[str]] = {}
    labels: dict[int, list[str]] = {}
    for row in sorted(
        set(top_words.union(word_counts.filter("leads")).collect()),
        key=lambda row: (-row.rows, row.word),
    ):
        keywords.setdefault(row.cluster, set()).update([row.word] * row.leads)
        if row.leads or not keywords[row.cluster]:
            labels.setdefault(row.cluster, []).append(row.word)

    topics = [(None, NO_TOPIC_ID, NO_TOPIC)]
    for cluster, words in keywords.items():
        candidates = (
            other
            for other, other_words in keywords.items()
            if other == cluster or (other_words and other_words <= words)
        )
        merge_target = min(candidates, key=lambda other: (len(keywords[other]), other))
        topics.append(
            (
                cluster,
                merge_target + 1,
                ", ".join(labels[merge_target][:WORDS_PER_LABEL]),
            )
        )
    return create_literal_df(
        clustered.sparkSession, topics, "cluster int, topic_id int, topic string"
    )


def find_topics(
    violations: DataFrame, topics: int = 40, max_word_share: float = 0.08
) -> DataFrame:
    """Return each distinct `description` with its `count`, k-means `topic_id` and `topic` label.

    Words in more than `max_word_share` of all descriptions are dropped as boilerplate ('inspector found',
    'in the kitchen'). That list is always small: at most the average number of words per description
    divided by `max_word_share`. Descriptions with no remaining words are assigned `NO_TOPIC`.
    """
    words = array_except(
        _extract_words(),
        _word_array_literal(StopWordsRemover.loadDefaultStopWords("english")),
    )
    texts = materialize(
        violations.groupBy("description").count().withColumn("words", words)
    )
    total = texts.agg(F.sum("count")).first()[0] or 0
    word_counts = (
        texts.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(F.sum("count").alias("rows"))
    )
    boilerplate_words = [
        row.word
        for row in word_counts.filter(col("rows") > max_word_share * total).collect()
    ]
    texts = texts.withColumn(
        "words", array_except("words", _word_array_literal(boilerplate_words))
    )
    has_topic = array_size("words") > 0
    word_lists = materialize(
        texts.groupBy("words").agg(F.sum("count").alias("count"))
    ).filter(has_topic)
    if word_lists.isEmpty():
        return texts.drop("words").withColumns(
            {"topic_id": lit(NO_TOPIC_ID), "topic": lit(NO_TOPIC)}
        )

    def vectorize(df: DataFrame) -> DataFrame:
        hashed = HashingTF(
            numFeatures=WORD_DIMENSIONS, inputCol="words", outputCol="present"
        ).transform(df)
        return Normalizer(inputCol="present", outputCol="features").transform(hashed)

    # Spark ignores weights when initializing centroids, so oversample frequent word lists instead.
    num_copies = ceil(col("count") / total * STARTING_POINTS)
    oversampled = word_lists.withColumn("copy", explode(sequence(lit(1), num_copies)))
    model = training.fit_kmeans(
        vectorize(oversampled), topics, weight=col("count") / num_copies
    )
    cluster = when(has_topic, col("prediction")).alias("cluster")
    clustered = materialize_as_table(
        model.transform(vectorize(texts)).select(
            "description", "count", "words", cluster
        )
    )
    return join_on(clustered, _label_topics(clustered), ["cluster"]).drop(
        "words", "cluster"
    )


def describe_topics(assignments: DataFrame) -> DataFrame:
    """Summarize `find_topics` output with each topic's `city_share` of violations and top description as `example`."""
    totals = assignments.groupBy("topic_id", "topic").agg(
        F.sum("count").alias("rows"),
        F.max(struct("count", "description"))["description"].alias("example"),
    )
    shares = join_group_summary(totals, assignments.agg(F.sum("count").alias("total")))
    return shares.select(
        "topic_id", "topic", (col("rows") / col("total")).alias("city_share"), "example"
    )


def build_topic_profiles(
    portfolios: DataFrame,
    violations: DataFrame,
    assignments: DataFrame,
    topic_summary: DataFrame,
) -> DataFrame:
    """Count violations per manager and topic, with their `share` of the manager's total and `lift` over the city share."""
    per_lot = (
        join_on(violations, assignments, ["description"], "left")
        .groupBy("bbl", "topic_id")
        .agg(
            count("*").alias("violations"),
            count_if(col("violation_status") == "OPEN").alias("open_violations"),
        )
    )
    counts = (
        join_lot_managers(per_lot, portfolios)
        .groupBy("manager", "topic_id")
        .agg(
            F.sum("violations").alias("violations"),
            F.sum("open_violations").alias("open_violations"),
        )
    )
    manager_window = Window.partitionBy("manager")
    share = col("violations") / F.sum("violations").over(manager_window)
    return join_on(counts, topic_summary, ["topic_id"], "left").select(
        "manager",
        row_number()
        .over(manager_window.orderBy(desc("violations"), "topic", "topic_id"))
        .alias("rank_no"),
        *("topic_id", "topic", "violations", "open_violations"),
        share.alias("share"),
        (share / col("city_share")).alias("lift"),
        "example",
    )
