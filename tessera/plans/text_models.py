"""Text models: authorship classes, document labels, word vectors, LSA, clusters, topics.

Texts are tokenised by ``RegexTokenizer`` into word runs, weighted by
``HashingTF`` and ``IDF``, and fitted with distributed estimators.
Holdouts are seeded hashes of the row key.
"""

from __future__ import annotations

import json
import logging
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import STOP_WORDS, WORD_CHAR, word_runs
from tessera.models.decomposition import truncated_svd
from tessera.models.topics import fit_topics, topic_shares
from tessera.models.training import BoostedMulticlass
from tessera.models.word_vectors import context_vectors
from tessera.operators import splits
from tessera.plans import authorship as A
from tessera.plans import catalog as C
from tessera.plans.comments import with_sentiment
from tessera.session import scratch_path
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)
CLASSES = ["ava", "bex", "cor"]


#: Hashed terms: wide enough that few share a column, and no list of terms to keep.
TERM_COLUMNS = 1 << 18
#: Fitting topics keeps a weight for every topic and column on the driver, which bounds the columns.
MOST_TOPIC_COLUMNS = 1 << 16


def text_pipeline_stages(text: str = "text") -> list:
    return [
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=WORD_CHAR + "+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TERM_COLUMNS),
        IDF(inputCol="_tf", outputCol="features"),
    ]


def _authorship_frame(spark: SparkSession, base: str) -> DataFrame:
    df = A.texts(spark, base).withColumn("text", F.coalesce("text", F.lit("")))
    return df.withColumn("holdout", splits.key_fraction("id", 42) < 0.2)


def _fit_authorship(spark: SparkSession, base: str):
    df = _authorship_frame(spark, base)
    lab = df.filter(F.col("author").isNotNull())
    indexer = StringIndexer(inputCol="author", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(family="multinomial", regParam=0.05, elasticNetParam=0.0, maxIter=100)
    model = Pipeline(stages=[*text_pipeline_stages(), indexer, lr]).fit(lab.filter(~F.col("holdout")))
    return df, lab, model


def _class_probs(pred: DataFrame) -> DataFrame:
    p = vector_to_array("probability")
    return pred.select("*", *[p[i].alias(f"p_{c}") for i, c in enumerate(CLASSES)])


def authorship_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Multinomial logistic regression on TF-IDF; class probabilities for every unlabelled text.

    Reports the held-out log loss and writes the CSV (id, ava, bex, cor).
    """
    df, lab, model = _fit_authorship(spark, base)
    held = _class_probs(model.transform(lab.filter(F.col("holdout"))))
    truth = F.when(F.col("author") == "ava", F.col("p_ava")).when(F.col("author") == "bex", F.col("p_bex")).otherwise(
        F.col("p_cor"))
    loss = held.agg(-F.avg(F.ln(F.least(F.greatest(truth, F.lit(1e-15)), F.lit(1 - 1e-15))))).first()[0]
    log.info("authorship held-out log loss %s", loss)
    scored = _class_probs(model.transform(df.filter(F.col("author").isNull()))).select(
        "id", "p_ava", "p_bex", "p_cor"
    ).cache()
    out = scratch_path(spark, "authorship")
    scored.select("id", F.col("p_ava").alias("ava"), F.col("p_bex").alias("bex"), F.col("p_cor").alias("cor")).write.option(
        "header", True).csv(os.path.join(out, "submission"))
    spark.createDataFrame([(json.dumps({"holdout_log_loss": loss}),)], "value string").write.text(
        os.path.join(out, "metrics"))
    return scored


#: Columns that the TF-IDF weights of a text are spread over by the hash of the term.
WEIGHT_COLUMNS = 512


def authorship_features(spark: SparkSession, base: str) -> DataFrame:
    """``id``, ``author`` and the feature vector of every text.

    Pooled word vector, TF-IDF weights, style, dictionary, opinion and tag
    counts, polarity and subjectivity. What a text lacks counts as zero.
    """
    docs = A.texts(spark, base)
    columns = F.pmod(F.xxhash64("term"), F.lit(WEIGHT_COLUMNS)).cast("int")
    weights = A.authorship_tfidf(spark, base).groupBy("id", columns.alias("at")).agg(F.sum("weight").alias("weight"))
    weights = weights.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("at", "weight"))).alias("weights"))
    sentiment = with_sentiment(docs.select("id", "text"), "text").drop("text")
    plain = [A.style_features(spark, base), A.dictionary_counts(spark, base), A.opinion_word_counts(spark, base), sentiment]
    tags = A.tag_counts(spark, base)
    names = [r["tag"] for r in tags.where("tag is not null").select("tag").distinct().orderBy("tag").collect()]  # a fixed tag set
    tags = tags.groupBy("id").agg(*[F.sum(F.when(F.col("tag") == t, F.col("n_words"))).alias(f"tag_{i}") for i, t in enumerate(names)])
    pooled = A.pooled_text_vectors(spark, base)
    d = A.embeddings(spark, base).where("embedding is not null").select(F.size("embedding")).first()[0]
    joined = docs.select("id", "author")
    for part in [*plain, tags, pooled, weights]:
        joined = joined.join(part.dropDuplicates(["id"]), "id", "left")
    counts = [c for part in [*plain, tags] for c in part.columns if c != "id"] + ["n_known"]
    spread = F.transform(F.sequence(F.lit(0), F.lit(WEIGHT_COLUMNS - 1)), lambda i: F.coalesce(F.try_element_at("weights", i), F.lit(0.0)))
    return joined.select("id", "author", array_to_vector(F.concat(
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in counts]),
        F.coalesce("vector", F.array_repeat(F.lit(0.0), d)),
        F.coalesce(spread, F.array_repeat(F.lit(0.0), WEIGHT_COLUMNS)),
    )).alias("features"))


def authorship_boosted_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees over all text features; class probabilities for every unlabelled text.

    Saves the feature table, the log loss on the fifth of the labelled texts
    held out, and the probabilities as CSV (id, ava, bex, cor).
    """
    out = scratch_path(spark, "authorship-boosted")
    authorship_features(spark, base).write.parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").withColumn("holdout", splits.key_fraction("id", 42) < 0.2)
    labelled = rows.where("author is not null")
    model = BoostedMulticlass(CLASSES, "author", maxDepth=3, maxIter=20, stepSize=0.2, subsamplingRate=0.8, seed=42)
    model.fit(labelled.where("not holdout"))
    held = labelled.where("holdout").select(F.monotonically_increasing_id().alias("row"), "author", "features")
    scored = model.transform(held, "row").join(held.select("row", "author"), "row")
    truth = F.coalesce(*[F.when(F.col("author") == c, F.col(f"p_{c}")) for c in CLASSES])
    scored.agg(F.avg(-F.ln(F.greatest(truth, F.lit(1e-15)))).alias("holdout_log_loss")).write.json(f"{out}/metrics")
    model.transform(rows.where("author is null"), "id").write.parquet(f"{out}/probabilities")
    result = spark.read.parquet(f"{out}/probabilities")
    result.toDF("id", *CLASSES).write.option("header", True).csv(f"{out}/submission")
    return result


def authorship_error_report(spark: SparkSession, base: str) -> DataFrame:
    """Held-out texts the authorship model gets wrong, beside truth and prediction."""
    df, lab, model = _fit_authorship(spark, base)
    held = _class_probs(model.transform(lab.filter(F.col("holdout"))))
    best = F.greatest("p_ava", "p_bex", "p_cor")
    pred = F.when(F.col("p_ava") == best, "ava").when(F.col("p_bex") == best, "bex").otherwise("cor")
    return held.select("id", "text", "author", pred.alias("predicted"), best.alias("p_predicted")).filter(
        F.col("predicted") != F.col("author")
    )


def authorship_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Dense network (50 and 300 hidden units) over pooled word vectors and the known-word count."""
    docs = A.texts(spark, base)
    pooled = A.pooled_vectors(docs, A.embedding_table(A.vocabulary(docs), A.embeddings(spark, base)))
    d = A.embeddings(spark, base).where("embedding is not null").select(F.size("embedding")).first()[0]
    # The count is far larger than the vector's entries, so its mean is the unit.
    usual = pooled.agg(F.avg("n_known")).first()[0] or 1.0
    feats = pooled.select(
        "id",
        array_to_vector(F.concat(F.coalesce("vector", F.array_repeat(F.lit(0.0), d)),
                                 F.array(F.col("n_known") / F.lit(usual)))).alias("features"),
    )
    df = docs.select("id", "author").join(feats, "id").withColumn("holdout", splits.key_fraction("id", 42) < 0.2)
    lab = StringIndexer(inputCol="author", outputCol="label", stringOrderType="alphabetAsc").fit(
        df.filter(F.col("author").isNotNull()))
    train = lab.transform(df.filter(F.col("author").isNotNull() & ~F.col("holdout")))
    mlp = MultilayerPerceptronClassifier(layers=[d + 1, 50, 300, 3], maxIter=50, seed=42, blockSize=64)
    model = mlp.fit(train)
    return _class_probs(model.transform(df.filter(F.col("author").isNull()))).select("id", "p_ava", "p_bex", "p_cor")


def trained_word_vectors(spark: SparkSession, base: str) -> DataFrame:
    """A 40-dimensional vector for every word of the authorship texts, from the three words on either side."""
    return context_vectors(A.texts(spark, base).select(word_runs("text").alias("words")), "words", 40, 3)


def latent_semantic_components(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Truncated SVD of the TF-IDF matrix (uncentred) with document coordinates."""
    found = truncated_svd(A.authorship_tfidf(spark, base), "id", "term", "weight", k)
    values = F.array(*[F.lit(v) for v in found.values]).cast("array<double>")
    documents = A.texts(spark, base).select("id").join(found.coordinates, "id", "left")
    return documents.select("id", "vector", F.posexplode(values).alias("i", "singular_value")).select(
        "id", (F.col("i") + 1).alias("component"), "singular_value", F.coalesce(F.get("vector", F.col("i")), F.lit(0.0)).alias("coordinate")
    )


REG_GRID = [0.3, 1.0, 3.0, 10.0]


def _pick_logistic(train: DataFrame, label: str) -> LogisticRegression:
    """L2 logistic regression whose strength is chosen on a seeded inner split of ``train``."""
    inner = train.withColumn("_inner", splits.key_fraction("doc_id", 7) < 0.25)
    fit, check = inner.filter(~F.col("_inner")), inner.filter(F.col("_inner"))
    best = None
    for reg in REG_GRID:
        est = LogisticRegression(labelCol=label, featuresCol="features", regParam=reg, maxIter=50)
        p1 = vector_to_array("probability")[1]
        pt = F.when(F.col(label) == 1, p1).otherwise(1 - p1)
        loss = est.fit(fit).transform(check).agg(-F.avg(F.ln(F.greatest(pt, F.lit(1e-15))))).first()[0]
        if best is None or loss < best[0]:
            best = (loss, reg)
    return LogisticRegression(labelCol=label, featuresCol="features", regParam=best[1], maxIter=50,
                              probabilityCol=f"_p_{label}", rawPredictionCol=f"_r_{label}",
                              predictionCol=f"_y_{label}")


def quality_toxic_multilabel(spark: SparkSession, base: str) -> DataFrame:
    """Independent logistic models of the quality and toxic labels over shared TF-IDF features.

    The labels may co-occur, so each gets its own binary model and the two
    probabilities need not sum to one.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = read_table(spark, base, "labels")
    feats = Pipeline(stages=text_pipeline_stages()).fit(docs).transform(docs).select("doc_id", "features")
    path = scratch_path(spark, "labelled-features")  # every fit reads them, so texts and labels are joined once
    feats.join(labels.withColumn("labelled", F.lit(True)), "doc_id", "left").write.parquet(path)
    saved = spark.read.parquet(path)
    lab = saved.where("labelled").withColumn("holdout", splits.key_fraction("doc_id", 42) < 0.2)
    out = saved.where("labelled is null").select("doc_id", "features")
    for name in ["quality", "toxic"]:
        train = lab.filter(~F.col("holdout") & F.col(name).isNotNull()).withColumn(name, F.col(name).cast("double"))
        model = _pick_logistic(train, name).fit(train)
        out = model.transform(out).withColumn(f"p_{name}", vector_to_array(f"_p_{name}")[1])
    return out.select("doc_id", "p_quality", "p_toxic")


def _product_texts(spark: SparkSession, base: str) -> DataFrame:
    prods = C.products(spark, base)
    return prods.select("id", F.lower(C.search_text(prods)).alias("text"))


def product_clusters(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """K-means (k = 30) of products over the mean of their trained word vectors."""
    return text_clusters(_product_texts(spark, base), k)


def text_clusters(texts: DataFrame, k: int) -> DataFrame:
    """(id, cluster) for every row of (id, text), by the mean vector of its words; a text without words is in cluster 0."""
    texts = texts.select("id", F.filter(F.split("text", r"\s+"), lambda x: x != "").alias("w"))
    vecs = context_vectors(texts, "w", 40, 5)
    toks = texts.select("id", F.explode("w").alias("word")).join(vecs, "word")
    path = scratch_path(texts.sparkSession, "text-vectors")  # fitting reads the vectors several times
    A.mean_vectors(toks, "id", "vector").select("id", array_to_vector("vector").alias("features")).write.parquet(path)
    doc = texts.sparkSession.read.parquet(path)
    model = KMeans(k=k, seed=42, featuresCol="features", predictionCol="cluster").fit(doc)
    out = model.transform(doc).select("id", F.col("cluster").cast("int"))
    return texts.select("id").join(out, "id", "left").select("id", F.coalesce("cluster", F.lit(0)).alias("cluster"))


def product_topics(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """Fifty-topic LDA over product word counts; each product's most probable topic."""
    return text_topics(_product_texts(spark, base), k)


def text_topics(texts: DataFrame, k: int) -> DataFrame:
    """(id, topic, p_topic) for every row of (id, text): the most probable of ``k`` topics, the first on ties."""
    spark = texts.sparkSession
    texts = texts.select("id", F.coalesce("text", F.lit("")).alias("text"))
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_t", pattern=WORD_CHAR + "+", gaps=False),
        StopWordsRemover(inputCol="_t", outputCol="words", stopWords=STOP_WORDS),
    ]).fit(texts).transform(texts)
    known = words.select(F.explode("words").alias("w")).agg(F.approx_count_distinct("w")).first()[0]
    # Four columns a word keep most words apart; the fit takes time for every column, used or not.
    columns = min(MOST_TOPIC_COLUMNS, 1 << (4 * known + 15).bit_length())
    path = scratch_path(spark, "word-columns")  # fitting reads them in every round
    numbered = words.select("id", F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(columns)).cast("int")).alias("columns"))
    numbered.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    numbered = spark.read.parquet(path)
    shares = topic_shares(numbered, *fit_topics(numbered, k, columns))
    return shares.select(
        "id", (F.array_position("shares", F.array_max("shares")) - 1).cast("int").alias("topic"), F.array_max("shares").alias("p_topic")
    )
