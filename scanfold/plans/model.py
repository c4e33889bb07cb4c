"""Predict a risk level for findings and bug-bounty reports that lack a usable one.

Records with a real level (container-scan vulnerabilities, web-scan issues and bug-bounty reports
whose criticity maps to a level) train a multinomial logistic regression on hashed TF-IDF
features of their source, CVE identifier, name and description. Records without one (an UNKNOWN or informational
severity, or a criticity that maps to nothing) get the predicted level and its probability.
Feature hashing keeps the model's size fixed however large the vocabulary grows, and both
fitting and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions import variant as V
from scanfold.functions.levels import is_risk, uppercase_level
from scanfold.operators import bounty as B
from scanfold.operators import document_adapters as D
from scanfold.plans.load import docs_of, documents
from scanfold.session import shared_dir
from scanfold.sources.tables import Landing

FEATURES = 1 << 16


def risk_records(land: Landing) -> DataFrame:
    """``(source, source_file, record, name, text, raw_risk, label)`` for every scored record.

    ``label`` is the contract level when the record has a usable one, else null.
    """
    docs = documents(land.uploads, ["trivy", "burp"])
    trivy = D.trivy_vulnerabilities(docs_of(docs, "trivy")).select(
        F.lit("trivy").alias("source"),
        "source_file",
        F.col("cve").alias("record"),
        "name",
        F.concat_ws(" ", F.lit("source_trivy"), "cve", "name", "description").alias("text"),
        F.col("risk").alias("raw_risk"),
    )
    i = F.col("i")
    burp = D.burp_issues(docs_of(docs, "burp")).select(
        F.lit("burp").alias("source"),
        "source_file",
        F.col("position").cast("string").alias("record"),
        F.get(i["name"], 0).alias("name"),
        F.concat_ws(
            " ", F.lit("source_burp"), F.get(i["name"], 0), F.get(i["issueBackground"], 0), F.get(i["issueDetail"], 0)
        ).alias("text"),
        F.get(i["severity"], 0).alias("raw_risk"),
    )
    joined = B.actionable(B.attach_details(B.report_summaries(land.bounty_pages), land.bounty_details))
    r = F.col("report")
    bounty = joined.select(
        F.lit("bounty").alias("source"),
        F.col("program").alias("source_file"),
        F.col("report_key").alias("record"),
        V.text(r, "title").alias("name"),
        F.concat_ws(" ", F.lit("source_bounty"), V.text(r, "title"), V.text(r, "description")).alias("text"),
        B.criticity_of(r).alias("raw_risk"),
        F.col("risk").alias("mapped"),
    )
    docs_rows = trivy.unionByName(burp).withColumn(
        "label", F.when(is_risk(uppercase_level("raw_risk")), uppercase_level("raw_risk"))
    )
    return docs_rows.unionByName(bounty.withColumnRenamed("mapped", "label"))


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", family="multinomial", maxIter=30, regParam=0.1),
        ]
    )


def fit_risk_model(records: DataFrame) -> PipelineModel:
    train = records.where(F.col("label").isNotNull()).withColumn("text", F.coalesce(F.col("text"), F.lit("")))
    return risk_pipeline().fit(train)


def predict_risk(model: PipelineModel, records: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    scored = model.transform(records.withColumn("text", F.coalesce(F.col("text"), F.lit(""))).withColumn("label", F.lit(labels[0])))
    to_level = IndexToString(inputCol="prediction", outputCol="predicted_risk", labels=labels)
    return to_level.transform(scored).withColumn("probability", F.array_max(vector_to_array("probability")))


def missing_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Records without a usable risk level, with a predicted level and its probability."""
    # Fitting reads the records several times; a checkpoint in the shared folder computes them once
    # and survives the loss of an executor.
    shared_dir(spark)
    records = risk_records(Landing(spark, root)).checkpoint()
    model = fit_risk_model(records)
    missing = records.where(F.col("label").isNull()).drop("label")
    out = predict_risk(model, missing).select(
        "source", "source_file", "record", "name", "raw_risk", "predicted_risk", "probability"
    )
    return out
