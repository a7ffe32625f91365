"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output back from Parquet. All stages except the last
preserve their input columns. Both models are trained on the labelled documents in the corpus
directory, because negative examples have already been filtered out of a stage's input.

The first stage drops null and empty texts, although every stage accepts them, as well as an empty
DataFrame. The third stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import corpus
from hazeline.llm.jaccard import keep_one_per_class
from hazeline.llm.nbsvm import filter_predicted_positive
from hazeline.llm.quality_rules import filter_by_quality
from hazeline.llm.secret_ledger import redact_secrets
from hazeline.session import generate_shared_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or predicted to be low quality."""
    return filter_by_quality(docs, corpus.train_quality_rule_model(spark, sf_dir))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the NBSVM quality classifier."""
    return filter_predicted_positive(docs, corpus.quality_classifier(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates."""
    return keep_one_per_class(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``."""
    redacted_df = redact_secrets(docs, generate_shared_path(spark, "secrets"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence."""
    return corpus.build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``work_dir/<name>``, which must not exist yet. ``work_dir`` defaults to a
    new directory under the cluster's shared directory.
    """
    work_dir = work_dir or generate_shared_path(spark, "corpus")
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
