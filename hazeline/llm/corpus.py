"""Table readers, models and settings shared by the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.linear import LinearModel
from hazeline.llm.nbsvm import fit_nbsvm
from hazeline.llm.packing import SequenceCapacity, split_documents, pack_pieces
from hazeline.llm.quality_rules import fit_quality_model

VOCABULARY_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path. The directory defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILENAME}"


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document's label is held out from training. Null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_MODULUS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, label) rows for training quality models, excluding the holdout set."""
    labels_df = read_table(spark, data_dir, "labels").where(
        ~is_held_out(F.col("doc_id"))
    )
    return labels_df.select("doc_id", F.col("quality").alias("label"))


def train_quality_rule_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the quality rules' logistic regression on the corpus's labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    return fit_quality_model(docs, read_training_labels(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the NBSVM quality classifier on the corpus's labelled documents."""
    return fit_nbsvm(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces and assign them to sequences of the default capacity."""
    capacity = SequenceCapacity()
    vocab_path = get_vocabulary_path(tokenizer_dir)
    pieces = split_documents(
        docs, vocab_path, capacity.tokens, END_OF_DOCUMENT_ID, keep_ids=False
    )
    return pack_pieces(pieces, capacity)
