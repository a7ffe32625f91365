"""Jobs that run each corpus operator over a directory of tables with production settings."""

from dataclasses import replace
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm import corpus
from hazeline.llm.bpe import encode_texts
from hazeline.llm.corpus import read_table
from hazeline.llm.frames import text_or_empty
from hazeline.llm.hamming import find_nearest_neighbours, sign_code
from hazeline.llm.jaccard import cluster_near_duplicates
from hazeline.llm.nbsvm import classify
from hazeline.llm.page_diff import extract_main_text
from hazeline.llm.quality_rules import assess_quality
from hazeline.llm.secret_ledger import BASE_RULES, DEFAULT_RULES, find_secrets
from hazeline.llm.sharding import assign_shards, assign_slots
from hazeline.llm.url_filter import SiteRule, classify_urls, mine_rules
from hazeline.operators.joins import union_by_name
from hazeline.session import generate_shared_path

ROW_OVERHEAD_BYTES = 16

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, and its shard given ``num_shards + 1`` shards."""
    text_bytes = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_slots(
        assign_shards(docs, "doc_id", num_shards), ["doc_id", "text_crc32"]
    )
    return assign_shards(sharded, "doc_id", num_shards + 1, into="grown_shard")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest for base kinds.

    A finding of a base kind spans its whole match, so an assignment starts at the variable name.
    Given the ``ledger_dir`` of an earlier run, only new texts and changed rules are scanned.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in DEFAULT_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(
        docs, ledger_dir or generate_shared_path(spark, "secrets"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def judge_pages(
    pages: DataFrame, labelled_urls: DataFrame, weak_labels: DataFrame | None = None
) -> DataFrame:
    """Classify each (page_id, url) as allowed or blocked.

    Site rules take precedence, then rules mined from the (url, blocked) rows of ``labelled_urls``,
    then the URL's own label. ``weak_labels`` has the same schema but is too indirect to classify
    an individual URL, so it is only used for rule mining.
    """
    rules = mine_rules(
        labelled_urls
        if weak_labels is None
        else union_by_name([labelled_urls, weak_labels])
    )
    classified = classify_urls(
        pages.select("page_id", "url"), rules, SITE_RULES, labelled=labelled_urls
    )
    return classified.drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def hamming_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10, query_modulus: int = 20
) -> DataFrame:
    """Find the ``k`` nearest embeddings by sign bits for each id divisible by ``query_modulus``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding"))).toDF(
        "id", "code"
    )
    return find_nearest_neighbours(
        codes.where(F.col("id") % query_modulus == 0), codes, k
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset assigned to each document piece."""
    return corpus.build_packing_plan(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = corpus.is_held_out(F.col("doc_id")).alias("held_out")
    scored = classify(docs, corpus.quality_classifier(spark, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assess_quality(docs, corpus.train_quality_rule_model(spark, data_dir)).drop(
        "text"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, corpus.get_vocabulary_path(tokenizer_dir), decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def load_sql_definition(name: str) -> str:
    """Load the DuckDB reference SQL used to test a result, or its model-independent part."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
