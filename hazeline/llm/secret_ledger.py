"""Incremental secret scanning backed by a scan ledger, using only DataFrame functions.

Each file version is identified by its content hash (a blob). The ledger is a Parquet directory
with one row per scanned (blob, rule version) pair, including pairs with no findings. A scan
processes only the pairs missing from the ledger, appends the results, and joins the ledger back
to all paths, so new history or a changed rule does not require a full rescan. The ledger stores
offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    nest_columns,
    content_hash,
    text_or_empty,
    unnest_columns,
)
from hazeline.operators.joins import fits_broadcast, join_summary
from hazeline.session import checkpoint, generate_unique_name
from hazeline.sources.files import FileSystemClient

LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: bigint, end: bigint>>"
)
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost non-overlapping matches of a Java regex.

    ``group`` is the capture group containing the secret and must extend to the end of the match.
    Secrets shorter than ``min_length`` are ignored. The pattern must not match the empty string.
    A finding spans only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", f"(?i){_ASSIGNMENT_PATTERN}", group=2, min_length=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Additional credentials whose published formats are unlikely to occur in prose.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\sA-Za-z0-9+/=]+)",
        1,
        32,
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{24,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)


def find_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Update the ledger and add a ``findings`` column locating the secrets in each row's text.

    Findings are (kind, start, end) structs with zero-based, end-exclusive code point offsets,
    sorted by start and then by position in ``rules``. Null or empty text has no findings. All rows
    are preserved regardless of path or version, including duplicates. Input columns are preserved,
    except that an existing ``findings`` column is replaced. Empty input produces empty output.
    """
    findings_df = _with_findings(versions, ledger_dir, rules, text)
    return unnest_columns(findings_df, findings=F.col("findings"))


def redact_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret with ``mask``, preserving all rows and columns.

    Overlapping or adjacent secrets share one mask. Nulls and text without secrets are unchanged.
    """
    findings_df = _with_findings(versions, ledger_dir, rules, text)
    masked = _mask_findings(F.col("text"), F.col("findings"), mask)
    redacted = F.when(F.size("findings") > 0, masked).otherwise(F.col("text"))
    return unnest_columns(findings_df, **{text: redacted})


def update_ledger(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text: str = "text",
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return the appended rows.

    Each scan writes to its own directory and rows are independent, so interrupted or concurrent
    scans can at worst cause a pair to be rescanned.
    """
    spark = versions.sparkSession
    texts = versions.select(text_or_empty(text).alias("text"))
    blobs = texts.withColumn("blob", content_hash(F.col("text")))
    scan_dir = f"{ledger_dir}/scan-{generate_unique_name()}"
    _scan_blobs(_find_unscanned_blobs(blobs, ledger_dir, rules), rules).write.parquet(
        scan_dir
    )
    return spark.read.schema(LEDGER_SCHEMA).parquet(scan_dir)


def read_ledger(
    spark: SparkSession, ledger_dir: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Read the ledger rows for the current versions of ``rules``."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{ledger_dir}/scan-*")
    return ledger.where(F.col("rule_version").isin([rule.version for rule in rules]))


def _find_unscanned_blobs(
    blobs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the deduplicated blobs to scan, with their pending rule versions in ``due``."""
    spark = blobs.sparkSession
    rule_versions = F.lit([rule.version for rule in rules])
    if not FileSystemClient(spark, ledger_dir).matching(f"{ledger_dir}/scan-*"):
        return blobs.dropDuplicates(["blob"]).withColumn("due", rule_versions)
    scanned = read_ledger(spark, ledger_dir, rules).select("blob", "rule_version")
    pending = checkpoint(
        blobs.select("blob")
        .unionByName(scanned, allowMissingColumns=True)
        .groupBy("blob")
        .agg(
            F.array_except(rule_versions, F.collect_set("rule_version")).alias("due"),
            F.bool_or(F.isnull("rule_version")).alias("present"),
        )
        .where("present AND size(due) > 0")
        .drop("present")
    )
    if fits_broadcast(pending):
        return blobs.join(F.broadcast(pending), "blob").dropDuplicates(["blob"])
    return blobs.dropDuplicates(["blob"]).join(pending, "blob")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows for pending rules. Match end offsets are a cumulative sum of strides."""
    rule_results = [
        F.when(
            F.array_contains("due", rule.version),
            F.struct(
                F.lit(rule.version).alias("rule_version"),
                _extract_matches(rule).alias("matches"),
            ),
        )
        for rule in dict.fromkeys(rules)
    ]
    matches = blobs.select(
        "blob", F.inline(F.array_compact(F.array(*rule_results)))
    ).select(
        "blob", "rule_version", F.posexplode_outer("matches").alias("place", "match")
    )
    ledger_key = ["blob", "rule_version"]
    window = (
        Window.partitionBy(ledger_key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
    return (
        matches.withColumn("end", F.sum("match.stride").over(window))
        .groupBy(ledger_key)
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("match.passes"), span))).alias(
                "spans"
            )
        )
    )


def _extract_matches(rule: SecretRule) -> Column:
    """Return each match's finding length and stride (its end minus the previous match's end)."""
    pattern = F.lit(rule.pattern)

    def measure_match(parts: Column) -> Column:
        match_length = F.length(parts["whole"])
        secret_length = F.length(parts["secret"])
        return F.struct(
            (F.length(parts["gap"]) + match_length).alias("stride"),
            (match_length if rule.whole_match else secret_length).alias("length"),
            (secret_length >= rule.min_length).alias("passes"),
        )

    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    return F.when(F.regexp_like("text", pattern), F.transform(parts, measure_match))


def _with_findings(
    versions: DataFrame, ledger_dir: str, rules: Sequence[SecretRule], text: str
) -> DataFrame:
    update_ledger(versions, ledger_dir, rules, text)
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
    findings = (
        read_ledger(versions.sparkSession, ledger_dir, rules)
        .select("blob", rule_position.cast("int").alias("rule"), F.inline("spans"))
        .groupBy("blob")
        .agg(F.transform(sorted_spans, to_finding).alias("findings"))
    )
    nested = nest_columns(
        versions, text=F.col(text), blob=content_hash(text_or_empty(text))
    )
    empty_findings = F.array().cast(FINDINGS_TYPE)
    joined = join_summary(nested, findings, "blob", "left")
    return joined.withColumn("findings", F.coalesce("findings", empty_findings))


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Mask findings by sorting starts and ends separately and keeping the gaps between spans."""
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("bigint")).alias(
            "start"
        ),
        F.array_append(
            F.sort_array(findings["start"]), F.length(text).cast("bigint")
        ).alias("end"),
    )
    unmasked_spans = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(findings)),
    )

    def build_masked_text(characters: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"] + 1
            length = span["end"] - span["start"]
            return F.array_join(
                F.slice(characters, start.cast("int"), length.cast("int")), ""
            )

        return F.array_join(F.transform(unmasked_spans, extract_span), mask)

    # Split once and slice the array, since each substring call is linear in the text length.
    return F.transform(F.array(F.split(text, "")), build_masked_text)[0]
