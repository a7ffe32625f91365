"""Parse the provider's JSON responses into readings, recording a reason for every reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.air import INDEX_ID, air_quality_index, normalize_pollutant_name
from hazeline.functions.numbers import LEVEL_TYPE, is_json_number
from hazeline.functions.text import replace_first, stable_id
from hazeline.functions.times import from_epoch_seconds
from hazeline.operators.joins import flag_matches
from hazeline.session import checkpoint
from hazeline.sources.schemas import NATURAL_KEY, SERIES_KEY

HTTP_OK, HTTP_UNAUTHORIZED = 200, 401

# Components are parsed as strings so that one malformed value does not invalidate the others.
OBSERVATION_SCHEMA = (
    "struct<dt bigint, main struct<aqi string>, components map<string, string>>"
)
BODY_SCHEMA = f"list array<{OBSERVATION_SCHEMA}>, misfit string"
PM25_COMPONENT = "pm2_5"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Wide enough for all digits of a JSON number, narrow enough to be multiplied without rounding.
_HIGH_PRECISION_DECIMAL = "decimal(34,17)"

# Fallback for the few levels that overflow that type but whose AQI still fits a 64-bit integer.
_HUGE = "decimal(34,15)"
_MAX_HUGE_PM25 = (2**63 - 1) * 2 // 5


def parse_responses(
    payloads: DataFrame, locations: DataFrame, distinct: bool = True
) -> DataFrame:
    """Parse each response into one row, replacing its body with its first observation.

    ``problem`` is the reason a response cannot be loaded, or null if it is valid. ``outcome``
    classifies it as 'ok', 'no_data', 'error' or 'auth_error'. Valid responses have a
    ``reading_time``, the ``provider_index``, the computed ``aqi``, and ``components`` as ordered
    (key, value) string pairs, with their raw JSON in ``as_sent``. Malformed bodies never raise an
    error.

    Bodies are parsed map-side and never shuffled. Duplicate log entries are then dropped by
    ``fetch_seq``, unless ``distinct`` is false.
    """
    status = F.col("http_status")
    observation = F.col("observation")
    responses = payloads.withColumn("body", F.when(status == HTTP_OK, F.col("body")))
    raw_components = F.get_json_object("body", "$.list[0].components")
    decoded = (
        _parse_json_bodies(responses).withColumn("as_sent", raw_components).drop("body")
    )

    reading_time = from_epoch_seconds(observation["dt"])
    reject_reason = (
        F.when(status == HTTP_UNAUTHORIZED, "auth_error")
        .when(~status.eqNullSafe(HTTP_OK), "http_error")
        .when(~F.col("is_known"), "unknown_location")
        .when(~F.col("is_json"), "bad_body")
        .when(~F.col("has_observation"), "no_data")
        .when(reading_time.isNull() | observation["components"].isNull(), "bad_entry")
    )
    is_valid = F.col("problem").isNull()
    outcome = (
        F.when(is_valid, "ok")
        .when(F.col("problem").isin("auth_error", "no_data"), F.col("problem"))
        .otherwise("error")
    )
    parsed = (
        flag_matches(decoded, locations, "location_id", "is_known")
        .withColumn("problem", reject_reason)
        .select(
            *[name for name in payloads.columns if name != "body"],
            "problem",
            outcome.alias("outcome"),
            F.when(is_valid, reading_time).alias("reading_time"),
            F.when(is_valid, observation["main"]["aqi"]).alias("provider_index"),
            F.when(is_valid, _deduplicate_entries(observation["components"])).alias(
                "components"
            ),
            F.when(is_valid, F.col("as_sent")).alias("as_sent"),
        )
        .withColumn("aqi", F.when(is_valid, _compute_aqi(F.col("components"))))
    )
    return parsed.dropDuplicates(["fetch_seq"]) if distinct else parsed


def values(parsed: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Explode each response into a row at ``position`` 0 and, if valid, one row per component.

    For a valid response, the row at position 0 holds the AQI. ``pollutant_id`` is null for unmapped
    components, and ``reading_value`` is null if ``raw_value`` is non-numeric or out of range.
    """
    aqi_entry = F.struct(
        F.lit(None).cast("string").alias("key"),
        F.col("aqi").cast("string").alias("value"),
    )
    entries = F.coalesce(F.array_prepend("components", aqi_entry), F.array(aqi_entry))
    pollutant_lookup = pollutants.groupBy(
        normalize_pollutant_name("pollutant_name").alias("_name")
    ).agg(F.max("pollutant_id").alias("pollutant_id"))
    raw = F.col("raw_value")
    is_aqi = (F.col("position") == 0) & F.col("problem").isNull()
    return (
        parsed.select("*", F.posexplode(entries).alias("position", "_entry"))
        .withColumns(
            {"component_key": F.col("_entry.key"), "raw_value": F.col("_entry.value")}
        )
        .withColumn("_name", replace_first("component_key", "_"))
        .join(pollutant_lookup, "_name", "left")
        .withColumn(
            "pollutant_id", F.when(is_aqi, INDEX_ID).otherwise(F.col("pollutant_id"))
        )
        .withColumn(
            "reading_value", F.when(is_json_number(raw), raw.try_cast(LEVEL_TYPE))
        )
        .drop("_entry", "_name", "components", "as_sent", "provider_index", "aqi")
    )


def filter_valid_values(values_df: DataFrame) -> DataFrame:
    """Keep the ``values`` rows that have a mapped pollutant and an in-range numeric value."""
    return values_df.dropna(subset=["pollutant_id", "reading_value"])


def split_readings_and_rejects(values_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``values`` into readings, deduplicated by natural key, and rejects.

    Each reading keeps the last value to arrive. ``first_value`` is the value the key would have
    been inserted with, so it determines alerts. Rejects are invalid responses and mapped values
    that cannot be stored, each with a ``reason``.

    Both results come from one materialised aggregation, so every body is parsed once. Duplicate
    responses do not affect the result.
    """
    arrival_order = F.col("fetch_seq").cast("decimal(19,0)") * 10**9 + F.col("position")
    deduplicated = checkpoint(
        values_df.where("pollutant_id is not null or problem is not null")
        .withColumn("arrival", arrival_order.cast("decimal(30,0)"))
        .groupBy(*NATURAL_KEY, _rejection_details().alias("rejection"))
        .agg(
            F.max_by("reading_value", "arrival").alias("reading_value"),
            F.min_by("reading_value", "arrival").alias("first_value"),
            F.min_by("fetched_at", "fetch_seq").alias("received_at"),
            F.max("arrival").alias("arrival"),
        )
    )
    readings = deduplicated.where("rejection is null").drop("rejection")
    rejects = deduplicated.dropna(subset="rejection").select(*SERIES_KEY, "rejection.*")
    return (
        readings.withColumn("reading_id", stable_id("reading", *NATURAL_KEY)),
        rejects,
    )


def filter_unloaded_readings(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop readings that were already loaded from the same response or a later one."""
    loaded = ledger.groupBy(NATURAL_KEY).agg(F.max("arrival").alias("_loaded"))
    joined = incoming.join(loaded, NATURAL_KEY, "left")
    return joined.where("_loaded is null or arrival > _loaded").drop("_loaded")


def count_outcomes_by_location(values_df: DataFrame) -> DataFrame:
    """Count responses and rows written per location and outcome, from the output of ``values``.

    A valid response's AQI is counted even if it is too large to store.
    """
    is_counted = (F.col("position") == 0) | F.isnotnull("reading_value")
    return values_df.groupBy("location_id", "outcome").agg(
        _count_fetches(), _count_rows_written(is_counted)
    )


def build_run_reports(values_df: DataFrame) -> DataFrame:
    """Summarise each run from the output of ``values``.

    An authentication error marks the run as failed and sets its ``reported_count`` to 0.
    """
    return (
        values_df.groupBy("run_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            _count_fetches(),
            F.count_if((F.col("position") == 0) & (F.col("outcome") == "ok")).alias(
                "usable"
            ),
            _count_rows_written(F.isnotnull("reading_value")),
            F.bool_and(F.col("outcome") != "auth_error").alias("success"),
        )
        .withColumn(
            "reported_count",
            F.when(F.col("success"), F.col("rows_written")).otherwise(0),
        )
    )


def component_coverage(values_df: DataFrame) -> DataFrame:
    """Count payloads, locations and invalid ``values`` rows per component key and pollutant."""
    return (
        values_df.where(F.col("position") > 0)
        .groupBy("component_key", "pollutant_id")
        .agg(
            F.count("*").alias("payload_count"),
            F.count_distinct("location_id").alias("location_count"),
            F.count_if(F.col("reading_value").isNull()).alias("bad_values"),
        )
    )


def build_audit_records(parsed: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one JSON audit record per valid response.

    Each record holds the provider's index, the computed AQI and every component, mapped or not.
    """
    provider_index = F.col("provider_index")
    is_missing = (
        provider_index.isNull()
        | (provider_index == "")
        | (provider_index.try_cast("double") == 0)
    )
    return (
        parsed.where(F.col("problem").isNull())
        .join(locations.select("location_id", "city_name"), "location_id")
        .withColumn(
            "provider_index", F.when(is_missing, "N/A").otherwise(provider_index)
        )
        .select(
            "fetch_seq",
            "location_id",
            "city_name",
            "reading_time",
            "provider_index",
            "aqi",
            F.size("components").alias("component_count"),
            _build_audit_json().alias("audit_record"),
        )
    )


def _parse_json_bodies(responses: DataFrame) -> DataFrame:
    """Add ``is_json``, ``has_observation`` and the first ``observation`` of each body.

    Nearly all bodies match the declared schema and are parsed once. The rest fall back to variant
    parsing, since they may be malformed or only deviate from the schema in an unused field.
    Results pass through a one-element ``inline`` so that Spark cannot duplicate the parse
    expression in every downstream filter and projection.
    """
    body, observations = F.col("body"), F.col("list")

    def build_result(
        is_json: Column, has_observation: Column, observation: Column
    ) -> Column:
        return F.struct(
            (is_json & _is_single_json_value(body)).alias("is_json"),
            has_observation.eqNullSafe(True).alias("has_observation"),
            observation.alias("observation"),
        )

    schema_result = build_result(
        F.lit(True), F.size(observations) > 0, F.get(observations, 0)
    )
    body_variant = F.try_parse_json(body)
    element = F.try_variant_get(body_variant, "$.list[0]", "variant")
    element_json = F.when(
        F.schema_of_variant(element).startswith("OBJECT"),
        F.get_json_object(body, "$.list[0]"),
    )
    fallback_result = build_result(
        body_variant.isNotNull(),
        element.isNotNull(),
        F.from_json(element_json, OBSERVATION_SCHEMA),
    )
    result = F.when(F.col("misfit").isNull(), schema_result).otherwise(fallback_result)
    return (
        responses.select(
            "*",
            F.inline_outer(
                F.array(F.from_json(body, BODY_SCHEMA, _STRICT_JSON_OPTIONS))
            ),
        )
        .select("*", F.inline_outer(F.array(result)))
        .drop("list", "misfit")
    )


def _is_single_json_value(body: Column) -> Column:
    """Check that nothing follows the first JSON value, as Spark's parsers ignore trailing content.

    The body is wrapped in an array, followed by its own hash as a sentinel that it cannot feasibly
    contain. Trailing content then causes a parse error or displaces the sentinel from index 1.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    return F.coalesce(F.get_json_object(wrapped, "$[1]") == sentinel, F.lit(False))


def _deduplicate_entries(components: Column) -> Column:
    """Return a JSON object's entries in order, keeping the last value of each duplicate key."""
    keys = F.map_keys(components)
    entries = F.map_entries(components)

    def is_last_occurrence(entry: Column, position: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, position + 2, F.size(keys)), entry["key"]
        )

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def _compute_aqi(components: Column) -> Column:
    """Compute the AQI from the raw PM2.5 value: 0 if missing or non-numeric, null on overflow."""
    raw = F.get(
        components["value"], F.array_position(components["key"], PM25_COMPONENT) - 1
    )
    pm25 = raw.try_cast(_HIGH_PRECISION_DECIMAL)
    large_pm25 = raw.try_cast(_HUGE)
    aqi = F.when(pm25.isNotNull(), air_quality_index(pm25))
    aqi = aqi.when(F.abs(large_pm25) <= _MAX_HUGE_PM25, air_quality_index(large_pm25))
    return F.when(is_json_number(raw), aqi).otherwise(0)


def _rejection_details() -> Column:
    is_number = (F.col("position") == 0) | is_json_number(F.col("raw_value"))
    reason = F.coalesce(
        "problem", F.when(is_number, "out_of_range").otherwise("not_numeric")
    )
    response_cols = ["fetch_seq", "run_id", "fetched_at", "http_status"]
    source_cols = [*response_cols, "position", "component_key", "raw_value"]
    return F.when(
        F.isnull("reading_value"), F.struct(*source_cols, reason.alias("reason"))
    )


def _count_fetches() -> Column:
    return F.count_if(F.col("position") == 0).alias("fetches")


def _count_rows_written(condition: Column) -> Column:
    return F.count_if(F.isnotnull("pollutant_id") & condition).alias("rows_written")


def _build_audit_json() -> Column:
    """Append ``index`` and ``aqi`` to the raw components JSON, preserving each value's type.

    These two fields overwrite any component with the same name.
    """
    provider_index = F.col("provider_index")
    numeric_index = F.when(
        is_json_number(provider_index), F.try_parse_json(provider_index)
    )
    index = F.coalesce(numeric_index, provider_index.cast("variant")).alias("index")
    indexes_json = F.to_json(F.struct(index, "aqi"), {"ignoreNullFields": "false"})

    def strip_braces(json_object: Column) -> Column:
        return F.nullif(
            F.regexp_extract(json_object, r"(?s)\A\{(.*)\}\z", 1), F.lit("")
        )

    reserved_keys = ["index", "aqi"]
    component_map = F.from_json("as_sent", "map<string, variant>")
    filtered_json = F.to_json(
        F.map_filter(component_map, lambda key, _: ~key.isin(reserved_keys))
    )
    has_collision = F.arrays_overlap(F.col("components.key"), F.lit(reserved_keys))
    components_json = F.when(has_collision, filtered_json).otherwise(F.col("as_sent"))
    merged_fields = F.concat_ws(
        ",", strip_braces(components_json), strip_braces(indexes_json)
    )
    return F.concat(F.lit("{"), merged_fields, F.lit("}"))
