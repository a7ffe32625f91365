"""I/O for table exports (``<name>.parquet``) and tables in other file formats."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.schemas import EXPORTED_TABLES

# By default, Spark truncates timestamps to milliseconds when writing text formats.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}

# Supported file formats, with the reader and writer options needed for a lossless
# round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": TIMESTAMP_FORMAT_OPTIONS,
    "csv": {
        **TIMESTAMP_FORMAT_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def get_export_path(data_dir: str, table: str) -> str:
    """Return the export path for ``table``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return read_files(
        spark, get_export_path(data_dir, table), EXPORTED_TABLES[table].ddl, "parquet"
    )


def read_files(
    spark: SparkSession, path: str, schema: str, file_format: str
) -> DataFrame:
    """Read files with the given schema. A malformed record fails the job."""
    reader = spark.read.option("mode", "FAILFAST")
    return reader.load(str(path), file_format, schema, **FORMAT_OPTIONS[file_format])


def write_files(df: DataFrame, output_dir: str, file_format: str) -> DataFrame:
    """Write ``df`` to ``output_dir``, which must not exist yet, and read it back."""
    df.write.save(str(output_dir), file_format, **FORMAT_OPTIONS[file_format])
    return read_files(
        df.sparkSession, output_dir, df.schema.toNullable().toDDL(), file_format
    )
