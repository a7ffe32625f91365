"""Detect site template paragraphs within article markup using host-wide frequency counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.html_lines import LineRole
from hazeline.operators.joins import broadcast_if_small, join_summary
from hazeline.session import checkpoint

_SITE_WIDE_MIN_ARTICLES = 4
_TEMPLATE_SHARE = 0.9


def find_repeated_paragraphs(pages: DataFrame) -> DataFrame:
    """Return (content, template, core) for pages with template paragraphs or near duplicates.

    ``pages`` has one row per distinct ``content``, with its ``host`` and ``path`` and its lines'
    ``hashes``, ``roles`` and ``sizes``. Identical lines on different hosts must hash differently.

    ``template`` holds the hashes of a page's template paragraphs. ``core`` is the hash of a
    paragraph shared with its near duplicates. Each of n near duplicates has a weight of 1/n.
    """
    lines = F.arrays_zip("hashes", "roles", "sizes")
    prose = F.array_distinct(
        F.filter(lines, lambda line: line["roles"] == int(LineRole.PROSE))
    )
    article_pages = pages.where(F.array_contains("roles", int(LineRole.PROSE)))
    occurrences = (
        article_pages.withColumn("prose", prose)
        .withColumn("n_lines", F.size("prose"))
        .withColumn(
            "n_chars",
            F.aggregate("prose.sizes", F.lit(0), lambda acc, size: acc + size),
        )
        .select("content", "n_lines", "n_chars", F.posexplode("prose"))
        .withColumns({"line": F.col("col.hashes"), "size": F.col("col.sizes")})
    )
    line_counts = checkpoint(occurrences.groupBy("line").count().where("count > 1"))
    lines_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "size", "line", "pos")), False
    )
    repetition_stats = checkpoint(
        occurrences.join(broadcast_if_small(line_counts), "line")
        .groupBy("content", "n_lines", "n_chars")
        .agg(lines_by_frequency.alias("repeated"))
        .select("content", "repeated", _estimate_near_duplicate_count().alias("copies"))
        .select(
            "content",
            "copies",
            F.filter("repeated", lambda line: line["count"] >= _SITE_WIDE_MIN_ARTICLES)[
                "line"
            ],
            F.get(
                F.filter("repeated", lambda line: line["count"] == F.col("copies")), 0
            )["line"],
        )
        .toDF("content", "copies", "common", "core")
    )
    articles = article_pages.select("content", "host", "path")
    template_lines = _find_template_lines(
        articles.join(broadcast_if_small(repetition_stats), "content", "left")
    )
    core = F.when(~F.array_contains("template", F.col("core")), F.col("core"))
    return checkpoint(
        repetition_stats.withColumn("mentioned", F.explode_outer("common"))
        .join(
            broadcast_if_small(template_lines),
            F.col("mentioned") == F.col("line"),
            "left",
        )
        .where("line IS NOT NULL OR core IS NOT NULL")
        .groupBy("content", "core")
        .agg(F.collect_list("line").alias("template"))
        .select("content", "template", core.alias("core"))
    )


def _estimate_near_duplicate_count() -> Column:
    """Estimate how many pages contain an article as the median of three counts.

    These are the page counts for its first paragraph, most of its paragraphs, and most of its
    characters. The median stops one long notice or a few short ones from making different articles
    near duplicates, and stops an edited title or one long addition from counting as a new article.
    """

    def accumulate_coverage(acc: Column, line: Column) -> Column:
        covered_chars = acc[0] + line["size"]
        majority_count = F.when(covered_chars * 2 > F.col("n_chars"), line["count"])
        return F.array(covered_chars, F.greatest(acc[1], majority_count))

    by_chars = F.aggregate(
        "repeated", F.lit([0, 1]).cast("array<bigint>"), accumulate_coverage
    )[1]
    by_lines = F.get("repeated", (F.col("n_lines") / 2).cast("int"))["count"]
    by_title = F.get(F.filter("repeated", lambda line: line["pos"] == 0), 0)["count"]
    return F.sort_array(
        F.array(by_chars, *(F.nvl(n, F.lit(1)) for n in (by_lines, by_title)))
    )[1]


def _find_template_lines(articles: DataFrame) -> DataFrame:
    """Return each ``line`` that is frequent host-wide, or in some folders and rare elsewhere.

    A line is frequent in a host or folder if at least 90% of its articles, and at least four,
    contain it.
    """

    def meets_template_share(part_col: str, total_col: str) -> Column:
        return F.round(F.col(part_col) - F.col(total_col) * _TEMPLATE_SHARE, 6) >= 0

    depths = F.sequence(
        F.lit(1), F.greatest(F.regexp_count("path", F.lit("/")), F.lit(1))
    )
    # Use decimals so sums do not depend on aggregation order.
    weight = (1 / F.nvl("copies", F.lit(1))).cast("decimal(20, 18)")
    article_folders = articles.withColumn("depth", F.explode(depths)).withColumns(
        {
            "folder": F.expr("xxhash64(host, substring_index(path, '/', depth))"),
            "weight": weight,
        }
    )
    folder_totals = article_folders.groupBy("folder").agg(
        F.sum("weight").alias("articles")
    )
    line_counts = (
        article_folders.withColumn("line", F.explode("common"))
        .groupBy("line", "depth", "folder")
        .agg(F.sum("weight").alias("held"))
    )
    is_frequent = meets_template_share("held", "articles") & (
        F.round("held", 6) >= _SITE_WIDE_MIN_ARTICLES
    )
    return checkpoint(
        join_summary(line_counts, folder_totals, "folder")
        .groupBy("line", "depth")
        .agg(
            F.sum(F.when(is_frequent, F.col("held"))).alias("filling"),
            F.sum("held").alias("held"),
        )
        .groupBy("line")
        .agg(F.max("filling").alias("filling"), F.max("held").alias("held"))
        .where(meets_template_share("filling", "held"))
        .select("line")
    )
