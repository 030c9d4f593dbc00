"""Removes lines that a site repeats on many of its pages.

A line is boilerplate when the share of the site's pages that hold it exceeds a
ratio: menus, notices and footers go, while a line that is common on the web but
rare on this site stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm.tables import read_table
from peakwatch.session import new_run_dir

# Largest share of a site's pages that may hold a line.
MAX_RATIO = 0.1
# A line on a single page is not repeated, even where that page is a large share of the site.
MIN_PAGES = 2

_BLOCK_TAGS = ("address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|"
               "nav|ol|option|p|pre|section|table|td|th|title|tr|ul")


def html_lines(html: Column) -> Column:
    """The visible text of a page, a line for each block element. Null gives an empty text."""
    text = F.coalesce(html, F.lit(""))
    text = F.regexp_replace(text, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, rf"(?i)\s*</?(?:{_BLOCK_TAGS})\b[^>]*>\s*", "\n")
    text = F.regexp_replace(text, r"</?[a-zA-Z!][^>]*>", "")
    for entity, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                              ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\n\s*\n+", "\n"), F.lit("\n"))


def host_of(url: Column) -> Column:
    """Lower-case host of an address without port; null if there is none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, plus ``lines_removed``.

    Lines are compared without surrounding spaces, by a 64-bit hash; blank lines
    stay. A line counts once per page. Repeated rows are separate pages. Rows
    without a host belong to no site and keep their text; a null text stays null.

    A site has at most (mean lines per page / ``max_ratio``) boilerplate lines, so
    the list that is joined to each page is short however many pages there are. It is
    written first: Spark then knows its size, and leaves the pages where they are if the
    list can be broadcast. A column of ``pages`` named ``lines_removed`` is replaced.
    """
    lines = F.filter(F.split(F.col("_text"), "\n"), lambda line: F.trim(line) != "")
    lean = pages.select(F.col(host).alias("_host"), F.col(text).alias("_text")).where(F.col("_host").isNotNull())
    common = (lean.select("_host", F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("_line"))
              .groupBy("_host", "_line").agg(F.count("*").alias("_holding")).where(F.col("_holding") >= min_pages))
    totals = lean.groupBy("_host").agg(F.count("*").alias("_pages"))
    listed = (common.join(totals, "_host").where(F.col("_holding") > max_ratio * F.col("_pages"))
              .groupBy("_host").agg(F.collect_list("_line").alias("_boilerplate")))
    path = f"{new_run_dir(pages.sparkSession, 'boilerplate')}/lines"
    listed.write.parquet(path)
    listed = pages.sparkSession.read.parquet(path)
    # All other columns travel in one, so that none can have the name of a new one.
    columns = [c for c in pages.columns if c != "lines_removed"]
    packed = pages.select(F.struct(*[c for c in columns if c != text] or [F.lit(None)]).alias("page"), F.col(text).alias("text"),
                          F.col(host).alias("host"))
    own = F.split("text", "\n")
    kept = F.filter(own, lambda line: (F.trim(line) == "") | ~F.array_contains("_boilerplate", _line_key(line)))
    cleaned = packed.join(listed, F.col("host") == F.col("_host"), "left").withColumn(
        "kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    return cleaned.select(
        *[F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(c)
          if c == text else F.col("page")[c].alias(c) for c in columns],
        F.coalesce(F.size(own) - F.size("kept"), F.lit(0)).cast("long").alias("lines_removed"))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The readable text of every page, without the lines that its site repeats."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    return drop_boilerplate(pages, "host")
