"""Boilerplate lines of web pages, by their frequency within the site.

A line that a large share of a host's pages contain (menus, footers, notices) is
boilerplate there, however rare it is elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.fs import shared_work_dir

MAX_RATIO = 0.2  # share of a host's other pages from which a line is boilerplate

# What is not closed reaches to the end of the page.
_HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_END = "\0>"  # put behind a page, where it closes an open tag
_BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|div|dd|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"


def text_lines(html: Column) -> Column:
    """Visible lines of a page: block elements and line breaks end a line, other tags
    vanish, white space is trimmed and empty lines are left out."""
    plain = F.concat(html, F.lit(_END))
    for pattern, instead in ((_HIDDEN, " "), (_BREAKS, "\n"), ("<[^>]*>", ""), (_END, "")):
        plain = F.regexp_replace(plain, pattern, instead)
    lines = F.transform(F.split(plain, "[\r\n]+"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO) -> DataFrame:
    """The text of every page without its host's boilerplate: lines that, seen from a page
    that has them, more than `max_ratio` of the host's other pages have too. So a host's only
    page keeps all its lines.

    A repeated row counts as one page and comes out as often as it went in. Pages whose
    address has no host, or a missing one, form one site. A page without text comes out
    with an empty one, and pages of any length are read whole. Columns other than page_id,
    url and html are not read. An empty table gives an empty result. The lines are taken from
    the pages once and kept in a new folder beside the session's checkpoints.

    Columns: page_id, host, n_lines, n_dropped, text.
    """
    host = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    found = pages.select(
        "page_id", host.alias("host"), text_lines(F.col("html")).alias("lines"),
        F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "html")))).alias("page"),
    )
    folder = shared_work_dir(pages.sparkSession, "lines")
    found.write.parquet(folder)
    lines = pages.sparkSession.read.schema(found.schema).parquet(folder)
    hashed = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    distinct = lines.select("page", "host", hashed.alias("hashes")).dropDuplicates(["page"]).checkpoint()
    totals = distinct.groupBy("host").agg(F.count(F.lit(1)).alias("total"))
    on_pages = distinct.select("page", "host", F.explode("hashes").alias("line"))
    common = (
        on_pages.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
        .join(totals, "host")
        .where(F.col("n") - 1 > max_ratio * (F.col("total") - 1))
        .select("host", "line")
    )
    drops = on_pages.join(common, ["host", "line"]).groupBy("page").agg(F.collect_set("line").alias("drop"))
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    )
    return lines.join(drops, "page", "left").withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("text"),
    )
