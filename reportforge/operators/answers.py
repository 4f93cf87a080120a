"""Model answers: markdown tables to rows, rows to typed records, result
files to one table, failure summaries.

Parsing is done with array functions on each answer or file (no Python), so
it runs inside the scan stage; every answer or file is one row, and the work
per row is bounded by its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.natural import natural_key
from ..functions.text import trim_ws

# The nine columns of an extraction record: header text as written in result
# files and model answers, and our column name.
RESULT_HEADERS = (
    ("Filename", "filename"),
    ("Patho Number", "patho_number"),
    ("Resection Method", "resection_method"),
    ("Cell Type", "cell_type"),
    ("Size", "size"),
    ("T Stage", "t_stage"),
    ("N Stage", "n_stage"),
    ("Meta LN", "meta_ln"),
    ("Total LN", "total_ln"),
)
COUNT_COLUMNS = ("meta_ln", "total_ln")
MISSING_MARKERS = ("N/A", "-", "")


def _strip_pipes(line: Column) -> Column:
    return F.regexp_replace(line, r"^\|+|\|+$", "")


def _cells(line: Column) -> Column:
    return F.transform(F.split(_strip_pipes(line), r"\|"), lambda x: trim_ws(x))


def parse_tables(df: DataFrame, text_col: str = "response", key: str = "answer_id") -> DataFrame:
    """Parse one markdown table per answer.

    Adds ``header`` (array of trimmed header cells, null when there is no
    table), ``accepted`` (array of ``struct(line, cells)`` whose width equals
    the header's) and ``rejected`` (the other data lines).

    Every lambda reads only its own arguments: per-line flags are zipped with
    their successors to find the header, and the header width is repeated
    into an array to compare widths.  A lambda that referred to the lines or
    the header from outside could have that whole expression recomputed once
    per element.
    """
    lines = F.split(trim_ws(F.col(text_col)), "\n")
    cleaned = F.filter(F.transform(lines, lambda x: trim_ws(x)), lambda x: (x != "") & ~x.startswith("```"))
    df = df.withColumn("__lines", cleaned)
    n = F.size("__lines")
    rest = F.greatest(n - 1, F.lit(0))
    head_like = F.transform("__lines", lambda x: x.contains("|") & ~x.contains("---"))
    rule_like = F.transform("__lines", lambda x: x.contains("---"))
    pairs = F.zip_with(F.slice(head_like, 1, rest), F.slice(rule_like, 2, rest), lambda a, b: a & b)
    pos = F.array_position(pairs, True)
    df = df.withColumn("__h", F.when(pos > 0, pos.cast("int")))
    header = F.when(F.col("__h").isNotNull(), _cells(F.element_at("__lines", F.col("__h"))))
    data = F.when(
        F.col("__h").isNotNull(),
        F.slice("__lines", F.col("__h") + 2, F.greatest(n - F.col("__h") - 1, F.lit(0))),
    )
    parsed = F.transform(data, lambda x: F.struct(x.alias("line"), _cells(x).alias("cells")))
    df = df.withColumns({"header": header, "__parsed": parsed})
    widths = F.array_repeat(F.size("header"), F.size("__parsed"))
    df = df.withColumn(
        "__checked",
        F.zip_with(
            "__parsed",
            widths,
            lambda p, w: F.struct(p["line"].alias("line"), p["cells"].alias("cells"), (F.size(p["cells"]) == w).alias("ok")),
        ),
    )

    def keep(ok: bool) -> Column:
        chosen = F.filter("__checked", lambda c: c["ok"] if ok else ~c["ok"])
        return F.transform(chosen, lambda c: F.struct(c["line"].alias("line"), c["cells"].alias("cells")))

    return df.withColumns({"accepted": keep(True), "rejected": keep(False)}).drop(
        "__lines", "__h", "__parsed", "__checked"
    )


def explode_tables(answers: DataFrame, key: str = "answer_id", text_col: str = "response") -> DataFrame:
    """One row per accepted table row: ``key, row_no, header, cells``."""
    parsed = parse_tables(answers.where(F.col(text_col).isNotNull()), text_col, key)
    return parsed.select(key, "header", F.posexplode("accepted").alias("__pos", "__row")).select(
        key,
        (F.col("__pos") + 1).cast("long").alias("row_no"),
        "header",
        F.col("__row.cells").alias("cells"),
    )


def table_rejects(answers: DataFrame, key: str = "answer_id", text_col: str = "response") -> DataFrame:
    """Malformed lines (``line``, ``reason``) and answers without a table."""
    parsed = parse_tables(answers.where(F.col(text_col).isNotNull()), text_col, key)
    lines = parsed.select(key, "header", F.explode("rejected").alias("__r")).select(
        key,
        F.col("__r.line").alias("line"),
        F.format_string("expected %d cells, found %d", F.size("header"), F.size("__r.cells")).alias("reason"),
    )
    no_table = parsed.where(F.col("header").isNull()).select(
        key, F.lit(None).cast("string").alias("line"), F.lit("no table").alias("reason")
    )
    return lines.unionByName(no_table)


def _cell(header: Column, cells: Column, name: str) -> Column:
    pos = F.array_position(header, name)
    v = F.when(pos > 0, F.get(cells, pos.cast("int") - 1))
    v = trim_ws(v)
    return F.when(~v.isin(*MISSING_MARKERS), v)


def whole_number(c: Column) -> Column:
    """Whole number read through a decimal (``8.0`` -> 8), else null."""
    d = c.try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def records(df: DataFrame, header_col: str = "header", cells_col: str = "cells") -> DataFrame:
    """Add the nine typed record columns, matched by exact header name."""
    cols = {}
    for head, name in RESULT_HEADERS:
        v = _cell(F.col(header_col), F.col(cells_col), head)
        cols[name] = whole_number(v) if name in COUNT_COLUMNS else v
    return df.withColumns(cols)


def record_columns() -> list[str]:
    return [name for _, name in RESULT_HEADERS]


def result_file_lines(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Rows of pipe-separated result files held as text.

    The first line (BOM removed) is the header; each later non-blank line is
    a row, with ``line_no`` counting from the header as 1.  Files with a blank
    first line have no header and give no rows.
    """
    text = F.regexp_replace(F.col(content_col), "^﻿", "")
    lines = F.split(text, "\n")
    df = files.select(path_col, F.col(content_col).isNull().alias("__null"), lines.alias("__lines"))
    header = F.transform(F.split(F.element_at("__lines", 1), r"\|"), lambda x: trim_ws(x))
    df = df.withColumn("header", F.when(trim_ws(F.element_at("__lines", 1)) != "", header))
    body = F.slice("__lines", 2, F.greatest(F.size("__lines") - 1, F.lit(0)))
    return (
        df.where(F.col("header").isNotNull())
        .select(path_col, "header", F.posexplode(body).alias("__pos", "__line"))
        .where(trim_ws(F.col("__line")) != "")
        .select(
            path_col,
            (F.col("__pos") + 2).cast("long").alias("line_no"),
            "header",
            F.transform(F.split(F.col("__line"), r"\|"), lambda x: trim_ws(x)).alias("cells"),
        )
    )


def file_headers(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, columns``: the trimmed header cells of each file (empty when none)."""
    first = F.element_at(F.split(F.regexp_replace(F.col(content_col), "^﻿", ""), "\n"), 1)
    cols = F.transform(F.split(first, r"\|"), lambda x: trim_ws(x))
    return files.select(path_col, F.when(trim_ws(first) != "", cols).otherwise(F.array().cast("array<string>")).alias("columns"))


def schema_drift(headers: DataFrame, path_col: str = "path", strict: bool = False) -> DataFrame:
    """Missing and extra columns of every file against the first file in
    natural path order.  The baseline is one aggregate row, broadcast."""
    baseline = headers.agg(
        F.min_by(F.col("columns"), F.struct(natural_key(F.col(path_col)), F.col(path_col))).alias("__base")
    )
    joined = headers.join(F.broadcast(baseline), how="inner")
    out = joined.select(
        path_col,
        F.array_sort(F.array_distinct(F.array_except("__base", "columns"))).alias("missing"),
        F.array_sort(F.array_distinct(F.array_except("columns", "__base"))).alias("extra"),
    )
    if strict:
        drifted = out.where((F.size("missing") > 0) | (F.size("extra") > 0)).limit(1).count()
        if drifted:
            raise ValueError("result files disagree on their columns")
    return out


def failure_summary(answers: DataFrame) -> DataFrame:
    """Calls, successes and quota-kind flags per task, with a grade."""
    err = F.lower(F.col("error"))

    def has(*words: str) -> Column:
        hit = err.contains(words[0])
        for w in words[1:]:
            hit = hit | err.contains(w)
        return F.coalesce(hit, F.lit(False))

    agg = answers.groupBy("task").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("error").isNull()).alias("n_ok"),
        F.count_if(has("per day", "daily")).alias("n_daily"),
        F.count_if(has("rate", "per minute")).alias("n_rate"),
        F.count_if(has("month")).alias("n_monthly"),
        F.count_if(has("token")).alias("n_token"),
    )
    rate = F.col("n_ok") / F.col("n_calls")
    return agg.withColumn("success_rate", rate.cast("double")).withColumn(
        "grade",
        F.when(F.col("success_rate") >= 0.8, "good").when(F.col("success_rate") >= 0.5, "fair").otherwise("poor"),
    )
