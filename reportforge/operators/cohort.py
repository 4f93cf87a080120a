"""PET triage operators: tag, select a cohort, label from model answers,
write labels back and count them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank


def tag_keyword(text: Column, keyword: str = "staging") -> Column:
    """``keyword`` when the text contains it in any letter case, else ``''``
    (also for null), so ``Restaging`` counts."""
    return F.when(F.coalesce(F.lower(text).contains(keyword.lower()), F.lit(False)), F.lit(keyword)).otherwise(
        F.lit("")
    )


def select_cohort(df: DataFrame, tag_col: str = "scan_purpose", value: str = "staging") -> DataFrame:
    """Rows carrying the tag.  A missing tag column is an error."""
    if tag_col not in df.columns:
        raise ValueError(f"tag column {tag_col!r} is missing; tag the table first")
    return df.where(F.col(tag_col) == value)


def first_rows(df: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a distributed top-n)."""
    return df.orderBy(order_col).limit(n)


@dataclass(frozen=True)
class Labels:
    """Label texts for classification answers: no report, call failed, and the
    keywords checked in order (the first found wins), else unclear."""

    no_report: str = "판독문없음"
    api_error: str = "API오류"
    keywords: tuple[str, ...] = ("높음", "낮음")
    unclear: str = "불명확"


def latest_answers(answers: DataFrame) -> DataFrame:
    """One current answer per ``(task, request_id)``: latest ``answered_at``,
    ties to the larger ``answer_id``; ``n_answers`` counts all rows.

    ``max_by`` over a struct aggregates partially on the map side, so a request
    retried many times does not move its rows to one task.
    """
    order = F.struct("answered_at", "answer_id")
    chosen = F.struct("answer_id", "response", "error")
    return (
        answers.groupBy("task", "request_id")
        .agg(F.max_by(chosen, order).alias("__c"), F.count(F.lit(1)).alias("n_answers"))
        .select("task", "request_id", "__c.answer_id", "__c.response", "__c.error", "n_answers")
    )


def label_from_answer(findings: Column, has_answer: Column, response: Column, error: Column, labels: Labels = Labels()) -> Column:
    """Ordered label rule: blank report, failed or missing call, keywords, unclear."""
    out = F.when(is_blank(findings), F.lit(labels.no_report)).when(
        ~has_answer | error.isNotNull(), F.lit(labels.api_error)
    )
    for k in labels.keywords:
        out = out.when(F.coalesce(response.contains(k), F.lit(False)), F.lit(k))
    return out.otherwise(F.lit(labels.unclear))


def classify(
    cohort: DataFrame, answers: DataFrame, key: str = "pet_row_id", text_col: str = "findings", labels: Labels = Labels()
) -> DataFrame:
    """Label each cohort row from the latest ``classify`` answer for it."""
    latest = latest_answers(answers.where(F.col("task") == "classify")).select(
        F.col("request_id").alias(key), "response", "error", F.lit(True).alias("__has")
    )
    joined = cohort.join(latest, key, "left")
    return joined.select(
        key,
        label_from_answer(F.col(text_col), F.coalesce(F.col("__has"), F.lit(False)), F.col("response"), F.col("error"), labels).alias("label"),
    )


def attach_labels(full: DataFrame, labels_df: DataFrame, key: str, label_col: str, prior_col: str | None = None) -> DataFrame:
    """Write labels for a subset back onto the full table: the new label where
    one exists, else the prior label, else ``''``.  Row count unchanged
    (``labels_df`` has one row per key)."""
    prior = F.col(prior_col) if prior_col else F.lit(None).cast("string")
    joined = full.join(labels_df.select(key, F.col(label_col).alias("__new")), key, "left")
    return joined.withColumn(label_col, F.coalesce(F.col("__new"), prior, F.lit(""))).drop("__new")


def label_counts(df: DataFrame, col: str, value_name: str = "value", count_name: str = "n_rows") -> DataFrame:
    """Rows per non-null, non-empty value, most frequent first, ties by value."""
    return (
        df.where(F.col(col).isNotNull() & (F.col(col) != ""))
        .groupBy(F.col(col).alias(value_name))
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(value_name).asc())
    )


def preview_text(text: Column, width: int = 100) -> Column:
    """Text without blank lines, cut to ``width`` code points plus ``...``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"(?U)\S"))
    joined = F.coalesce(F.array_join(lines, "\n"), F.lit(""))
    return F.when(F.length(joined) > width, F.concat(F.substring(joined, 1, width), F.lit("..."))).otherwise(joined)
