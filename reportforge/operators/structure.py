"""Rule-based structuring of report text.

A rule keeps its first match and consumes all of them, and reads the text that the previous
rule left.  A single rule is a projection of Spark's regex functions.  A whole rule set would
decode and encode the text again for each of them, so it runs over Arrow batches of texts
instead, where a text is decoded once.  Neither needs a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    WHITE_SPACE,
    delete_matches,
    is_blank,
    java,
    literal_pattern,
    nonblank_or_null,
    to_java,
    to_python,
    trim_ws,
)
from ..rules import Rule, RuleSet

HANGUL_NAME_IN_BRACKETS = r"\[[가-힣]+\]"
# A rule without alternatives that takes white space before a plain character.
_AFTER_SPACE = re.compile(r"\\s\*([^\\\s.^$*+?{}\[\]|()](?![*+?{])[^|]*)")
# The same at the start of a line, and a group of plain letters there.
_INDENTED = re.compile(r"\^\\s\*([^\W\d_](?![*+?{])[^|]*)")
_LINE_START = re.compile(r"^\^(\(\?P<\w+>)([^\W\d_]+)(?![*+?{])([^|]*)$")
# A block that goes up to a line like the one after it.
_BLOCK = re.compile(r"\[\\s\\S\]\*\?\)\(\?=\\n([^()|]*)\)$")


def strip_boilerplate(df: DataFrame, text_col: str, rules: tuple[Rule, ...], out_col: str | None = None) -> DataFrame:
    """Delete every match of each removal rule, in order, in multi-line mode."""
    rule_set = RuleSet(rules, ())
    left = F.arrow_udf(_rule_runner(rule_set), _captures_schema(rule_set, False))(F.col(text_col))
    return df.withColumn(out_col or text_col, left["text"])


def extract_rule(df: DataFrame, text_col: str, rule: Rule, value_col: str, stats: bool = False) -> DataFrame:
    """Apply one extraction rule.

    ``value_col`` receives the trimmed capture of the first match (null when
    none or empty); every whole match is deleted from ``text_col``.  A guarded
    rule whose capture contains the guard token yields ``''`` and deletes only
    the guard's label.  With ``stats`` the per-row match count and guard flag
    are kept in ``__n_<key>`` and ``__g_<key>``.
    """
    jp = to_java(rule.pattern).pattern
    text = F.col(text_col)
    # The value needs only the first match: ``regexp_extract`` stops there and
    # gives '' when nothing matches, which becomes null like an empty capture.
    # Stats need every match, so only they pay for ``regexp_extract_all``.
    first = F.regexp_extract(text, jp, 1)
    cols: dict[str, Column] = {}
    if rule.guard is None and not stats:
        cols[value_col] = nonblank_or_null(trim_ws(first))
        cols[text_col] = delete_matches(text, jp)
        return df.withColumns(cols)

    caps_col = f"__caps_{rule.key}"
    if stats:
        df = df.withColumn(caps_col, F.regexp_extract_all(text, F.lit(jp), 1))
        raw = F.get(F.col(caps_col), 0)
    else:
        df = df.withColumn(caps_col, first)
        raw = F.col(caps_col)
    value = nonblank_or_null(trim_ws(raw))
    new_text = delete_matches(text, jp)
    fired = F.lit(False)
    if rule.guard is not None:
        fired = F.coalesce(raw.contains(rule.guard.token), F.lit(False))
        label = to_java(rule.guard.label, multiline=False).pattern
        value = F.when(fired, F.lit("")).otherwise(value)
        new_text = F.when(fired, delete_matches(text, label)).otherwise(new_text)
    cols[value_col] = value
    cols[text_col] = new_text
    if stats:
        cols[f"__n_{rule.key}"] = F.coalesce(F.size(F.col(caps_col)), F.lit(0)).cast("long")
        cols[f"__g_{rule.key}"] = fired
    return df.withColumns(cols).drop(caps_col)


def clean_specimen(c: Column, token: str = "육") -> Column:
    """A specimen that swallowed the next heading becomes ``''``."""
    return F.when(c.contains(token), F.lit("")).otherwise(c)


def clean_gross_findings(c: Column) -> Column:
    """Delete bracketed Hangul names, brackets included."""
    return F.regexp_replace(c, F.lit(java(HANGUL_NAME_IN_BRACKETS)), F.lit(""))


def _captures_schema(rules: RuleSet, stats: bool) -> str:
    fields = [f"value_{i} string" + f", n_{i} long, guarded_{i} boolean" * stats for i in range(len(rules.fields))]
    return ", ".join(["text string", *fields])


def _rule_runner(rules: RuleSet, stats: bool = False) -> Callable[[pa.Array], pa.Array]:
    """All rules over a batch of texts: the text left over and each field's first capture.

    A capture is null when it is empty, and empty when its guard fired.
    With ``stats`` each capture is followed by its number of matches and whether its guard fired.
    """
    # Letters are found faster than line starts, so the line start is checked after them.
    removals = [(to_python(_LINE_START.sub(r"\1\2(?<=^\2)\3", r.pattern)), r.holds, r.ends and to_python(r.ends)) for r in rules.removals]
    fields = []
    for r in rules.fields:
        # Trying a rule at every space of a text is slow, so white space before a match is cut off afterwards.
        # A block is read line by line rather than letter by letter.
        pattern = _BLOCK.sub(r".*(?:\\n(?!\1).*)*)(?=\\n\1)", r.pattern)
        after, line = _AFTER_SPACE.fullmatch(pattern), _INDENTED.fullmatch(pattern)
        guard = (r.guard.token, to_python(r.guard.label, multiline=False)) if r.guard else (None, None)
        fast = (after or line or [None, pattern])[1]
        fields.append((to_python(fast), bool(after), to_python(r.pattern) if line else None, *guard))

    def run(texts):
        deletes = [(re.compile(pattern).sub, holds, ends and re.compile(ends).search) for pattern, holds, ends in removals]
        splits = [
            (re.compile(fast).split, after, exact and re.compile(exact).split, token, label and re.compile(label).sub)
            for fast, after, exact, token, label in fields
        ]
        cells, width = [], 1 + len(splits) * (1 + 2 * stats)
        # Text by text, since a short text stays in the processor's cache.
        for text in texts.to_pylist():
            if text is None:
                cells += (*(None, 0, False)[: 1 + 2 * stats] * len(splits), None)
                continue
            for delete, holds, ends in deletes:
                if ends:
                    if end := ends(text):
                        start = len(text[: end.start()].rstrip(WHITE_SPACE)[:-1].rstrip(WHITE_SPACE))
                        text = text[:start] + delete("", text[start:])
                elif holds in text:
                    text = delete("", text)
            for split, after, exact, token, label in splits:
                # What is before the first match, its capture, what is before the next match, and so on.
                parts = split(text)
                if exact and len(parts) > 1:
                    start = _line_start(parts[0])
                    if len(parts) > 3 or start is None:
                        parts = exact(text)
                    else:
                        parts[0] = parts[0][:start]
                value, guarded = None, False
                if len(parts) > 1:
                    value = parts[1] or ""
                    guarded = token is not None and token in value
                    if guarded:
                        value, text = "", label("", text)
                    else:
                        value = value or None
                        rest = parts[:-1:2]
                        text = "".join([part.rstrip(WHITE_SPACE) for part in rest] if after else rest) + parts[-1]
                cells.append(value)
                if stats:
                    cells += (len(parts) // 2, guarded)
            cells.append(text)
        kinds = [pa.string(), pa.int64(), pa.bool_()][: 1 + 2 * stats] * len(splits) + [pa.string()]
        *columns, left = [pa.array(cells[i::width], kind) for i, kind in enumerate(kinds)]
        names = [f"{name}_{i}" for i in range(len(splits)) for name in ("value", "n", "guarded")[: 1 + 2 * stats]]
        return pa.StructArray.from_arrays([left, *columns], names=["text", *names])

    return run


def _line_start(before: str) -> int | None:
    """Where the white space that ends ``before`` first starts a line, if it does."""
    end = len(before.rstrip(WHITE_SPACE))
    return before.find("\n", end) + 1 or None if end else 0


def first_captures(df: DataFrame, text_col: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column for each pattern: the trimmed capture of its first match, or null; the text stays as it is."""
    find_all = [to_python(pattern) for pattern in patterns.values()]

    def find(texts):
        texts, columns = texts.to_pylist(), []
        for search in (re.compile(pattern).search for pattern in find_all):
            matches = [text and search(text) for text in texts]
            columns.append(pa.array([m[1] if m else None for m in matches], pa.string()))
        return pa.StructArray.from_arrays(columns, names=[f"first_{i}" for i in range(len(columns))])

    schema = ", ".join(f"first_{i} string" for i in range(len(patterns)))
    found = df.withColumn("__found", F.arrow_udf(find, schema)(F.col(text_col)))
    cols = {name: nonblank_or_null(trim_ws(F.col(f"__found.first_{i}"))) for i, name in enumerate(patterns)}
    return found.withColumns(cols).drop("__found")


def structure_reports(
    df: DataFrame,
    text_col: str,
    rules: RuleSet,
    residual_col: str = "residual",
    stats: bool = False,
    clean: bool = True,
) -> DataFrame:
    """Strip boilerplate, extract every field in order and clean the fields.

    Adds ``extracted_<key>`` for each field and ``residual_col`` with the text
    left over.  The input text column is kept unchanged.
    """
    # A filter on a field would otherwise run all rules a second time.
    apply_rules = F.arrow_udf(_rule_runner(rules, stats), _captures_schema(rules, stats)).asNondeterministic()
    df = df.withColumn("__rules", apply_rules(F.col(text_col)))
    # Trimmed in a step of their own, since each value is looked at more than once afterwards.
    df = df.withColumns({f"extracted_{r.key}": trim_ws(F.col(f"__rules.value_{i}")) for i, r in enumerate(rules.fields)})
    cols = {residual_col: F.col("__rules.text")}
    for i, rule in enumerate(rules.fields):
        value = nonblank_or_null(F.col(f"extracted_{rule.key}"))
        if rule.guard is not None:
            value = F.when(F.col(f"__rules.value_{i}") == "", F.lit("")).otherwise(value)
        cols[f"extracted_{rule.key}"] = value
        if stats:
            cols[f"__n_{rule.key}"] = F.col(f"__rules.n_{i}")
            cols[f"__g_{rule.key}"] = F.col(f"__rules.guarded_{i}")
    df = df.withColumns(cols).drop("__rules")
    fixes = {}
    if not clean:
        return df
    if "specimen" in rules.keys:
        guard = rules.field("specimen").guard
        fixes["extracted_specimen"] = clean_specimen(F.col("extracted_specimen"), guard.token if guard else "육")
    if "gross_findings" in rules.keys:
        fixes["extracted_gross_findings"] = clean_gross_findings(F.col("extracted_gross_findings"))
    return df.withColumns(fixes) if fixes else df


def residual_is_blank(c: Column) -> Column:
    return is_blank(c)


def extract_section(df: DataFrame, text_col: str, heading: str, end_marker: str) -> DataFrame:
    """Extract the block after a heading line up to an end marker, which stays.

    Adds ``value`` (trimmed block, null when heading or marker is absent) and
    ``text`` (the input without heading line and block).
    """
    rule = Rule(
        "section",
        r"\s*" + re.escape(heading) + r"[^\n]*\n(?P<section>[\s\S]*?)(?=\n\s*" + re.escape(end_marker) + ")",
    )
    return extract_rule(df.withColumn("text", F.col(text_col)), "text", rule, "value")


@dataclass(frozen=True)
class Section:
    """A bracket-headed section of a report.

    ``kind`` is ``extraction`` (the body goes to ``<name>_raw``) or ``remove``
    (the section only leaves the remaining text).
    """

    name: str
    heading: str
    kind: str = "extraction"

    def __post_init__(self) -> None:
        if self.kind not in ("extraction", "remove"):
            raise ValueError(f"section {self.name!r}: unknown kind {self.kind!r}")


def structure_sections(
    df: DataFrame,
    text_col: str,
    sections: tuple[Section, ...],
    original_col: str | None = "original",
    remaining_col: str | None = None,
    next_heading: str = "【",
) -> DataFrame:
    """Split report text into named sections.

    A section's body is the text after the first occurrence of its heading up
    to the next ``next_heading`` character or the end, trimmed; an absent
    heading gives null.  Extraction sections go to ``<name>_raw``.  With
    ``original_col`` the unchanged text is kept under that name; with
    ``remaining_col`` the text minus every section (heading and body) is kept.
    One regular expression per section, evaluated row by row in the scan.
    """
    text = F.col(text_col)
    stop = literal_pattern(next_heading)
    cols: dict[str, Column] = {}
    if original_col:
        cols[original_col] = text
    for s in sections:
        if s.kind != "extraction":
            continue
        body = F.regexp_extract(text, literal_pattern(s.heading) + f"((?:(?!{stop})[\\s\\S])*)", 1)
        cols[f"{s.name}_raw"] = F.when(F.instr(text, s.heading) > 0, trim_ws(body))
    if remaining_col:
        rest = text
        for s in sections:
            rest = F.regexp_replace(rest, literal_pattern(s.heading) + f"(?:(?!{stop})[\\s\\S])*", "")
        cols[remaining_col] = rest
    return df.withColumns(cols)
