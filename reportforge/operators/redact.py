"""De-identification inside report text.

A rule's named group marks the value; the text before and after it inside the
match (the label) stays.  Each rule is rewritten once on the driver as
``(prefix)(value)(suffix)`` so that:

* constant replacements (masks, one serial number per row) are a single
  ``regexp_replace`` with ``$1<new>$3``;
* value-dependent replacements (tokens, coarsened dates and ages) rebuild the
  text from the gaps (``split``) and the rewritten matches, all with array
  functions inside the row.

Those serve a single rule.  A list of rules would read the text several times for each, so
:func:`edit_in_text` runs it over batches of texts that are decoded once.

No row leaves its partition, except for serial numbers, which need the global order of the
matching rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ff3 import ALPHANUMERIC, DIGITS, Cipher, _feistel, detach
from ..functions.ff3_batch import encrypt_values
from ..functions.text import to_java, to_python
from .ordinal import serial_text, with_ordinal


@dataclass(frozen=True)
class SplitRule:
    pattern: str  # Java pattern with prefix, value and suffix groups
    pre: int
    value: int
    post: int
    python: str  # the same for Python's ``re``


def _group_span(pattern: str, name: str) -> tuple[int, int]:
    start = pattern.index(f"(?P<{name}>")
    depth, i, in_class = 0, start, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            if ch == "]":
                in_class = False
        elif ch == "[":
            in_class = True
            if pattern[i + 1 : i + 2] == "]":
                i += 1
        elif ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                return start, i + 1
        i += 1
    raise ValueError(f"unbalanced group {name!r} in rule")


def split_rule(pattern: str, group: str | None = None, multiline: bool = True, exact: bool = True) -> SplitRule:
    """Rewrite ``A(?P<g>G)B`` as ``(?P<pre>A)(?P<g>G)(?P<post>B)``.

    Unless ``exact``, labels match as in the layout rules, with any white space."""
    compiled = re.compile(pattern)
    name = group or next(iter(compiled.groupindex), None)
    if name is None:
        raise ValueError("an in-text rule needs a named group for the value")
    s, e = _group_span(pattern, name)
    wrapped = f"(?P<pre>{pattern[:s]}){pattern[s:e]}(?P<post>{pattern[e:]})"
    idx = re.compile(wrapped).groupindex
    spark_pattern, python = to_java(wrapped, multiline, exact).pattern, to_python(wrapped, multiline, exact)
    return SplitRule(spark_pattern, idx["pre"], idx[name], idx["post"], python)


def _escape_replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")


def mask_in_text(text: Column, rule: SplitRule, mask: str) -> Column:
    """Replace the value of every match by ``mask``; labels stay."""
    rep = f"${rule.pre}{_escape_replacement(mask)}${rule.post}"
    return F.regexp_replace(text, F.lit(rule.pattern), F.lit(rep))


def replace_each_value(
    df: DataFrame, text_col: str, rule: SplitRule, new_values: Callable[[Column], Column]
) -> DataFrame:
    """Rebuild ``text_col`` with every match's value replaced by the element of
    ``new_values(values)`` at the same position (null keeps the old value).

    The gaps between matches and the label, value and tail of each match are
    first materialized as array columns in one projection; the text is then
    rebuilt from their zip with no lambda that refers back to the text.  So a
    chain of rules costs a fixed number of regex passes per rule, and the plan
    grows linearly with the number of rules.
    """
    p = F.lit(rule.pattern)
    t = F.col(text_col)
    df = df.withColumns(
        {
            "__gaps": F.split(t, rule.pattern, -1),
            "__pre": F.regexp_extract_all(t, p, rule.pre),
            "__val": F.regexp_extract_all(t, p, rule.value),
            "__post": F.regexp_extract_all(t, p, rule.post),
        }
    )
    df = df.withColumns(
        {
            "__nv": F.zip_with(new_values(F.col("__val")), F.col("__val"), lambda n, v: F.coalesce(n, v)),
            "__tail": F.slice(F.col("__gaps"), 2, F.greatest(F.size("__gaps") - 1, F.lit(0))),
        }
    )
    zipped = F.arrays_zip(F.col("__pre"), F.col("__nv"), F.col("__post"), F.col("__tail"))
    pieces = F.transform(zipped, lambda z: F.concat(z["__pre"], z["__nv"], z["__post"], z["__tail"]))
    rebuilt = F.concat(F.element_at(F.col("__gaps"), 1), F.array_join(pieces, ""))
    return df.withColumn(text_col, F.when(F.size("__val") > 0, rebuilt).otherwise(t)).drop(
        "__gaps", "__pre", "__val", "__post", "__nv", "__tail"
    )


def year_first_values(values: Column) -> Column:
    """1 January of each date's year, also for dates that do not exist."""
    return F.transform(values, lambda x: F.concat(F.substring(x, 1, 4), F.lit("-01-01")))


def month_first_values(values: Column) -> Column:
    """The first of each date's month, also for dates that do not exist."""
    return F.transform(values, lambda x: F.concat(F.substring(x, 1, 7), F.lit("-01")))


def age_group_values(width: int = 10) -> Callable[[Column], Column]:
    def f(values: Column) -> Column:
        return F.transform(values, lambda x: (F.floor(x.try_cast("int") / width) * width).cast("long").cast("string"))

    return f


def token_values(values_col: str, alphabet: str) -> Column:
    """FF3-1 tokens of each value of the array column ``values_col`` (hyphens
    removed, zero-padded to 8, one hyphen put back at the first hyphen's
    offset).  Needs the cipher columns attached."""
    padded = "lpad(replace(__v, '-', ''), greatest(length(replace(__v, '-', '')), 8), '0')"
    body = _feistel(padded, alphabet, decrypt=False)
    toks = F.expr(f"transform(`{values_col}`, __v -> {body})")
    return F.zip_with(F.col(values_col), toks, _hyphen_back)


def _hyphen_back(original: Column, token: Column) -> Column:
    hy = F.instr(original, "-")
    return F.when(hy > 0, F.concat(token.substr(F.lit(1), hy - 1), F.lit("-"), token.substr(hy, F.length(token)))).otherwise(token)


def tokenize_in_text(
    df: DataFrame,
    text_col: str,
    rule: SplitRule,
    cipher: Cipher,
    alphabet: str = DIGITS,
    scope: str = "matches",
    first_col: str | None = None,
) -> DataFrame:
    """Tokenize rule values inside the text.

    ``scope="matches"`` replaces each match's value in place by its own token;
    ``scope="first_value"`` replaces every occurrence of the first captured
    value anywhere in the text by its token.  ``first_col`` receives the first
    token.
    """
    vals = F.regexp_extract_all(F.col(text_col), F.lit(rule.pattern), rule.value)
    out = cipher.attach(df.withColumn("__vals", vals))
    out = out.withColumn("__toks", token_values("__vals", alphabet))
    if scope == "matches":
        out = replace_each_value(out, text_col, rule, lambda _v: F.col("__toks"))
        new_text = F.col(text_col)
    elif scope == "first_value":
        first, tok = F.get(F.col("__vals"), 0), F.get(F.col("__toks"), 0)
        new_text = F.when(first.isNotNull() & tok.isNotNull(), F.replace(F.col(text_col), first, tok)).otherwise(
            F.col(text_col)
        )
    else:
        raise ValueError(f"unknown scope {scope!r}")
    cols = {text_col: new_text}
    if first_col:
        cols[first_col] = F.get(F.col("__toks"), 0)
    return detach(out.withColumns(cols)).drop("__vals", "__toks")


def serial_in_text(
    df: DataFrame, text_col: str, rule: SplitRule, key: str, start: int = 1, first_col: str | None = None
) -> DataFrame:
    """One serial number per matching row (``key`` order); every match's value
    in the row becomes it.  Rows without a match use no number."""
    matching = df.where(F.col(text_col).rlike(rule.pattern)).select(key)
    numbered = with_ordinal(matching, [key], "__serial", start).select(key, serial_text(F.col("__serial")).alias("__s"))
    out = df.join(numbered, key, "left")
    rep = F.concat(F.lit(f"${rule.pre}"), F.col("__s"), F.lit(f"${rule.post}"))
    new_text = F.when(F.col("__s").isNotNull(), F.regexp_replace(F.col(text_col), F.lit(rule.pattern), rep)).otherwise(
        F.col(text_col)
    )
    cols = {text_col: new_text}
    if first_col:
        cols[first_col] = F.col("__s")
    return out.withColumns(cols).drop("__s").select(*df.columns, *([first_col] if first_col and first_col not in df.columns else []))


ALPHABETS = {"fpe_numeric": DIGITS, "fpe_alphanumeric": ALPHANUMERIC}


@dataclass(frozen=True)
class Edit:
    """Every value of ``rule`` is replaced by ``method``; ``first_col`` receives the first token."""

    rule: SplitRule
    method: str
    mask: str | None = None
    first_col: str | None = None


def _age_group(age: str, width: int) -> str | None:
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", age.strip()):
        return None
    return str(math.floor(float(age) / width) * width)


def _age_to_10year_group(age: str) -> str | None:
    group = _age_group(age, 100)
    return group and group.rjust(2, "0")


# As the column functions of the same names.
_NEW_VALUE = {
    "year_to_january_first": lambda date: f"{date[:4]}-01-01",
    "month_to_first_day": lambda date: f"{date[:7]}-01",
    "age_to_5year_group": lambda age: _age_group(age, 10),
    "age_to_10year_group": _age_to_10year_group,
}


def _tokens(values: set[str], alphabet: str, cipher: Cipher) -> dict[str, str]:
    """Tokens as :func:`token_values` makes them."""
    padded = {v: v.replace("-", "").rjust(8, "0") for v in values}
    found, out = encrypt_values(padded.values(), alphabet, cipher), {}
    for value, symbols in padded.items():
        if token := found.get(symbols):
            hyphen = value.find("-")
            out[value] = token if hyphen < 0 else f"{token[:hyphen]}-{token[hyphen:]}"
    return out


def edit_in_text(df: DataFrame, text_col: str, edits: list[Edit], cipher: Cipher) -> DataFrame:
    """Apply the edits in order, each to the text that the one before it left.

    Does for many rules what :func:`mask_in_text`, :func:`replace_each_value` and
    :func:`tokenize_in_text` do for one.
    """
    for e in edits:
        if e.method not in {"masking", *ALPHABETS, *_NEW_VALUE}:
            raise ValueError(f"policy {e.method!r} has no in-text form")
    firsts = [i for i, e in enumerate(edits) if e.first_col]
    schema = ", ".join(["text string", *[f"first_{i} string" for i in firsts]])
    out = df.withColumn("__edited", F.arrow_udf(_editor(edits, cipher), schema)(F.col(text_col)))
    cols = {text_col: F.col("__edited.text")} | {edits[i].first_col: F.col(f"__edited.first_{i}") for i in firsts}
    return out.withColumns(cols).drop("__edited")


def _editor(edits: list[Edit], cipher: Cipher) -> Callable[[pa.Array], pa.Array]:
    def run(texts):
        now, columns = texts.to_pylist(), {}
        for i, e in enumerate(edits):
            find, group = re.compile(e.rule.python).finditer, e.rule.value
            spans = [[m.span(group) for m in find(text)] if text else [] for text in now]
            values = {text[a:b] for text, found in zip(now, spans, strict=True) for a, b in found}
            if e.method == "masking":
                new = dict.fromkeys(values, e.mask or "")
            elif e.method in ALPHABETS:
                new = _tokens(values, ALPHABETS[e.method], cipher)
            else:
                new = {v: changed for v in values if (changed := _NEW_VALUE[e.method](v)) is not None}
            if e.first_col:
                first = [new.get(text[slice(*found[0])]) if found else None for text, found in zip(now, spans, strict=True)]
                columns[f"first_{i}"] = pa.array(first, pa.string())
            for row, found in enumerate(spans):
                if found:
                    text, parts, end = now[row], [], 0
                    for a, b in found:
                        parts += [text[end:a], new.get(text[a:b], text[a:b])]
                        end = b
                    now[row] = "".join(parts) + text[end:]
        return pa.StructArray.from_arrays([pa.array(now, pa.string()), *columns.values()], names=["text", *columns])

    return run
