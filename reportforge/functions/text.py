"""Column helpers for rule-based text work.

Rules are written in Python regex syntax (named groups ``(?P<name>...)``),
because that is how rule files are authored.  Spark evaluates Java regexes,
so :func:`to_java` rewrites a rule once on the driver and fixes the flags that
make the two dialects agree on report text:

* ``U`` so that ``\\s`` and ``\\d`` are Unicode-aware (U+3000 is a space),
* ``d`` (UNIX_LINES) so that only ``\\n`` ends a line and ``.`` matches ``\\r``,
  as in Python,
* ``m`` for multi-line rules.

Whole rule sets run over a batch of texts in Python, which reads a text once for all rules;
:func:`to_python` gives a rule the meaning there that it has in Spark.

Rules that read a report's layout are looser: lines may end in ``\\r\\n``, and
typists put any white space between the letters of a label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAMED_GROUP = re.compile(r"\(\?P<([A-Za-z_][A-Za-z0-9_]*)>")
_NAMED_BACKREF = re.compile(r"\(\?P=")
# Character classes and escaped pairs stay; plain spaces and line ends are loosened.
_TOKEN = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\[^ ]|\\? |\$", re.DOTALL)
_LOOSE = {" ": r"\s", "\\ ": r"\s", "$": r"(?=\r?$)"}

# The characters that ``\\s`` matches in Spark; Python's own ``\\s`` also takes U+001C to U+001F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = "".join(filter(re.compile(f"[{_SPACE}]").match, map(chr, range(0x3001))))
_NOT_SPACE = (
    r"\x00-\x08\x0e-\x1f!-\x84\x86-\x9f\xa1-\u167f\u1681-\u1fff\u200b-\u2027\u202a-\u202e\u2030-\u205e"
    r"\u2060-\u2fff\u3001-\U0010ffff"
)


@dataclass(frozen=True)
class JavaPattern:
    """A rule pattern rewritten for Spark, with the names of its groups."""

    pattern: str
    group_names: tuple[str | None, ...]
    n_groups: int


def count_groups(pattern: str) -> int:
    """Number of capturing groups of a Python-syntax pattern."""
    return re.compile(pattern).groups


def to_java(pattern: str, multiline: bool = True, exact: bool = False) -> JavaPattern:
    """Rewrite a Python-syntax rule as a Java regex for Spark functions.

    Named groups become numbered groups; their names are kept in order so that
    callers can address them.  Backreferences by name are rejected.  Unless the
    rule is ``exact``, a space in it matches any white space and CR LF ends a
    line as LF does.
    """
    if _NAMED_BACKREF.search(pattern):
        raise ValueError("named backreferences are not supported in rules")
    compiled = re.compile(pattern)
    names: list[str | None] = [None] * compiled.groups
    for name, idx in compiled.groupindex.items():
        names[idx - 1] = name
    body = _NAMED_GROUP.sub("(", pattern)
    if not exact:
        body = _TOKEN.sub(lambda m: _LOOSE.get(m[0], m[0]), body)
    flags = "(?Umd)" if multiline else "(?Ud)"
    return JavaPattern(flags + body, tuple(names), compiled.groups)


def to_python(pattern: str, multiline: bool = True, exact: bool = False) -> str:
    """The rule for Python's ``re``, matching the same text as :func:`to_java`'s pattern does in Spark."""

    def rewrite(m: re.Match[str]) -> str:
        token = m[0] if exact else _LOOSE.get(m[0], m[0])
        if token == r"[\s\S]":
            return "(?s:.)"
        if token.startswith("["):
            return re.sub(r"\\.", lambda e: {r"\s": _SPACE, r"\S": _NOT_SPACE}.get(e[0], e[0]), token, flags=re.DOTALL)
        return {r"\s": f"[{_SPACE}]", r"\S": f"[{_NOT_SPACE}]"}.get(token, token)

    return ("(?m)" if multiline else "") + _TOKEN.sub(rewrite, pattern)


def java(pattern: str, multiline: bool = True) -> str:
    return to_java(pattern, multiline).pattern


# Unicode white space at either end of the value.
_EDGE_WS = r"(?U)\A\s+|\s+\z"


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space (including CR, LF and U+3000) from both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def is_blank(c: Column) -> Column:
    """True when the value is null or holds only Unicode white space."""
    return F.coalesce(~c.rlike(r"(?U)\S"), F.lit(True))


def nonblank_or_null(c: Column) -> Column:
    """The value, or null when it is empty."""
    return F.when(c != F.lit(""), c)


def first_capture(text: Column, jpattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match, or null when nothing matches."""
    return F.get(F.regexp_extract_all(text, F.lit(jpattern), group), 0)


def count_matches(text: Column, jpattern: str) -> Column:
    """Number of non-overlapping matches; 0 for a null text."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(jpattern), 0)), F.lit(0)).cast("long")


def delete_matches(text: Column, jpattern: str) -> Column:
    return F.regexp_replace(text, F.lit(jpattern), F.lit(""))


def literal_pattern(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
