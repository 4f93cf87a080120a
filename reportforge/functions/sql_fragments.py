"""DuckDB SQL spellings of the ID and text rules, used to write reference SQL
for jobs whose result SQL can state.

Spark evaluates Java regexes with Unicode white space (``(?U)\\s``), while
DuckDB's RE2 ``\\s`` is ASCII only; ``WHITE_SPACE`` lists the Unicode
White_Space characters explicitly so both engines trim the same characters.
"""

from __future__ import annotations

# Unicode White_Space characters as an RE2 character class.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trimmed(expr: str) -> str:
    """``expr`` without white space at either end."""
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def padded_id(expr: str) -> str:
    """Trim; an all-digit value loses leading zeros (keeping one digit) and is
    left-padded with zeros to at least 8 characters; others stay trimmed."""
    t = trimmed(expr)
    s = f"regexp_replace({t}, '^0+([0-9])', '\\1')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+') "
        f"THEN (CASE WHEN length({s}) >= 8 THEN {s} ELSE lpad({s}, 8, '0') END) ELSE {t} END"
    )


def normalized_patient_id(expr: str) -> str:
    """Trim, drop a whole-number ``.0`` suffix, then :func:`padded_id`."""
    return padded_id(f"regexp_replace({trimmed(expr)}, '^([0-9]+)\\.0+$', '\\1')")
