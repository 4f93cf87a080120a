"""Column de-identification by policy.

A policy map says, per target field, which method protects it.  The map is
resolved while the plan is built, so each protected column becomes one
expression in a single projection.  Only serial numbers add a shuffle (they
need a global order).  Format-preserving tokens are computed over batches of
rows; HMACs run as JVM expressions against key material joined in from a
broadcast one-row table.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.ff3 import ALPHANUMERIC, DIGITS, Cipher, detach, ff3_decrypt
from ..functions.ff3_batch import encrypt_values
from ..functions.hashing import HmacKey, hmac_sha256_hex
from ..functions.hashing import detach as detach_hmac
from ..functions.ids import pad_id
from ..functions.text import WHITE_SPACE
from ..rules import METHODS, POLICIES
from .ordinal import serial_numbers

_WHOLE_FLOAT = re.compile(r"^([0-9]+)\.0+\Z")


@dataclass(frozen=True)
class Policy:
    policy: str
    method: str | None = None
    mask: str | None = None

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"unknown de-identification policy {self.policy!r}")
        if self.policy != "no_apply" and self.method not in METHODS:
            raise ValueError(f"unknown or missing method {self.method!r} for policy {self.policy!r}")

    @property
    def applies(self) -> bool:
        return self.policy != "no_apply"


def policies_from_rows(rows: list[dict]) -> dict[str, Policy]:
    """Build a policy map from ``(target, deidentification_policy, method,
    anonymization_value)`` records.  An empty set or an unknown policy fails."""
    if not rows:
        raise ValueError("empty policy set")
    out: dict[str, Policy] = {}
    for r in rows:
        policy, method, value = r["deidentification_policy"], r.get("method"), r.get("anonymization_value")
        if policy == "anonymization" and method is None and value is not None:
            # An anonymization row that names a mask value but no method is
            # read as masking: protecting the column is the safe reading,
            # whereas skipping it would release the value.
            method = "masking"
        out[r["target"]] = Policy(policy, method, value)
    return out


def policies_from_table(policy_df: DataFrame) -> dict[str, Policy]:
    """Read a policy table (one row per field; a configuration table, so it is
    small and bounded by the number of fields) into a policy map."""
    order = "rule_order" if "rule_order" in policy_df.columns else "target"
    rows = [
        r.asDict()
        for r in policy_df.orderBy(order)
        .select("target", "deidentification_policy", "method", "anonymization_value")
        .collect()
    ]
    return policies_from_rows(rows)


# ---------------------------------------------------------------- tokens


def _token_input(value: str, numeric: bool) -> tuple[str, int]:
    """Symbols to encrypt, and the 1-based offset of the first hyphen or 0."""
    if numeric:
        value = _WHOLE_FLOAT.sub(r"\1", value.strip(WHITE_SPACE))
    return value.replace("-", "").rjust(8, "0"), value.find("-") + 1


def _with_hyphen(token: Column, hy: Column) -> Column:
    """Insert one hyphen before the symbol at 1-based offset ``hy`` (0: none)."""
    return F.when(
        hy > 0,
        F.concat(token.substr(F.lit(1), hy - 1), F.lit("-"), token.substr(hy, F.length(token))),
    ).otherwise(token)


def tokenize(df: DataFrame, columns: dict[str, str], cipher: Cipher) -> DataFrame:
    """Replace each column by its FF3-1 token.

    ``columns`` maps a column to ``"numeric"`` (trim, drop a whole-number
    ``.0``, digits only) or ``"alphanumeric"`` (``0-9A-Za-z``).  Hyphens are
    removed, the value is zero-padded to at least 8 symbols and encrypted, and
    one hyphen goes back at the offset of the first.  Equal padded values give
    equal tokens, so tokenized tables still join.
    """
    if not columns:
        return df
    order = df.columns
    # One call for all columns: a value that a row holds twice (a workbook twin) is encrypted once.
    encrypt = F.arrow_udf(_batch_tokens(list(columns.values()), cipher), ", ".join(f"t{i} string" for i in range(len(columns))))
    out = df.withColumn("__tokens", encrypt(*[F.col(c).cast("string") for c in columns]))
    return out.withColumns({c: F.col(f"__tokens.t{i}") for i, c in enumerate(columns)}).select(*order)


def _batch_tokens(kinds: list[str], cipher: Cipher) -> Callable[..., pa.Array]:
    def tokens(*columns):
        values, found = [c.to_pylist() for c in columns], {}
        for kind in set(kinds):
            mine = set(chain.from_iterable(v for v, k in zip(values, kinds, strict=True) if k == kind)) - {None}
            inputs = {v: _token_input(v, kind == "numeric") for v in mine}
            token = encrypt_values((symbols for symbols, _ in inputs.values()), DIGITS if kind == "numeric" else ALPHANUMERIC, cipher)
            found[kind] = {
                v: f"{token[symbols][: hyphen - 1]}-{token[symbols][hyphen - 1 :]}" if hyphen else token[symbols]
                for v, (symbols, hyphen) in inputs.items()
                if symbols in token
            }
        out = [pa.array(map(found[k].get, v), pa.string()) for v, k in zip(values, kinds, strict=True)]
        return pa.StructArray.from_arrays(out, names=[f"t{i}" for i in range(len(out))])

    return tokens


def detokenize(df: DataFrame, column: str, out_col: str, cipher: Cipher, alphabet: str = DIGITS) -> DataFrame:
    """Decrypt tokens back to their zero-padded form, hyphen restored."""
    t = F.col(column)
    hy = F.coalesce(F.instr(t, "-"), F.lit(0))
    out = cipher.attach(df.withColumns({"__fpe_in": F.replace(t, F.lit("-"), F.lit("")), "__fpe_hy": hy}))
    out = out.withColumn("__fpe_pt", ff3_decrypt("__fpe_in", alphabet))
    out = out.withColumn(out_col, _with_hyphen(F.col("__fpe_pt"), F.col("__fpe_hy")))
    return detach(out).drop("__fpe_in", "__fpe_hy", "__fpe_pt")


def hash_ids(df: DataFrame, column: str, out_col: str, key: HmacKey) -> DataFrame:
    """HMAC-SHA-256 pseudonym of the ID normalized as :func:`pad_id`
    (64 lower-case hex characters); null or empty gives null."""
    norm = pad_id(F.col(column))
    out = key.attach(df.withColumn("__hash_in", norm))
    out = out.withColumn(
        out_col,
        F.when(F.col("__hash_in").isNotNull() & (F.col("__hash_in") != ""), hmac_sha256_hex(F.col("__hash_in"))),
    )
    return detach_hmac(out).drop("__hash_in")


def mask(c: Column, value: str | None) -> Column:
    """Non-null values, ``''`` included, become the mask; null stays null."""
    return F.when(c.isNotNull(), F.lit(value if value is not None else ""))


def _scalar(method: str, c: Column, mask_value: str | None) -> Column | None:
    if method == "masking":
        return mask(c, mask_value)
    if method == "month_to_first_day":
        return dates.month_to_first_day(c)
    if method == "year_to_january_first":
        return dates.year_to_january_first(c)
    if method == "age_to_5year_group":
        return dates.age_to_5year_group(c)
    if method == "age_to_10year_group":
        return dates.age_to_10year_group(c)
    return None


def target_columns(df: DataFrame, target: str) -> list[str]:
    """Columns a target covers: ``extracted_<target>`` first, then ``<target>``."""
    return [c for c in (f"extracted_{target}", target) if c in df.columns]


def covered_columns(df: DataFrame, policies: dict[str, Policy]) -> list[tuple[str, str]]:
    """``(column, method)`` for every present column a non-``no_apply`` policy covers."""
    out = []
    for target, p in policies.items():
        if p.applies:
            out.extend((c, p.method) for c in target_columns(df, target))
    return out


def deidentify(
    df: DataFrame,
    policies: dict[str, Policy],
    cipher_numeric: Cipher | None = None,
    cipher_alphanumeric: Cipher | None = None,
    hmac_key: HmacKey | None = None,
    key: str = "row_id",
    serial_start: int = 1,
    keep_inputs: bool = False,
) -> DataFrame:
    """Apply the policy map in place.

    Each target covers ``extracted_<target>`` and the existing column named
    ``<target>``.  Absent columns, unlisted columns and ``no_apply`` targets
    are untouched.  Serial numbers follow ``key`` order (extracted column
    first, then the existing one) and need ``key`` unique.  With
    ``keep_inputs`` every covered column's input is kept as ``__in_<column>``
    for audits and leak checks.
    """
    if not policies:
        raise ValueError("empty policy set")
    covered = covered_columns(df, policies)
    serial = [c for c, method in covered if method == "serial_number"]
    if keep_inputs:
        df = df.withColumns({f"__in_{c}": F.col(c) for c in serial})
    if serial:
        # First, so that the shuffle carries each value once and not also what becomes of it.
        df = serial_numbers(df, serial, key, start=serial_start)
    if keep_inputs:
        df = df.withColumns({f"__in_{c}": F.col(c) for c, _ in covered if c not in serial})
    scalar: dict[str, Column] = {}
    fpe_num: dict[str, str] = {}
    fpe_alnum: dict[str, str] = {}
    hashed: list[str] = []
    for target, p in policies.items():
        if not p.applies or p.method == "serial_number":
            continue
        for c in target_columns(df, target):
            if p.method == "fpe_numeric":
                fpe_num[c] = "numeric"
            elif p.method == "fpe_alphanumeric":
                fpe_alnum[c] = "alphanumeric"
            elif p.method == "hash":
                hashed.append(c)
            else:
                scalar[c] = _scalar(p.method, F.col(c), p.mask)
    if scalar:
        df = df.withColumns(scalar)
    if fpe_num or fpe_alnum:
        if cipher_numeric is None and fpe_num:
            raise ValueError("fpe_numeric policy needs a cipher")
        if cipher_alphanumeric is None and fpe_alnum:
            raise ValueError("fpe_alphanumeric policy needs a cipher")
        if fpe_num and fpe_alnum and cipher_numeric == cipher_alphanumeric:
            df = tokenize(df, {**fpe_num, **fpe_alnum}, cipher_numeric)
        else:
            df = tokenize(df, fpe_num, cipher_numeric) if fpe_num else df
            df = tokenize(df, fpe_alnum, cipher_alphanumeric) if fpe_alnum else df
    for c in hashed:
        if hmac_key is None:
            raise ValueError("hash policy needs an HMAC key")
        df = hash_ids(df, c, c, hmac_key)
    return df


def audit_measures(covered: list[tuple[str, str]]) -> list[Column]:
    """Aggregates for :func:`audit_rows`: rows, and null inputs and changed cells per covered column.

    Need the ``__in_<column>`` inputs kept by :func:`deidentify`.  They can be observed while
    the table is written, so the audit costs no pass of its own.
    """
    # ``count_if`` would add a column for each condition to every row.
    number = lambda condition: F.count(F.when(condition, 1))
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c, _ in covered:
        inp, out = F.col(f"__in_{c}"), F.col(c)
        aggs += [
            number(inp.isNull()).alias(f"{c}__null"),
            number(~inp.eqNullSafe(out)).alias(f"{c}__changed"),
        ]
    return aggs


def audit_rows(covered: list[tuple[str, str]], measured: dict[str, int]) -> list[tuple[str, str, int, int, int]]:
    """``AUDIT_SCHEMA`` rows from the values of :func:`audit_measures`; counts only, no cell value."""
    return [(c, m, measured["__rows"], measured[f"{c}__null"], measured[f"{c}__changed"]) for c, m in covered]


AUDIT_SCHEMA = "column_name string, policy string, n_rows long, n_null_in long, n_changed long"


def _contained_in(text: Column) -> Callable[[Column], Column]:
    return lambda v: text.contains(v)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed only once however often it is used."""
    return F.transform(F.array(value), use)[0]


def leaking_columns(df: DataFrame, policies: dict[str, Policy], released: list[str], min_length: int = 3) -> Column:
    """Names of the released columns in which a protected source value of the row still appears.

    Protected values are the non-null inputs of ``extracted_<target>`` for
    targets with a policy, at least ``min_length`` characters long.  Needs the
    ``__in_`` inputs.
    """
    sources = [
        F.col(f"__in_extracted_{t}")
        for t, p in policies.items()
        if p.applies and f"__in_extracted_{t}" in df.columns
    ]
    if not sources:
        return F.array().cast("array<string>")
    protected = F.filter(F.array(*sources), lambda v: v.isNotNull() & (F.length(v) >= min_length))
    # Few values appear anywhere in the row, and only those are looked for column by column.
    appearing = _once(F.concat_ws("\n", *released), lambda row: F.filter(protected, _contained_in(row)))
    leaks = lambda found: F.array(*[F.when(F.exists(found, _contained_in(F.col(c))), c) for c in released])
    return F.array_compact(_once(appearing, leaks))


def rare_groups(release: DataFrame, columns: list[str], person: str, k: int = 5) -> DataFrame:
    """Combinations of released values that fewer than ``k`` persons share.

    Null is a value like others.  ``n_patients`` counts the distinct non-null ``person`` tokens
    and ``n_reports`` the rows, so repeated rows hide nobody.
    """
    counted = release.groupBy(*columns).agg(F.count_distinct(person).alias("n_patients"), F.count(F.lit(1)).alias("n_reports"))
    return counted.where(F.col("n_patients") < k)
