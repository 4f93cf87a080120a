"""FF3-1 format-preserving encryption (NIST SP 800-38G Rev. 1) as Spark SQL.

The cipher runs entirely in the JVM: eight Feistel rounds in one
``aggregate`` higher-order function, each round one ``aes_encrypt`` call.
No Python worker is involved, so tokenization stays inside the scan stage.

Keys never appear in a query plan.  :meth:`Cipher.attach` joins the data with
a broadcast one-row table holding the byte-reversed key and tweak halves, and
the cipher expressions refer to those columns by name.

Representation: a numeral string ``X`` of length ``n`` is split into ``A`` (the
first ``u = ceil(n/2)`` symbols) and ``B``.  FF3 reads each half reversed, so a
half is held as the integer whose least significant digit is its *first*
symbol.  With that encoding a round is ``(a, b) -> (b, (a + F(b)) mod radix^m)``.
Halves below 2^55 (32 digits, or 18 symbols at radix 62) use 64-bit integers.  Longer
values use 38-digit decimals, which are slower, up to the cipher's own limit of 2^96 a half:
56 digits, or 32 symbols at radix 62.  Still longer values give null.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIGITS = "0123456789"
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Column names of the attached key material.
KEY_COL = "__ff3_k"
TL_COL = "__ff3_tl"
TR_COL = "__ff3_tr"
SLOT_COL = "__ff3_slot"
_CIPHER_COLS = (KEY_COL, TL_COL, TR_COL)


def max_length(radix: int) -> int:
    """Longest input that FF3-1 allows for ``radix``."""
    return 2 * int(96 / math.log2(radix))


def _short_length(radix: int) -> int:
    """Longest input whose halves 64-bit arithmetic can hold."""
    return 2 * int(55 / math.log2(radix))


def _tweak_halves(tweak: bytes) -> tuple[bytes, bytes]:
    if len(tweak) == 8:  # FF3: 64-bit tweak split in half
        return tweak[:4], tweak[4:]
    if len(tweak) == 7:  # FF3-1: 56-bit tweak
        left = tweak[:3] + bytes([tweak[3] & 0xF0])
        right = tweak[4:7] + bytes([(tweak[3] & 0x0F) << 4])
        return left, right
    raise ValueError("tweak must be 56 bits (FF3-1) or 64 bits (FF3)")


@dataclass(frozen=True)
class Cipher:
    """AES key and tweak for FF3-1, given as hex strings.

    The ``repr`` hides both, so a cipher can be logged or passed around safely.
    """

    key_hex: str = field(repr=False)
    tweak_hex: str = field(repr=False)

    def __post_init__(self) -> None:
        key = bytes.fromhex(self.key_hex)
        if len(key) not in (16, 24, 32):
            raise ValueError("AES key must be 128, 192 or 256 bits")
        _tweak_halves(bytes.fromhex(self.tweak_hex))

    def _row(self) -> tuple:
        key = bytes.fromhex(self.key_hex)
        left, right = _tweak_halves(bytes.fromhex(self.tweak_hex))
        # AES runs under the byte-reversed key; the tweak half W enters the
        # reversed block as its bytes in reverse order.
        return (
            0,
            bytearray(key[::-1]),
            int.from_bytes(left[::-1], "big"),
            int.from_bytes(right[::-1], "big"),
        )

    def key_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField(SLOT_COL, T.IntegerType(), False),
                T.StructField(KEY_COL, T.BinaryType(), False),
                T.StructField(TL_COL, T.LongType(), False),
                T.StructField(TR_COL, T.LongType(), False),
            ]
        )
        return spark.createDataFrame([self._row()], schema)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the key columns to every row through a broadcast one-row join."""
        keys = F.broadcast(self.key_frame(df.sparkSession))
        return df.withColumn(SLOT_COL, F.lit(0)).join(keys, SLOT_COL, "inner").drop(SLOT_COL)

    def __repr__(self) -> str:
        return "Cipher(<redacted>)"


def detach(df: DataFrame) -> DataFrame:
    return df.drop(*_CIPHER_COLS)


def _let(value: str, var: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``var`` in ``body``."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _swap_nibbles(x: str) -> str:
    """Swap the two hex digits of every byte of the 64-bit integer ``x``.

    Reversing a hex string reverses its bytes and swaps each byte's digits;
    swapping them back gives a byte reversal in five operations.
    """
    return f"(shiftleft({x} & 1085102592571150095L, 4) | (shiftrightunsigned({x}, 4) & 1085102592571150095L))"


def _le_hex(x: str) -> str:
    """The 64-bit integer ``x`` as 8 little-endian bytes in hex."""
    return f"reverse(lpad(hex({_swap_nibbles(x)}), 16, '0'))"


def _le_long(hex16: str) -> str:
    """16 hex digits (8 bytes) read as a little-endian 64-bit integer."""
    return _swap_nibbles(f"cast(conv(reverse({hex16}), 16, -10) as bigint)")


def _reduce_le(h: str, modulus: str) -> str:
    """The 16-byte AES output (hex ``h``) read little-endian, modulo ``modulus``.

    Horner's rule from the most significant end keeps every step below 2**63:
    32-bit digits while ``modulus`` <= 2**31 (IDs of up to 18 digits), 8-bit
    digits up to the 2**55 bound otherwise.
    """
    fast = "0L"
    for part, shift in (("q_[1]", 32), ("q_[1]", 0), ("q_[0]", 32), ("q_[0]", 0)):
        digit = f"(shiftrightunsigned({part}, {shift}) & 4294967295L)"
        fast = f"(({fast}) * 4294967296L + {digit}) % {modulus}"
    slow = "0L"
    for j in range(15, -1, -1):
        part, k = ("q_[1]", j - 8) if j >= 8 else ("q_[0]", j)
        slow = f"(({slow}) * 256 + (shiftrightunsigned({part}, {8 * k}) & 255L)) % {modulus}"
    halves = f"array({_le_long(f'substring({h}, 1, 16)')}, {_le_long(f'substring({h}, 17, 16)')})"
    return _let(halves, "q_", f"if({modulus} <= 2147483648L, {fast}, {slow})")


def _powers(radix: int) -> str:
    """Literal array of radix**k for k = 0 .. the longest supported half."""
    return "array(" + ", ".join(f"{radix ** k}L" for k in range(_short_length(radix) // 2 + 1)) + ")"


def _num_le(part: str, alphabet: str, radix: int) -> str:
    # Integer whose least significant digit is the first symbol.
    if alphabet == DIGITS:
        return f"cast(reverse({part}) as bigint)"
    return (
        f"aggregate(reverse(split({part}, '')), 0L, "
        f"(acc, ch) -> acc * {radix} + (instr('{alphabet}', ch) - 1))"
    )


def _str_le(value: str, m: str, alphabet: str, radix: int) -> str:
    if alphabet == DIGITS:
        return f"reverse(lpad(cast({value} as string), {m}, '0'))"
    return (
        f"aggregate(sequence(1, {m}), named_struct('v', {value}, 's', ''), "
        f"(st2, _q) -> named_struct('v', st2.v div {radix}, "
        f"'s', concat(st2.s, substr('{alphabet}', cast(st2.v % {radix} as int) + 1, 1))), "
        f"st2 -> st2.s)"
    )


def _round_value(x: str, i: str, modulus: str) -> str:
    """F(i, x) mod modulus: AES of the reversed FF3 block, read little-endian.

    The block is ``x`` as 12 little-endian bytes followed by the reversed
    tweak half with the round number in its first byte.
    """
    block = (
        f"concat({_le_hex(x)}, '00000000', "
        f"lpad(hex(if({i} % 2 = 0, {TR_COL}, {TL_COL}) ^ shiftleft(cast({i} as bigint), 24)), 8, '0'))"
    )
    enc = f"hex(aes_encrypt(unhex({block}), {KEY_COL}, 'ECB', 'PKCS'))"
    return _let(enc, "h_", _reduce_le("h_", f"({modulus})"))


def _decimal(value: str) -> str:
    return f"cast({value} as decimal(38,0))"


def _long_powers(radix: int) -> str:
    """As ``_powers``, for halves of up to 96 bits."""
    return "array(" + ", ".join(_decimal(f"'{radix ** k}'") for k in range(max_length(radix) // 2 + 1)) + ")"


def _long_num_le(part: str, alphabet: str, radix: int) -> str:
    step = _decimal(f"acc * {radix} + (instr('{alphabet}', ch) - 1)")
    return f"aggregate(reverse(split({part}, '')), {_decimal('0')}, (acc, ch) -> {step})"


def _long_str_le(value: str, m: str, alphabet: str, radix: int) -> str:
    rest = _decimal(f"(st2.v - st2.v % {radix}) / {radix}")
    return (
        f"aggregate(sequence(1, {m}), named_struct('v', {value}, 's', ''), "
        f"(st2, _q) -> named_struct('v', {rest}, "
        f"'s', concat(st2.s, substr('{alphabet}', cast(st2.v % {radix} as int) + 1, 1))), "
        f"st2 -> st2.s)"
    )


def _long_round_value(x: str, i: str, modulus: str) -> str:
    """As ``_round_value``, for a half of up to 96 bits."""
    power = lambda bits: _decimal(f"'{2**bits}'")
    word = lambda k: f"cast(({x} % {power(32 * k + 32)}) div {power(32 * k)} as bigint)"
    number = ", ".join(f"substring({_le_hex(word(k))}, 1, 8)" for k in range(3))
    tweak = f"lpad(hex(if({i} % 2 = 0, {TR_COL}, {TL_COL}) ^ shiftleft(cast({i} as bigint), 24)), 8, '0')"
    enc = f"hex(aes_encrypt(unhex(concat({number}, {tweak})), {KEY_COL}, 'ECB', 'PKCS'))"
    halves = f"array({_le_long('substring(h_, 17, 16)')}, {_le_long('substring(h_, 1, 16)')})"
    parts = f"flatten(transform({halves}, q_ -> transform(array(48, 32, 16, 0), s_ -> shiftrightunsigned(q_, s_) & 65535L)))"
    total = f"aggregate({parts}, {_decimal('0')}, (y_, d_) -> {_decimal(f'(y_ * 65536 + d_) % {modulus}')})"
    return _let(enc, "h_", total)


def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def _feistel(col: str, alphabet: str, decrypt: bool) -> str:
    """SQL for the token of ``col``, or the value of a token; null where the cipher cannot hold it."""
    radix = len(alphabet)
    if radix < 2 or len(set(alphabet)) != radix:
        raise ValueError("alphabet needs at least two distinct symbols")
    text = _sql_text(alphabet)
    # Every symbol is in the alphabet when deleting the alphabet leaves nothing.
    valid = f"{col} IS NOT NULL AND length({col}) >= 2 AND translate({col}, '{text}', '') = ''"
    short, longer = (_rounds(col, text, radix, decrypt, wide) for wide in (False, True))
    return (
        f"CASE WHEN {valid} AND length({col}) <= {_short_length(radix)} THEN {short} "
        f"WHEN {valid} AND length({col}) <= {max_length(radix)} THEN {longer} END"
    )


def _rounds(col: str, alphabet: str, radix: int, decrypt: bool, wide: bool) -> str:
    """The eight rounds over one valid value, in 64-bit or (``wide``) decimal arithmetic."""
    if wide:
        num, text, value, powers, exact = _long_num_le, _long_str_le, _long_round_value, _long_powers(radix), _decimal
    else:
        num, text, value, powers, exact = _num_le, _str_le, _round_value, _powers(radix), str
    n = f"length({col})"
    u = f"cast(ceil({n} / 2.0) as int)"
    init = (
        f"named_struct('a', {num(f'substr({col}, 1, {u})', alphabet, radix)}, "
        f"'b', {num(f'substr({col}, {u} + 1)', alphabet, radix)}, "
        f"'u', {u}, 'v', {n} - {u}, "
        f"'mu', element_at({powers}, {u} + 1), 'mv', element_at({powers}, {n} - {u} + 1))"
    )
    modulus = "if(i % 2 = 0, st.mu, st.mv)"
    if not decrypt:
        rounds = "sequence(0, 7)"
        a, b = "st.b", exact(f"(st.a + {value('st.b', 'i', modulus)}) % {modulus}")
    else:
        rounds = "sequence(7, 0, -1)"
        a, b = exact(f"pmod(st.b - {value('st.a', 'i', modulus)}, {modulus})"), "st.a"
    step = f"named_struct('a', {a}, 'b', {b}, 'u', st.u, 'v', st.v, 'mu', st.mu, 'mv', st.mv)"
    finish = f"st -> concat({text('st.a', 'st.u', alphabet, radix)}, {text('st.b', 'st.v', alphabet, radix)})"
    return f"aggregate({rounds}, {init}, (st, i) -> {step}, {finish})"


def ff3_encrypt(col_name: str, alphabet: str = DIGITS) -> Column:
    """Encrypt the symbols in column ``col_name`` (frame must be attached).

    Null, too short or too long values, and values with a symbol outside the
    alphabet give null.
    """
    return F.expr(_feistel(f"`{col_name}`", alphabet, decrypt=False))


def ff3_encrypt_many(col_names: list[str], alphabet: str = DIGITS) -> Column:
    """Tokens of several columns of one row, as an array in the same order.

    The same cipher as :func:`ff3_encrypt`, but each round encrypts the blocks
    of all the columns in one ECB ``aes_encrypt`` call (ECB treats every block
    on its own), so a row pays the per-call cost of AES eight times in all
    rather than eight times per column.  Invalid values give null elements.
    """
    values = "array(" + ", ".join(f"`{c}`" for c in col_names) + ")"
    # Long values are rare and go one by one.
    one = f"if(length(v_) > {_short_length(len(alphabet))}, {_feistel('v_', alphabet, decrypt=False)}, t_)"
    return F.expr(f"zip_with({feistel_array(values, alphabet)}, {values}, (t_, v_) -> {one})")


def feistel_array(values: str, alphabet: str) -> str:
    """SQL for the FF3-1 tokens of every element of the array ``values``,
    with one AES call per round for the whole array.  Values too long for
    64-bit arithmetic give null."""
    radix = len(alphabet)
    if radix < 2 or len(set(alphabet)) != radix:
        raise ValueError("alphabet needs at least two distinct symbols")
    alpha = _sql_text(alphabet)
    n = "length(x)"
    u = f"cast(ceil({n} / 2.0) as int)"
    powers = _powers(radix)
    valid = (
        f"coalesce(x IS NOT NULL AND length(x) >= 2 AND length(x) <= {_short_length(radix)} "
        f"AND translate(x, '{alpha}', '') = '', false)"
    )
    # Invalid values ride along as zeros, so every row has one block per column.
    init = (
        f"transform({values}, x -> named_struct('ok', {valid}, "
        f"'a', if({valid}, {_num_le(f'substr(x, 1, {u})', alpha, radix)}, 0L), "
        f"'b', if({valid}, {_num_le(f'substr(x, {u} + 1)', alpha, radix)}, 0L), "
        f"'u', if({valid}, {u}, 1), 'v', if({valid}, {n} - {u}, 1), "
        f"'mu', if({valid}, element_at({powers}, {u} + 1), {radix}L), "
        f"'mv', if({valid}, element_at({powers}, {n} - {u} + 1), {radix}L)))"
    )
    tweak = f"lpad(hex(if(i % 2 = 0, {TR_COL}, {TL_COL}) ^ shiftleft(cast(i as bigint), 24)), 8, '0')"
    blocks = f"concat_ws('', transform(st, s -> concat({_le_hex('s.b')}, '00000000', {tweak})))"
    enc = f"hex(aes_encrypt(unhex({blocks}), {KEY_COL}, 'ECB', 'PKCS'))"
    modulus = "if(i % 2 = 0, s.mu, s.mv)"
    y = _reduce_le("substring(h_, 32 * k + 1, 32)", f"({modulus})")
    step = (
        f"transform(st, (s, k) -> named_struct('ok', s.ok, 'a', s.b, 'b', (s.a + {y}) % {modulus}, "
        f"'u', s.u, 'v', s.v, 'mu', s.mu, 'mv', s.mv))"
    )
    finish = (
        f"st -> transform(st, s -> if(s.ok, concat({_str_le('s.a', 's.u', alpha, radix)}, "
        f"{_str_le('s.b', 's.v', alpha, radix)}), null))"
    )
    return f"aggregate(sequence(0, 7), {init}, (st, i) -> {_let(enc, 'h_', step)}, {finish})"


def ff3_decrypt(col_name: str, alphabet: str = DIGITS) -> Column:
    return F.expr(_feistel(f"`{col_name}`", alphabet, decrypt=True))


def attach_alphabet_cipher(
    df: DataFrame, column: str, out_col: str, alphabet: str, width: int, cipher: Cipher
) -> DataFrame:
    """Tokenize ``column`` over a fitted ``alphabet`` into ``out_col``.

    Values are right-padded to ``width`` with the alphabet's first symbol and
    encrypted with the FF3-1 rounds at radix ``len(alphabet)``; empty values
    give null.  The token replaces ``column`` in the output.
    """
    if len(alphabet) < 2:
        return df.withColumn(out_col, F.lit(None).cast("string")).drop(column)
    # A value too long for the cipher gets no token and must not widen the others.
    width = min(width, max_length(len(alphabet)))
    padded = F.rpad(F.col(column), F.greatest(F.lit(width), F.length(column)), alphabet[0])
    tmp = f"__fit_in_{column}"
    out = cipher.attach(df.withColumn(tmp, F.when(F.col(column) != "", padded)))
    out = out.withColumn(out_col, ff3_encrypt(tmp, alphabet))
    return detach(out).drop(tmp, column)
