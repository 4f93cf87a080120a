"""Format-preserving tokens, keyed hashes and serial numbers."""

import hashlib
import hmac
import io
import random
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from reportforge.functions.ff3 import ALPHANUMERIC, DIGITS, Cipher, detach, ff3_decrypt, ff3_encrypt, ff3_encrypt_many, max_length, _tweak_halves
from reportforge.functions.hashing import HmacKey
from reportforge.operators import deidentify as deid
from reportforge.operators.ordinal import serial_numbers, with_ordinal

# Public NIST sample keys and vectors for FF3 (64-bit tweak) and FF3-1
# (56-bit tweak), radix 10.
FF3_KEY, FF3_TWEAK = "EF4359D8D580AA4F7F036D6F04FC6A94", "D8E7920AFA330A73"
FF3_PLAIN, FF3_CIPHER = "890121234567890000", "750918814058654607"
FF31_KEY, FF31_TWEAK = "2DE79D232DF5585D68CE47882AE256D6", "CBD09280979564"
FF31_PLAIN, FF31_CIPHER = "3992520240", "8901801106"


def _enc(spark, cipher, values, alphabet=DIGITS):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = detach(cipher.attach(df).withColumn("t", ff3_encrypt("v", alphabet)))
    return [r["t"] for r in out.orderBy("i").collect()]


def test_published_vectors(spark):
    assert _enc(spark, Cipher(FF3_KEY, FF3_TWEAK), [FF3_PLAIN]) == [FF3_CIPHER]
    assert _enc(spark, Cipher(FF31_KEY, FF31_TWEAK), [FF31_PLAIN]) == [FF31_CIPHER]


def test_round_trip_numeric_and_alphanumeric(spark):
    rng = random.Random(7)
    cipher = Cipher(FF31_KEY, "0A1B2C3D4E5F67")
    digits = ["".join(rng.choice(DIGITS) for _ in range(rng.randint(8, 20))) for _ in range(60)]
    alnum = ["".join(rng.choice(ALPHANUMERIC) for _ in range(rng.randint(8, 16))) for _ in range(60)]
    for values, alphabet in ((digits, DIGITS), (alnum, ALPHANUMERIC)):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        att = cipher.attach(df).withColumn("t", ff3_encrypt("v", alphabet))
        back = detach(att.withColumn("p", ff3_decrypt("t", alphabet))).orderBy("i").collect()
        for row in back:
            assert len(row["t"]) == len(row["v"])
            assert all(ch in alphabet for ch in row["t"])
            assert row["p"] == row["v"]
        assert len({r["t"] for r in back}) == len(set(values))


def test_length_limits(spark):
    # Shortest and longest inputs round-trip; one symbol more than the cipher's own limit gives null.
    cipher = Cipher(FF31_KEY, FF31_TWEAK)
    for alphabet in (DIGITS, ALPHANUMERIC):
        top = max_length(len(alphabet))
        values = ["99", alphabet[-1] * top, alphabet[-1] * (top - 1), alphabet[1] * top, alphabet[-1] * (top + 1)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        att = cipher.attach(df).withColumn("t", ff3_encrypt("v", alphabet))
        rows = detach(att.withColumn("p", ff3_decrypt("t", alphabet))).orderBy("i").collect()
        for row in rows[:-1]:
            assert row["p"] == row["v"] and len(row["t"]) == len(row["v"])
        assert rows[-1]["t"] is None


def test_long_values_match_plain_integer_arithmetic(spark):
    # The rounds in Python integers; only AES itself comes from Spark.
    key, (left, right) = bytes.fromhex(FF31_KEY)[::-1], _tweak_halves(bytes.fromhex(FF31_TWEAK))

    def token(text, alphabet):
        u, radix = (len(text) + 1) // 2, len(alphabet)
        number = lambda part: sum(alphabet.index(ch) * radix**i for i, ch in enumerate(part))
        a, b = number(text[:u]), number(text[u:])
        for i in range(8):
            size, w = (u, right) if i % 2 == 0 else (len(text) - u, left)
            block = (w[:3] + bytes([w[3] ^ i]) + b.to_bytes(12, "big"))[::-1]
            aes = spark.sql("SELECT aes_encrypt(:block, :key, 'ECB', 'PKCS')", {"block": block, "key": key}).first()[0]
            a, b = b, (a + int.from_bytes(aes[:16], "little")) % radix**size
        digits = lambda value, size: "".join(alphabet[value // radix**i % radix] for i in range(size))
        return digits(a, u) + digits(b, len(text) - u)

    assert (max_length(10), max_length(62)) == (56, 32)
    rng = random.Random(8)
    for alphabet, lengths in ((DIGITS, (9, 33, 40, 56)), (ALPHANUMERIC, (9, 19, 25, 32))):
        values = ["".join(rng.choice(alphabet) for _ in range(n)) for n in lengths]
        assert _enc(spark, Cipher(FF31_KEY, FF31_TWEAK), values, alphabet) == [token(v, alphabet) for v in values]


def test_batched_columns_match_single_tokens(spark):
    rng = random.Random(5)
    cipher = Cipher(FF31_KEY, FF31_TWEAK)

    def rv(alphabet, lo, hi):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi)))

    odd = [None, "12a4", "1", "9" * 33]
    rows = [
        (i, rv(DIGITS, 2, 56), rv(DIGITS, 8, 8), rng.choice(odd + [rv(DIGITS, 2, 20)]), rv(ALPHANUMERIC, 2, 32), rv(ALPHANUMERIC, 8, 8))
        for i in range(150)
    ]
    df = spark.createDataFrame(rows, "i int, d1 string, d2 string, d3 string, a1 string, a2 string")
    out = cipher.attach(df).withColumns(
        {
            "s1": ff3_encrypt("d1"), "s2": ff3_encrypt("d2"), "s3": ff3_encrypt("d3"),
            "t1": ff3_encrypt("a1", ALPHANUMERIC), "t2": ff3_encrypt("a2", ALPHANUMERIC),
            "m": ff3_encrypt_many(["d1", "d2", "d3"]), "n": ff3_encrypt_many(["a1", "a2"], ALPHANUMERIC),
        }
    )
    for r in detach(out).collect():
        assert list(r["m"]) == [r["s1"], r["s2"], r["s3"]]
        assert list(r["n"]) == [r["t1"], r["t2"]]


def test_bad_symbols_give_null(spark):
    assert _enc(spark, Cipher(FF31_KEY, FF31_TWEAK), ["12a45678", None, "1"]) == [None, None, None]


def test_tokenize_pads_keeps_hyphen_and_joins(spark):
    cipher = Cipher(FF31_KEY, FF31_TWEAK)
    df = spark.createDataFrame(
        [(1, "1234"), (2, "00001234"), (3, "1234.0"), (4, "12-345678"), (5, None)], "k int, pid string"
    )
    out = {r["k"]: r["pid"] for r in deid.tokenize(df, {"pid": "numeric"}, cipher).collect()}
    assert out[1] == out[2] == out[3]
    assert len(out[1]) == 8 and out[1].isdigit()
    assert out[4][2] == "-" and len(out[4]) == 9
    assert out[5] is None
    back = deid.detokenize(spark.createDataFrame([(out[1],)], "t string"), "t", "p", cipher).first()["p"]
    assert back == "00001234"


def test_twin_columns_match_separate_tokens(spark):
    # Equal, different, null and differently written twins (1234 vs 00001234).
    cipher = Cipher(FF31_KEY, FF31_TWEAK)
    rows = [(1, "12345678", "12345678"), (2, "12345678", "87654321"), (3, None, "1234"), (4, "1234", "00001234"), (5, "ab", None)]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    both = {r["k"]: (r["a"], r["b"]) for r in deid.tokenize(df, {"a": "numeric", "b": "numeric"}, cipher).collect()}
    one_a = {r["k"]: r["a"] for r in deid.tokenize(df, {"a": "numeric"}, cipher).collect()}
    one_b = {r["k"]: r["b"] for r in deid.tokenize(df, {"b": "numeric"}, cipher).collect()}
    assert both == {k: (one_a[k], one_b[k]) for k in one_a}
    assert both[1][0] == both[1][1] and both[4][0] == both[4][1] and both[2][0] != both[2][1]


def test_key_stays_out_of_plans(spark):
    cipher = Cipher(FF31_KEY, FF31_TWEAK)
    df = spark.createDataFrame([(1, "12345678")], "k int, pid string")
    out = deid.tokenize(df, {"pid": "numeric"}, cipher)
    buf = io.StringIO()
    with redirect_stdout(buf):
        out.explain(True)
    plan = buf.getvalue().upper()
    assert FF31_KEY not in plan
    assert FF31_KEY[::-1] not in plan
    assert "REDACTED" in repr(cipher).upper()


def test_hmac_matches_python(spark):
    key = b"made-up test key"
    df = spark.createDataFrame([(1, "1234"), (2, None), (3, "t77")], "k int, pid string")
    got = {r["k"]: r["h"] for r in deid.hash_ids(df, "pid", "h", HmacKey(key)).collect()}
    assert got[1] == hmac.new(key, b"00001234", hashlib.sha256).hexdigest()
    assert got[3] == hmac.new(key, b"t77", hashlib.sha256).hexdigest()
    assert got[2] is None


def test_ordinal_is_dense_and_partition_independent(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    for parts in (1, 3, 17):
        rows = with_ordinal(df.repartition(parts), ["k"], "n", partitions=parts).collect()
        by_key = sorted(rows, key=lambda r: r["k"])
        assert [r["n"] for r in by_key] == list(range(1, 5001))


def test_serial_numbers_per_cell(spark):
    rows = [(1, "A", "X"), (2, "A", None), (3, None, "Y"), (4, "B", "X")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    out = {r["k"]: (r["a"], r["b"]) for r in serial_numbers(df, ["a", "b"], "k").collect()}
    assert out == {
        1: ("00000001", "00000004"),
        2: ("00000002", None),
        3: (None, "00000005"),
        4: ("00000003", "00000006"),
    }
