"""Keyed one-way pseudonyms: HMAC-SHA-256 built from Spark's ``sha2``.

HMAC(K, m) = SHA256((K xor opad) || SHA256((K xor ipad) || m)).  The padded
key blocks are secrets, so they reach the data through a broadcast one-row
table (as with the FF3 key) instead of literals that would print in plans.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IPAD_COL = "__hmac_i"
OPAD_COL = "__hmac_o"
_SLOT = "__hmac_slot"


@dataclass(frozen=True)
class HmacKey:
    key: bytes = field(repr=False)

    def _blocks(self) -> tuple[bytes, bytes]:
        k = self.key
        if len(k) > 64:
            k = hashlib.sha256(k).digest()
        k = k.ljust(64, b"\x00")
        return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)

    def attach(self, df: DataFrame) -> DataFrame:
        ipad, opad = self._blocks()
        schema = T.StructType(
            [
                T.StructField(_SLOT, T.IntegerType(), False),
                T.StructField(IPAD_COL, T.BinaryType(), False),
                T.StructField(OPAD_COL, T.BinaryType(), False),
            ]
        )
        keys = df.sparkSession.createDataFrame([(0, bytearray(ipad), bytearray(opad))], schema)
        return df.withColumn(_SLOT, F.lit(0)).join(F.broadcast(keys), _SLOT, "inner").drop(_SLOT)

    def __repr__(self) -> str:
        return "HmacKey(<redacted>)"


def detach(df: DataFrame) -> DataFrame:
    return df.drop(IPAD_COL, OPAD_COL)


def hmac_sha256_hex(message: Column) -> Column:
    """Lower-case hex HMAC-SHA-256 of the UTF-8 bytes of ``message``."""
    inner = F.unhex(F.sha2(F.concat(F.col(IPAD_COL), F.encode(message, "UTF-8")), 256))
    return F.lower(F.sha2(F.concat(F.col(OPAD_COL), inner), 256))
