"""Text from report files of mixed encodings.

Detection order (first that applies):

1. empty content: no encoding, empty text;
2. 7-bit bytes without an escape byte: ``ascii``;
3. an ISO-2022-KR designator (ESC ``$)C``): ``iso-2022-kr``;
4. a UTF-16 byte-order mark and a strict UTF-16 decode: ``utf-16``;
5. a strict UTF-8 decode: ``utf-8``;
6. a strict EUC-KR decode: ``euc-kr``, else a strict CP949 decode: ``cp949``;
7. anything else: ``utf-8`` with replacement characters.

Decoding runs in ``mapInPandas`` with the Python codecs (Spark's ``decode``
rejects the Korean legacy charsets without a session-wide legacy switch), one
Arrow batch at a time, and never raises.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ISO2022KR_DESIGNATOR = b"\x1b$)C"


def detect(content: bytes | None) -> tuple[str | None, str | None]:
    """``(encoding, text)`` of one file's bytes by the rules above."""
    if content is None:
        return None, None
    data = bytes(content)
    if not data:
        return None, ""
    if max(data) < 0x80 and b"\x1b" not in data:
        return "ascii", data.decode("ascii")
    if _ISO2022KR_DESIGNATOR in data:
        try:
            return "iso-2022-kr", data.decode("iso-2022-kr")
        except UnicodeDecodeError:
            pass
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        try:
            return "utf-16", data.decode("utf-16")
        except UnicodeDecodeError:
            pass
    for enc in ("utf-8", "euc-kr", "cp949"):
        try:
            return enc, data.decode(enc)
        except UnicodeDecodeError:
            continue
    return "utf-8", data.decode("utf-8", errors="replace")


def decode_files(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``path, encoding, text`` for every file row."""

    def run(batches):
        for pdf in batches:
            pairs = [detect(c) for c in pdf[content_col]]
            yield pd.DataFrame(
                {
                    "path": pdf[path_col],
                    "encoding": [p[0] for p in pairs],
                    "text": [p[1] for p in pairs],
                }
            )

    return files.select(path_col, content_col).mapInPandas(run, "path string, encoding string, text string")


def utf8_reports(files: DataFrame, suffix: str = ".txt", path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Non-empty files whose path ends in ``suffix`` as UTF-8 text, invalid
    bytes replaced by U+FFFD; line endings untouched.  Stays in the JVM."""
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    text = F.make_valid_utf8(F.col(content_col).cast("string"))
    return files.where(F.col(path_col).endswith(suffix) & (F.length(content_col) > 0)).select(
        path_col, name.alias("file_name"), text.alias("text")
    )
