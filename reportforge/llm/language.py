"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each language's dictionary is
raw text of that language; a document gets the language whose dictionary gives the fewest
bytes, and is rejected when the runner-up is nearly as good.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .corpus import add_columns

UNDETERMINED = "und"
#: Blanks every ASCII byte that is not a small letter.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letters(text: str) -> bytes:
    """Lower-case words without digits and ASCII punctuation, which tell no language."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def train_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    documents: int = 200,
    excerpt_chars: int = 1000,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Raw dictionaries, the most frequent language first, from a bounded sample of labelled documents.

    Up to ``documents`` different excerpts of each language, chosen by their hash, have up to
    ``excerpt_chars`` characters each.  A hash of the text also chooses where its excerpt starts,
    since many texts can begin alike.  Rows without a text or label teach nothing.
    """
    first = lambda *groups: F.row_number().over(Window.partitionBy("lang", *groups).orderBy(F.xxhash64("sample"), "sample"))
    known = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull())
    starts = F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(text), starts).cast("int") + 1
    excerpts = (
        known.select(F.col(lang).alias("lang"), F.substring(text, start, F.lit(excerpt_chars)).alias("sample"))
        .where(F.col("sample").rlike(r"\p{L}"))
        .distinct()
        # Groups by hash keep the samples of a frequent language from meeting in one task.
        .withColumn("group", F.pmod(F.xxhash64("sample", F.lit("group")), F.lit(1000)))
        .withColumn("rank", first("group"))
        .where(F.col("rank") <= documents)
        .withColumn("rank", first())
        .where(F.col("rank") <= documents)
        .groupBy("lang")
        .agg(F.array_join(F.array_sort(F.collect_list("sample")), "\n").alias("words"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(excerpts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    frequency = {r["lang"]: r["count"] for r in known.groupBy(F.col(lang).alias("lang")).count().collect()}
    excerpts.sort(key=lambda r: (-frequency[r["lang"]], r["lang"]))
    return {r["lang"]: letters(r["words"]) for r in excerpts}


def identify(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    keep: list[str] | None = None,
    min_margin: float = 0.002,
    block_bytes: int = 8192,
    level: int = 3,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to each document.

    The words of whole texts are compressed in blocks of ``block_bytes``, each on its own, so that a long
    text leans on the dictionaries to its end.  The margin is the share of bytes that the
    best dictionary saves over the next; ``score`` is margin / (margin + ``min_margin``), and
    a document is accepted from ``min_margin`` (score 0.5) on.  Ties go to the
    more frequent language.  A text that is null or has no letter is ``und`` with score 0 and not accepted;
    so is every text when there are no dictionaries.
    """
    fields = "lang_pred string, score double, accepted boolean"

    def worker():
        coders = []
        for lang, words in dictionaries.items():
            known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=level)
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            coders.append((lang, zstandard.ZstdCompressor(level=level, dict_data=known, **options).compress))

        def classify(value: str | None) -> tuple[str, float, bool]:
            if not coders or not value or not any(map(str.isalpha, value)):
                return UNDETERMINED, 0.0, False
            data = letters(value) or b" "
            blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
            sizes = sorted((sum(len(code(b)) for b in blocks), i) for i, (_, code) in enumerate(coders))
            best, second = sizes[0][0], sizes[min(1, len(sizes) - 1)][0]
            margin = (second - best) / second if len(sizes) > 1 else 1.0
            return coders[sizes[0][1]][0], margin / (margin + min_margin), margin >= min_margin

        def identify_batch(texts: pa.Array) -> list[pa.Array]:
            rows = [classify(t.as_py()) for t in texts]
            lang, score, accepted = zip(*rows, strict=True) if rows else ((), (), ())
            return [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())]

        return identify_batch

    return add_columns(docs, text, fields, worker, keep)
