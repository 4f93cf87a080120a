"""Workbook (.xlsx) sources and sinks.

Reading: every workbook is one ``binaryFile`` row, parsed on an executor with
``zipfile`` and ``xml.etree`` (an .xlsx file is a zip of XML parts).  The
first sheet becomes one output row per sheet row: ``source_path``,
``source_file``, ``source_row`` and the row's cells as an array of
``(name, value)`` pairs named by the header row.  A file that cannot be parsed,
a binary ``.xls`` file among them, yields one error row instead of failing the
job.  The parsed cells are staged once, and the column names, their types and the
table are all read from there.  Files are the unit of parallelism, because a workbook cannot be split; the parser emits rows in
bounded chunks, so a large sheet never becomes one large Arrow batch.

Writing: rows are grouped by source and by a part number that bounds every
output file (and every group handed to Python) to ``max_rows`` rows, below
the sheet limit of 1,048,576 rows.  Each part is written from its executor
through ``pyarrow.fs`` (local paths, HDFS or object stores), to a temporary
name first and then renamed, so a retried task leaves one complete file.

Cell text is written whole, also beyond the 32,767 characters that desktop
spreadsheet programs display; the format itself has no such limit.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import posixpath
import re
import uuid
import zipfile
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinal import with_ordinal
from ..session import new_stage_path
from .files import filesystem, qualified

SHEET_ROW_LIMIT = 1_048_576
CELL_SCHEMA = (
    "source_path string, source_file string, source_row long, "
    "cells array<struct<name:string,value:string>>, error string"
)
MANIFEST_SCHEMA = "source string, part int, file_path string, n_rows long, saved boolean, error string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % _NS["m"]
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# Characters an XML parser would drop or rewrite: those XML 1.0 cannot hold,
# and CR, which parsers turn into LF.
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0d\x0e-\x1f￾￿]")

# Built-in number formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted text, escaped characters and bracketed parts of a number format, except elapsed times.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]', re.IGNORECASE)
_DATE_EPOCH = dt.datetime(1899, 12, 30)
# Cell styles of written workbooks: none, dates, and dates with a time.
_DATE_STYLE, _TIME_STYLE = 1, 2


# ------------------------------------------------------------------ reading


def _column_index(ref: str) -> int:
    """``"C12"`` -> 2 (zero-based column of a cell reference)."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    raise ValueError("first sheet has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_unescape(_text_of(si)) for si in root.findall("m:si", _NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[str]:
    """Numbers of the cell styles that show a date or a time."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    own = {
        int(f.get("numFmtId"))
        for f in root.findall("m:numFmts/m:numFmt", _NS)
        if re.search("[ymdhs]", _FORMAT_TEXT.sub("", f.get("formatCode", "").split(";")[0]), re.IGNORECASE)
    }
    dates = own | _DATE_FORMATS
    return {str(i) for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if int(xf.get("numFmtId", 0)) in dates}


def _starts_in_1904(zf: zipfile.ZipFile) -> bool:
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return properties is not None and properties.get("date1904") in ("1", "true")


def date_text(serial: str, from_1904: bool = False) -> str:
    """A date cell's day count as ``yyyy-MM-dd``, with ``HH:mm:ss`` where it has a time.

    Day 60 is a 29 February 1900 that never was, so earlier days are one later.  A count that is
    no date is left as it is.
    """
    try:
        days = float(serial) + (1462 if from_1904 else 0)
        at = _DATE_EPOCH + dt.timedelta(seconds=round((days + (days < 60)) * 86400))
    except (ValueError, OverflowError):
        return serial
    return at.strftime("%Y-%m-%d") if at.time() == dt.time() else at.strftime("%Y-%m-%d %H:%M:%S")


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find("m:is", _NS)
        return None if node is None else _unescape(_text_of(node))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return _unescape(v.text)


def sheet_rows(content: bytes):
    """Yield ``(sheet_row, [value or None, ...])`` for the first sheet.

    Sparse rows and cells are placed by their references; missing cells are
    None, and date cells are ISO dates.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared, dates, from_1904 = _shared_strings(zf), _date_styles(zf), _starts_in_1904(zf)
        with zf.open(_first_sheet_path(zf)) as fh:
            next_row = 1
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{_M}row":
                    continue
                row_no = int(elem.get("r") or next_row)
                next_row = row_no + 1
                values: list[str | None] = []
                for pos, c in enumerate(elem.findall("m:c", _NS)):
                    idx = _column_index(c.get("r")) if c.get("r") else pos
                    while len(values) <= idx:
                        values.append(None)
                    value = _cell_value(c, shared)
                    is_date = value is not None and c.get("s") in dates and c.get("t", "n") == "n"
                    values[idx] = date_text(value, from_1904) if is_date else value
                elem.clear()
                yield row_no, values


def _header_names(values: list[str | None]) -> list[str]:
    """Header cells as column names; blank or repeated names get a suffix."""
    names, seen = [], {}
    for i, v in enumerate(values):
        name = (v or "").strip() or f"column_{i + 1}"
        seen[name] = seen.get(name, 0) + 1
        names.append(name if seen[name] == 1 else f"{name}_{seen[name]}")
    return names


def _parse_files(chunk_rows: int):
    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                file_name = posixpath.basename(str(path))
                out: list[tuple] = []
                try:
                    header: list[str] | None = None
                    for row_no, values in sheet_rows(bytes(content)):
                        if header is None:
                            header = _header_names(values)
                            continue
                        while len(header) < len(values):
                            header.append(f"column_{len(header) + 1}")
                        if all(v is None for v in values):
                            continue
                        cells = [{"name": header[i], "value": v} for i, v in enumerate(values)]
                        out.append((path, file_name, row_no, cells, None))
                        if len(out) >= chunk_rows:
                            yield pd.DataFrame(out, columns=["source_path", "source_file", "source_row", "cells", "error"])
                            out = []
                except Exception as exc:  # an unreadable file is reported, not fatal
                    out.append((path, file_name, None, None, f"{type(exc).__name__}: {exc}"))
                if out:
                    yield pd.DataFrame(out, columns=["source_path", "source_file", "source_row", "cells", "error"])

    return run


def workbook_cells(
    spark: SparkSession,
    folder: str,
    name_pattern: str | None = None,
    recursive: bool = True,
    chunk_rows: int = 1_000,
) -> DataFrame:
    """Long-form rows of the first sheet of every ``.xlsx`` file below
    ``folder`` (``CELL_SCHEMA``); unreadable files, such as binary ``.xls``
    ones, give one row with ``error``.  The files are parsed once, and the rows staged.

    ``name_pattern`` is a regex the file name must match in full.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{xlsx,xls}")
        .option("recursiveFileLookup", recursive)
        .load(folder)
        .select("path", "content")
    )
    if name_pattern:
        files = files.where(F.regexp_extract(F.col("path"), r"([^/]*)$", 1).rlike(f"^(?:{name_pattern})$"))
    path = new_stage_path(spark, "workbook_cells")
    files.mapInPandas(_parse_files(chunk_rows), CELL_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def column_names(cells: DataFrame) -> list[str]:
    """Distinct column names in order of first appearance (file, position).

    Only one row per distinct name reaches the driver, so the list is bounded
    by the number of columns, not by the data.
    """
    named = cells.where(F.col("error").isNull()).select(
        "source_path", F.posexplode("cells").alias("pos", "cell")
    )
    first = named.groupBy(F.col("cell.name").alias("name")).agg(F.min(F.struct("source_path", "pos")).alias("at"))
    return [r["name"] for r in first.orderBy("at").collect()]


def widen(cells: DataFrame, names: list[str]) -> DataFrame:
    """One column per name (text), stacked by name; absent cells are null."""
    as_map = F.map_from_entries(
        F.transform("cells", lambda c: F.struct(c["name"], c["value"]))
    )
    return cells.where(F.col("error").isNull()).select(
        "source_file", "source_path", "source_row", *[as_map[n].alias(n) for n in names]
    )


def read_workbooks_as_text(
    spark: SparkSession, folder: str, name_pattern: str = r".*\.xlsx", recursive: bool = False
) -> DataFrame:
    """The first sheet of every workbook in ``folder`` whose name matches
    ``name_pattern``, every cell as text, stacked by column name with missing
    columns null.  No matching file is an error."""
    cells = workbook_cells(spark, folder, name_pattern, recursive)
    if cells.select("source_path").limit(1).count() == 0:
        raise FileNotFoundError(f"no workbook in {folder} matches {name_pattern!r}")
    return widen(cells, column_names(cells))


def _as_date(c: Column) -> Column:
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def _as_time(c: Column) -> Column:
    """Dates with a time; among them, midnight has none."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)).cast("timestamp_ntz") for f in ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")])


def _typed(df: DataFrame, names: list[str]) -> DataFrame:
    """Cast each text column to bigint, double, date or timestamp when every non-null
    value converts; otherwise it stays text.  A column where any value has a
    leading zero (``00123``) stays text, so zero-padded identifiers survive.
    One aggregate pass decides."""
    checks = []
    for n in names:
        c = F.col(f"`{n}`")
        checks += [
            F.count(c).alias(f"n|{n}"),
            F.count_if(c.rlike(r"^[+-]?0[0-9]")).alias(f"z|{n}"),
            F.count(c.try_cast("bigint")).alias(f"l|{n}"),
            F.count(c.try_cast("double")).alias(f"d|{n}"),
            F.count(_as_date(c)).alias(f"t|{n}"),
            F.count(_as_time(c)).alias(f"s|{n}"),
        ]
    if not checks:
        return df
    stats = df.agg(*checks).first()
    cols: dict[str, Column] = {}
    for n in names:
        total = stats[f"n|{n}"]
        c = F.col(f"`{n}`")
        if stats[f"z|{n}"]:
            continue  # a leading zero marks an identifier: keep the text
        if total and stats[f"l|{n}"] == total:
            cols[n] = c.try_cast("bigint")
        elif total and stats[f"d|{n}"] == total:
            cols[n] = c.try_cast("double")
        elif total and stats[f"t|{n}"] == total:
            cols[n] = _as_date(c)
        elif total and stats[f"s|{n}"] == total:
            cols[n] = _as_time(c)
    return df.withColumns(cols) if cols else df


def read_workbooks(spark: SparkSession, folder: str, typed: bool = True) -> DataFrame:
    """The first sheet of one workbook, or of every workbook below a folder,
    as one table with ``source_file``, ``source_path`` and ``source_row``.
    Columns are stacked by name; with ``typed`` each column is cast where
    all its values convert.  Unreadable files are left out; see
    :func:`unreadable_workbooks`."""
    cells = workbook_cells(spark, folder, recursive=True)
    names = column_names(cells)
    wide = widen(cells, names)
    return _typed(wide, names) if typed else wide


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """``source_path, error`` of every workbook that could not be parsed."""
    return workbook_cells(spark, folder).where(F.col("error").isNotNull()).select("source_path", "error")


# ------------------------------------------------------------------ writing


def _column_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _xml_text(v: str) -> str:
    # Characters XML 1.0 cannot hold are written in the spreadsheet's own
    # _xHHHH_ escape, which the reader above restores.
    v = v.replace("_x", "_x005F_x")
    v = _ILLEGAL_XML.sub(lambda m: "_x%04X_" % ord(m.group(0)), v)
    return escape(v)


def _cell_xml(ref: str, v) -> str:
    if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return f'<c r="{ref}"><v>{v}</v></c>'
    if isinstance(v, dt.date):
        at = v if isinstance(v, dt.datetime) else dt.datetime(v.year, v.month, v.day)
        days = (at.replace(tzinfo=None) - _DATE_EPOCH) / dt.timedelta(days=1)
        # Earlier days have no number in this calendar and stay text.
        if days > 60:
            style = _TIME_STYLE if isinstance(v, dt.datetime) else _DATE_STYLE
            return f'<c r="{ref}" s="{style}"><v>{days:.10f}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_xml_text(str(v))}</t></is></c>'


def workbook_bytes(columns: list[str], rows) -> bytes:
    """A minimal one-sheet .xlsx holding a header row and ``rows``.

    The sheet is held once, as UTF-8; a text buffer would take four bytes for each character.
    """
    letters = [_column_letters(i) for i in range(len(columns))]
    out = io.BytesIO()
    out.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>')
    out.write(f'<worksheet xmlns="{_NS["m"]}"><sheetData>'.encode())
    for n, row in enumerate(itertools.chain([columns], rows), start=1):
        cells = "".join(_cell_xml(f"{l}{n}", v) for l, v in zip(letters, row))
        out.write(f'<row r="{n}">{cells}</row>'.encode())
    out.write(b"</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(
            "[Content_Types].xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            '<Override PartName="/xl/styles.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
            "</Types>",
        )
        zf.writestr(
            "_rels/.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["rel"]}"><Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}"><sheets>'
            '<sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<Relationships xmlns="{_NS["rel"]}"><Relationship Id="rId1" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/><Relationship Id="rId2" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" '
            'Target="styles.xml"/></Relationships>',
        )
        zf.writestr(
            "xl/styles.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            f'<styleSheet xmlns="{_NS["m"]}"><fonts count="1"><font/></fonts>'
            '<fills count="1"><fill/></fills><borders count="1"><border/></borders>'
            '<cellStyleXfs count="1"><xf numFmtId="0"/></cellStyleXfs><cellXfs count="3"><xf numFmtId="0"/>'
            '<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", out.getbuffer())
    return buf.getvalue()


def output_name(source: str, prefix: str = "") -> str:
    """``<prefix>_<stem>.xlsx`` for a source path: a trailing ``_`` of the
    prefix is not doubled and ``.xls``/``.xlsx`` become ``.xlsx``."""
    base = posixpath.basename(source)
    stem = re.sub(r"\.xlsx?$", "", base, flags=re.IGNORECASE)
    p = prefix.rstrip("_")
    return f"{p}_{stem}.xlsx" if p else f"{stem}.xlsx"


def write_workbooks(
    df: DataFrame,
    source_col: str,
    order_col: str,
    out_dir: str,
    prefix: str = "",
    combined_name: str | None = None,
    max_rows: int = 100_000,
) -> DataFrame:
    """Write one workbook per source (keeping its relative folder), or with
    ``combined_name`` all rows into files of that name, in ``order_col``
    order.  A source with more than ``max_rows`` rows is split into numbered
    parts, so every file and every Python group is bounded.

    Returns the manifest (``MANIFEST_SCHEMA``): one row per file written or
    failed.  ``source_col`` and ``order_col`` are not written as cells.
    """
    if not 0 < max_rows < SHEET_ROW_LIMIT:
        raise ValueError("max_rows must be positive and below the sheet row limit")
    data_cols = [c for c in df.columns if c not in (source_col, order_col)]
    src = F.lit(combined_name) if combined_name else F.col(source_col)
    keyed = df.select(src.alias("__source"), F.col(order_col).alias("__order"), *data_cols)
    # A dense ordinal in (source, order) order, less each source's first
    # ordinal, is the row's rank in its source; parts are consecutive ranks.
    ranked = with_ordinal(keyed, ["__source", "__order"], "__ord")
    first = ranked.groupBy("__source").agg(F.min("__ord").alias("__first"))
    parts = ranked.join(first, "__source").withColumn(
        "__part", F.floor((F.col("__ord") - F.col("__first")) / F.lit(max_rows)).cast("int")
    ).drop("__first", "__ord")
    target = qualified(df.sparkSession, out_dir.rstrip("/"))
    schema = MANIFEST_SCHEMA

    def write(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        source, part = key
        name = output_name(str(source), prefix)
        rel_dir = "" if combined_name else posixpath.dirname(str(source)).lstrip("/")
        if part:
            name = name[: -len(".xlsx")] + f"_part{part + 1}.xlsx"
        path = posixpath.join(target, rel_dir, name) if rel_dir else posixpath.join(target, name)
        pdf = pdf.sort_values("__order", kind="stable")
        try:
            data = workbook_bytes(data_cols, pdf[data_cols].itertuples(index=False, name=None))
            fs, fpath = filesystem(path)
            fs.create_dir(posixpath.dirname(fpath), recursive=True)
            tmp = f"{fpath}.tmp-{uuid.uuid4().hex}"
            with fs.open_output_stream(tmp) as fh:
                fh.write(data)
            fs.move(tmp, fpath)
            row = (source, part, path, len(pdf), True, None)
        except Exception as exc:  # a failed file is reported in the manifest
            row = (source, part, path, len(pdf), False, f"{type(exc).__name__}: {exc}")
        return pd.DataFrame([row], columns=["source", "part", "file_path", "n_rows", "saved", "error"])

    return parts.groupBy("__source", "__part").applyInPandas(write, schema)


def manifest_totals(manifest: DataFrame) -> DataFrame:
    """Files saved and failed, and rows written."""
    return manifest.agg(
        F.count_if("saved").alias("n_saved"),
        F.count_if(~F.col("saved")).alias("n_failed"),
        F.sum(F.when(F.col("saved"), F.col("n_rows")).otherwise(0)).cast("long").alias("n_rows"),
    )

