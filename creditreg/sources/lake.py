"""Reading published lakes from their raw file bytes.

A lake is a set of files ``<root>/<area>/<YYYY-MM-DD>.csv``.  The jobs take
it as a *file table* with one row per file: ``root, area, file_name, content,
modified_at`` - either the ``lake_files`` table or a listing of a real folder
(``list_lake_folder``).  Working from raw bytes lets the audit see what
Spark's CSV reader would hide: blank lines, byte-order marks, invalid UTF-8
and zero-byte files.

Parsing is per file and per line with built-in expressions (split, regex
extraction, ``try_to_date``), so it runs inside whole-stage code generation
and scales with the number and size of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.functions import csvtext as C
from creditreg.functions.dates import file_name_date, row_date
from creditreg.schemas import AREA_COLUMNS, AREAS, DATE_COLUMNS, LAKE_ROW_COLUMNS

FILE_TABLE_COLUMNS = ["root", "area", "file_name", "content", "modified_at"]


def dated_files(files: DataFrame) -> DataFrame:
    """Files whose name is '*.csv' with a real date prefix, with their parse state.

    Adds file_date, size_bytes, readable (non-empty and valid UTF-8), text and
    lines (without a trailing empty line).
    """
    df = files.withColumn("file_date", file_name_date(F.col("file_name"))).where(F.col("file_date").isNotNull())
    return (df.withColumn("size_bytes", F.octet_length("content").cast("bigint"))
            .withColumn("readable", (F.col("size_bytes") > 0) & C.is_utf8(F.col("content")))
            .withColumn("text", F.when(F.col("readable"), C.decode_text(F.col("content"))))
            .withColumn("lines", C.text_lines(F.col("text"))))


def file_records(files: DataFrame) -> DataFrame:
    """Data records (lines after the header) of readable dated files.

    Columns: root, area, file_name, file_date, line_no (2 = first data line),
    line, fields (unquoted values; empty for a blank line).
    """
    df = dated_files(files).where(F.col("readable"))
    rec = df.select("root", "area", "file_name", "file_date",
                    F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))))
                    .alias("pos", "line"))
    return (rec.withColumn("line_no", (F.col("pos") + 2).cast("int")).drop("pos")
            .withColumn("fields", C.csv_fields(F.col("line"))))


def _typed_area_rows(records: DataFrame, area: str) -> DataFrame:
    cols = AREA_COLUMNS[area]
    out = records
    for i, name in enumerate(cols):
        raw = F.try_element_at("fields", F.lit(i + 1))
        raw = F.when(raw != F.lit(""), raw)
        if name in DATE_COLUMNS:
            out = out.withColumn("_raw_" + name, raw).withColumn(name, row_date(raw))
        else:
            out = out.withColumn(name, raw)
    bad_date = F.lit(False)
    for name in cols:
        if name in DATE_COLUMNS:
            bad_date = bad_date | (F.col("_raw_" + name).isNotNull() & F.col(name).isNull())
    return out.withColumn("_bad_date", bad_date).withColumn("_width_ok", F.size("fields") == len(cols))


def typed_rows_from_records(records: DataFrame, area: str) -> DataFrame:
    """Lenient typed rows of one area from already parsed records."""
    rows = _typed_area_rows(records.where((F.col("area") == area) & (F.col("line") != F.lit(""))), area)
    return _select_lake_columns(rows.where(F.col("_width_ok") & ~F.col("_bad_date")), area)


def _select_lake_columns(rows: DataFrame, area: str) -> DataFrame:
    select = []
    for c in LAKE_ROW_COLUMNS:
        if c in ("root", "file_name", "file_date") or c in AREA_COLUMNS[area]:
            select.append(F.col(c))
        else:
            select.append(F.lit(None).cast("date" if c in DATE_COLUMNS else "string").alias(c))
    return rows.select(*select)


def load_area_rows(files: DataFrame, area: str, before=None, strict: bool = False) -> DataFrame:
    """Typed rows of one area across every root, mapped by column position.

    Header skipped, blank lines skipped, an empty field is null, dates accept
    1- or 2-digit month and day.  ``before`` keeps files dated strictly before
    it (pruned on the file name, before any content is parsed).  Lenient mode
    drops unreadable files, rows of another width and rows with an
    unparseable date; strict mode fails the job on the first of those.
    """
    f = files.where(F.col("area") == area)
    if before is not None:
        f = f.where(file_name_date(F.col("file_name")) < F.lit(before).cast("date"))
    if strict:
        checked = dated_files(f).withColumn("_chk", F.when(
            ~F.col("readable"),
            F.raise_error(F.concat(F.lit("unreadable lake file: "), F.col("root"), F.lit("/"),
                                   F.col("area"), F.lit("/"), F.col("file_name")))))
        f = checked.where(F.col("_chk").isNull()).select(*[c for c in files.columns])
    rows = _typed_area_rows(file_records(f).where(F.col("line") != F.lit("")), area)
    if strict:
        problem = F.when(~F.col("_width_ok"), F.lit("wrong field count")).when(F.col("_bad_date"),
                                                                              F.lit("unparseable date"))
        rows = rows.withColumn("_chk", F.when(problem.isNotNull(), F.raise_error(F.concat(
            problem, F.lit(" in "), F.col("root"), F.lit("/"), F.col("area"), F.lit("/"), F.col("file_name"),
            F.lit(" line "), F.col("line_no").cast("string"))))).where(F.col("_chk").isNull())
    else:
        rows = rows.where(F.col("_width_ok") & ~F.col("_bad_date"))
    return _select_lake_columns(rows, area)


def file_inventory(files: DataFrame) -> DataFrame:
    """One row per readable dated file: date, data rows, MD5, emptiness, size."""
    df = dated_files(files).where(F.col("readable"))
    data_rows = F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint")
    return df.select("root", "area", "file_name", "file_date", data_rows.alias("data_rows"),
                     F.md5("content").alias("md5"), (data_rows == 0).alias("is_empty"), "size_bytes")


def list_lake_folder(spark: SparkSession, root_path: str, root_name: str | None = None,
                     areas=AREAS) -> DataFrame:
    """File table of a lake folder: every file directly inside each area folder.

    Content comes from the ``binaryFile`` source; names that source skips
    (zero-byte files, names starting with '_' or '.') are picked up from a
    Hadoop listing of the area folders, so the audit still sees them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root_path)
    fs = base.getFileSystem(conf)
    listed = []
    for area in areas:
        p = jvm.org.apache.hadoop.fs.Path(base, area)
        if not fs.exists(p):
            continue
        statuses = list(fs.listStatus(p))
        names = {st.getPath().getName() for st in statuses}
        for st in statuses:
            n = st.getPath().getName()
            # Skip the checksum sidecars ('.<name>.crc') a local Hadoop file system keeps.
            if st.isFile() and not (n.startswith(".") and n.endswith(".crc") and n[1:-4] in names):
                listed.append((area, n, int(st.getLen()), st.getPath().toString()))
    name = root_name or root_path
    listing = spark.createDataFrame(listed, "area string, file_name string, length bigint, path string")
    content = (spark.read.format("binaryFile").option("ignoreCorruptFiles", "false")
               .load([f"{root_path.rstrip('/')}/{a}" for a in areas if any(x[0] == a for x in listed)])
               .select("path", "content", F.col("modificationTime").alias("modified_at"))
               if listed else None)
    if content is None:
        return spark.createDataFrame([], "root string, area string, file_name string, content binary, "
                                         "modified_at timestamp")
    return (listing.join(content, "path", "left")
            .select(F.lit(name).alias("root"), "area", "file_name",
                    F.coalesce("content", F.lit(b"").cast("binary")).alias("content"),
                    F.coalesce("modified_at", F.current_timestamp()).alias("modified_at")))
