"""Result export archives to one typed raw results table.

The archives arrive as a table of text lines: (archive_name, member_name,
line_no, line).  Per archive the job picks the CSV member whose base name holds
a marker (``entries`` by default; the smallest member name when several do),
reads its line 1 as the header and every later line as one record, binds fields
to columns by header name (never by position), turns missing-value tokens into
nulls and casts numeric columns with ``try_cast``.

Everything runs as DataFrame operations: the member choice and the headers are
small per-archive aggregates joined back to the lines, and each line is parsed
with ``from_csv`` (double-quote quoting, a doubled quote being literal).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.functions.lookups import MISSING_TOKENS
from ironlog.schema import RAW_COLUMNS

DEFAULT_MARKER = "entries"
# Bits of row_id left for the line number; the archive's rank takes the rest.
LINE_BITS = 32


def marker_members(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """(archive_name, member_name) of the chosen CSV member of each archive."""
    base = F.regexp_extract(F.col("member_name"), r"([^/]*)$", 1)
    candidates = (lines.select("archive_name", "member_name").distinct()
                  .where(F.col("member_name").endswith(".csv") & base.contains(marker)))
    return candidates.groupBy("archive_name").agg(F.min("member_name").alias("member_name"))


def archives_without_marker(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Archives with no CSV member whose base name holds the marker."""
    names = lines.select("archive_name").distinct()
    return names.join(marker_members(lines, marker), "archive_name", "left_anti")


def _strip_cr(c):
    return F.regexp_replace(c, r"\r\z", "")


def csv_width(lines: DataFrame) -> int:
    """An upper bound on the number of fields of any given CSV line (commas inside
    quotes only raise it), from one aggregate."""
    row = lines.agg(F.max(F.size(F.split(F.col("line"), ",", -1))).alias("w")).first()
    return int(row["w"] or 1)


def split_fields(lines: DataFrame, width: int, line_breaks: bool = False) -> DataFrame:
    """(archive_name, member_name, line_no, fields): each CSV line as up to ``width`` texts.

    With ``line_breaks``, a line may be a record with line breaks inside quotes.

    A line is parsed once: ``from_csv`` runs inside a generator (``inline`` of a
    one-element array), which Catalyst does not copy into every column read from it."""
    names = [f"f{i}" for i in range(width)]
    keep = ["archive_name", "member_name", "line_no"]
    parsed = lines.select(*keep, F.inline(F.array(F.from_csv(
        _strip_cr(F.col("line")), ", ".join(f"{n} string" for n in names),
        {"escape": '"', "quote": '"', "mode": "PERMISSIVE",
         "multiLine": str(line_breaks).lower()}))))
    return parsed.select(*keep, F.inline(F.array(F.struct(F.array(*names).alias("fields")))))


def bind_fields(split: DataFrame, chosen: DataFrame, other_columns: list[str] = (),
                headers: DataFrame | None = None) -> DataFrame:
    """Typed raw rows (archive_name, member_name, line_no, the raw columns) of the
    chosen members, and ``other_columns`` of their headers as they are.

    The place of every raw column in a member's header (line 1) is looked up once
    per member; a record then only picks fields by place.  ``headers`` are the split
    headers, if they are at hand; otherwise they are looked for in ``split``.  What is known of
    a member is broadcast, one row for each, so that records are not shuffled."""
    picked = split.join(F.broadcast(chosen), ["archive_name", "member_name"], "left_semi")
    headers = (picked if headers is None else headers).where(F.col("line_no") == 1).select("archive_name", "member_name", *[
        F.array_position("fields", F.lit(name)).cast("int").alias(f"_p_{name}")
        for name in [*(n for n, _ in RAW_COLUMNS), *other_columns]])
    records = picked.where(F.col("line_no") > 1).join(F.broadcast(headers), ["archive_name", "member_name"])

    def field(name: str) -> Column:
        place = F.col(f"`_p_{name}`")
        return F.get("fields", F.when(place > 0, place - 1))

    cols = [field(name).alias(name) for name in other_columns]
    for name, typ in RAW_COLUMNS:
        raw = field(name)
        value = F.when(~raw.isin(*MISSING_TOKENS), raw)
        if typ == "double":
            value = value.try_cast("double")
        cols.append(value.alias(name))
    return records.select("archive_name", "member_name", "line_no", *cols)


def parse_member_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Typed raw rows of the chosen members of a table of archive lines."""
    picked = lines.join(chosen, ["archive_name", "member_name"], "left_semi")
    return bind_fields(split_fields(picked, csv_width(picked.where("line_no = 1"))), chosen)


def with_source_row_id(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """A unique row_id in source order: the archive's rank by name in the high
    bits and the line number in the low bits.  The ranking window runs over the
    archive list only (one row per archive), which is broadcast."""
    from pyspark.sql import Window
    ranks = chosen.select("archive_name", F.row_number().over(
        Window.orderBy("archive_name")).cast("bigint").alias("_archive_rank"))
    out = parsed.join(F.broadcast(ranks), "archive_name")
    return out.withColumn("row_id", F.shiftleft(F.col("_archive_rank"), LINE_BITS)
                          + F.col("line_no")).drop("_archive_rank")


def ingest_archive_lines(lines: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """The typed raw table of every archive: row_id, archive_name, line_no and the
    35 raw columns."""
    chosen = marker_members(lines, marker)
    parsed = parse_member_lines(lines, chosen)
    out = with_source_row_id(parsed, chosen)
    return out.select("row_id", "archive_name", "line_no", *[n for n, _ in RAW_COLUMNS])


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet unless a table already exists at ``path``.

    Returns True when it wrote.  An existing table is left untouched and the
    work is skipped (Spark's ``ignore`` save mode does not run the plan)."""
    existed = table_exists(df.sparkSession, path)
    df.write.mode("ignore").parquet(path)
    return not existed


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be read at ``path``."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


ARCHIVE_LINES_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"


def archive_name(path: str, root: str) -> str:
    """An archive's path below ``root``, so that equal file names in different
    folders stay apart; the file name if ``root`` is a pattern or the file itself."""
    folder = root.partition(":")[2] if "://" in root or root.startswith("file:") else root
    below = path.partition("/" + folder.strip("/") + "/")[2]
    return below or path.rsplit("/", 1)[-1]


def _zip_lines(batches, root):
    """Arrow batches of (path, content) to batches of archive lines.  Archives are
    taken one at a time and their members line by line.  A member that is not a CSV
    file is only listed, by an empty line 0: it may hold anything, images included."""
    import io
    import zipfile

    import pyarrow as pa

    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            name = archive_name(path, root)
            with zipfile.ZipFile(io.BytesIO(batch.column("content")[i].as_py())) as zf:
                for member in sorted(zf.namelist()):
                    if member.endswith("/"):
                        continue
                    if not member.endswith(".csv"):
                        yield pa.RecordBatch.from_pydict({
                            "archive_name": [name], "member_name": [member], "line_no": [0],
                            "line": [""]})
                        continue
                    rows = {"archive_name": [], "member_name": [], "line_no": [], "line": []}
                    with zf.open(member) as fh:
                        for no, raw in enumerate(io.TextIOWrapper(fh, encoding="utf-8",
                                                                  newline="\n"), start=1):
                            rows["archive_name"].append(name)
                            rows["member_name"].append(member)
                            rows["line_no"].append(no)
                            rows["line"].append(raw[:-1] if raw.endswith("\n") else raw)
                            if len(rows["line"]) >= 10000:
                                yield pa.RecordBatch.from_pydict(rows)
                                rows = {k: [] for k in rows}
                    if rows["line"]:
                        yield pa.RecordBatch.from_pydict(rows)


def read_archive_lines(spark: SparkSession, path: str, glob: str = "*.zip",
                       only: list[str] | None = None) -> DataFrame:
    """The lines of every ZIP archive under ``path`` as (archive_name,
    member_name, line_no, line): the table ``ingest_archive_lines`` reads.  ``only``
    names the files to read, if not all.

    Archives are listed with the ``binaryFile`` source, one archive per task,
    and unpacked by an Arrow-batched ``mapInArrow`` (the only Python step);
    a member's carriage returns are kept for the ingest to strip."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True).load(only or path).select("path", "content"))
    return files.mapInArrow(lambda batches: _zip_lines(batches, path), ARCHIVE_LINES_SCHEMA)
