"""Raw tab-separated review files.

The landing folder holds gzip files, one folder per category, each starting
with a header line that names its columns; files may order the columns
differently. Spark's CSV reader binds every file to one header, so the files
are read as text lines instead: each line is split on tabs, the header line
of each file is found by its content, and every data line takes its values
by name through its own file's header. A header may hold further columns and
any letter case; a file with lines but no header that names every field is an
error. The headers, one row per file, are broadcast after a size check, so the
lines themselves are not shuffled. Quotes are ordinary characters, an
empty field reads as NULL and folder names never become columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.joins import broadcast_if_small
from reviewlake.schemas import RAW_REVIEW_FIELDS
from reviewlake.session import shared_dir


# Scheme and authority of a file URI, such as ``file:`` or ``hdfs://namenode:8020``.
_URI_HEAD = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def qualified_path(spark: SparkSession, path: str) -> str:
    """The escaped path part of ``path`` once qualified by its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def _relative_to(path_col: str, root_path: str):
    """The part of each file URI below ``root_path``; URIs elsewhere are kept whole."""
    bare = F.regexp_replace(F.col(path_col), _URI_HEAD, "")
    prefix = root_path + "/"
    below = F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)) \
             .otherwise(F.col(path_col))
    # File URIs escape spaces and the like; a plus sign stands for itself.
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def read_raw_tsv(spark: SparkSession, root: str,
                 fields: Sequence[str] = RAW_REVIEW_FIELDS,
                 files: Sequence[str] | None = None) -> DataFrame:
    """Every data line of every file below ``root`` (any depth) as string columns.

    Returns ``fields`` plus ``source_file``, the file's path below ``root``.
    Repeated lines stay repeated; header lines and header-only files add nothing.
    With ``files`` (paths below ``root``) only those files are read.
    """
    root_path = qualified_path(spark, root)
    reader = spark.read.option("recursiveFileLookup", "true")
    if files is not None:
        if not files:
            return spark.createDataFrame([], ", ".join(f"`{f}` string" for f in [*fields, "source_file"]))
        source = reader.text([f"{root.rstrip('/')}/{f}" for f in files])
    else:
        source = reader.text(root)
    lines = source.select("value", F.col("_metadata.file_path").alias("_path"))
    return lines_to_fields(lines, root_path, fields)


def lines_to_fields(lines: DataFrame, root_path: str,
                    fields: Sequence[str] = RAW_REVIEW_FIELDS) -> DataFrame:
    """Text lines (``value`` and the file URI ``_path``) to named fields via each file's header.

    Every file must be wholly inside ``lines``, as in a scan or a file-stream micro-batch.
    """
    # Looking for one name first spares data lines the comparison of all names.
    split = lines.select(F.split("value", "\t", -1).alias("_fields"), "_path",
                         F.contains(F.lower("value"), F.lit(fields[0].lower())).alias("_named"))
    names = F.array(*[F.lit(f.lower()) for f in fields])
    lowered = F.transform("_fields", lambda name: F.lower(F.trim(name)))
    is_header = F.col("_named") & (F.size("_fields") >= len(fields)) & (F.size(F.array_except(names, lowered)) == 0)
    # Pinned, so that the lines are scanned once for headers and once for data.
    shared_dir(lines.sparkSession)
    headers = split.filter(is_header).groupBy("_path").agg(F.min(lowered).alias("_header")).checkpoint()
    data = split.filter(~is_header).join(broadcast_if_small(headers), "_path", "left")
    data = data.filter(F.when(F.col("_header").isNotNull(), True).otherwise(
        F.raise_error(F.concat(F.lit("no header with all review fields in "), "_path")).cast("boolean")))

    def field(name: str):
        value = F.get(F.col("_fields"), F.array_position(F.col("_header"), name.lower()) - 1)
        return F.when(value != "", value).alias(name)

    return data.select(*[field(f) for f in fields],
                       _relative_to("_path", root_path).alias("source_file"))


def raw_tsv_sql(spark: SparkSession, root: str,
                fields: Sequence[str] = RAW_REVIEW_FIELDS) -> str:
    """Spark SQL that reads the landing folder like :func:`read_raw_tsv`.

    Used as the body of a view: the folder is listed again each time the view
    is queried, so newly landed files are included. The headers, a row per file,
    go to every task, so that the lines stay where they are read.
    """
    prefix = qualified_path(spark, root) + "/"
    names = ", ".join(f"'{f.lower()}'" for f in fields)
    lowered = "transform(f, x -> lower(trim(x)))"
    is_header = f"size(array_except(array({names}), {lowered})) = 0"
    values = ",\n  ".join(
        f"CASE WHEN get(l.f, array_position(h.h, '{f.lower()}') - 1) <> '' "
        f"THEN get(l.f, array_position(h.h, '{f.lower()}') - 1) END AS `{f}`" for f in fields)
    return f"""
WITH lines AS (
  SELECT split(value, '\\t', -1) AS f, _metadata.file_path AS p FROM text.`{root}` WITH (recursiveFileLookup = true)),
headers AS (
  SELECT p, min({lowered}) AS h FROM lines WHERE {is_header} GROUP BY p)
SELECT /*+ BROADCAST(h) */
  {values},
  url_decode(replace(CASE WHEN startswith(regexp_replace(l.p, '{_URI_HEAD}', ''), '{prefix}')
       THEN substring(regexp_replace(l.p, '{_URI_HEAD}', ''), {len(prefix) + 1}) ELSE l.p END, '+', '%2B'))
    AS source_file
FROM lines l LEFT JOIN headers h ON l.p = h.p
WHERE NOT ({is_header.replace('(f,', '(l.f,')})
  AND (h.h IS NOT NULL OR CAST(raise_error('no header with all review fields in ' || l.p) AS BOOLEAN))
"""
