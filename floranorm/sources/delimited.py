"""Delimited text: checklists in, enriched checklists out.

``read_checklist`` reads a user's delimited checklist with Spark's CSV reader.

``write_checklist`` and ``read_exported_csv`` are a matched pair for exports that must
read back to exactly the written values. Spark's CSV reader cannot tell the text ``NA``
from a null written as ``NA``, so the writer quotes every text value and writes nulls
as a bare ``NA``, and the reader honours the difference. Text may hold commas, quotes,
tabs, carriage returns and newlines; numbers are written in a form that casts back to
the same value and timestamps to the microsecond with their UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA = "NA"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Lines of one exported file, about.
LINES_PER_FILE = 1_000_000

#: Most rows in one file of an export that isn't split by group.
ROWS_PER_FILE = 100_000


def read_checklist(
    spark: SparkSession,
    path: str,
    sep: str = ";",
    encoding: str = "UTF-8",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a delimited checklist with a header; ``NA`` and blank fields are null."""
    reader = spark.read.options(
        sep=sep, encoding=encoding, header=True, nullValue=NA, escape='"', multiLine=True, mode="PERMISSIVE"
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def quote(c: Column) -> Column:
    """Text in double quotes, with those inside doubled."""
    return F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))


def _format_field(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.StringType):
        text = quote(c)
    elif isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, TIMESTAMP_FORMAT)
    elif isinstance(dt, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dt, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dt, T.NumericType):
        text = c.cast("string")
    else:
        text = quote(F.to_json(c))
    return F.coalesce(text, F.lit(NA))


def csv_header(names: list[str]) -> str:
    """Header line of an export with these columns."""
    return ",".join('"' + name.replace('"', '""') + '"' for name in names)


def csv_line(schema: T.StructType) -> Column:
    """One row as a line of an export."""
    return F.concat_ws(",", *[_format_field(f) for f in schema.fields])


def write_grouped_lines(lines: DataFrame, headers: DataFrame, path: str, group: str) -> None:
    """Write text lines to one folder ``<group>=<value>`` per group, a header first in every file.

    ``lines`` has ``group`` and ``value``, ``headers`` one row per group with ``group`` and ``header``; a group without
    lines gets a file with its header only. A large group is dealt out to several files, each of
    them written by another task, and small groups share tasks.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = lines.groupBy(group).agg(F.count(F.lit(1)).alias("_lines"))
    wanted = F.ceil(F.coalesce("_lines", F.lit(0)) / LINES_PER_FILE)
    files = headers.join(counts, group, "left").withColumn("_files", F.least(F.greatest(wanted, F.lit(1)), F.lit(tasks)).cast("int"))
    home = F.pmod(F.xxhash64(group), F.lit(tasks)).cast("int")
    first = files.select(
        group, F.col("header").alias("value"), F.lit(0).alias("_place"), F.explode(F.sequence(F.lit(0), F.col("_files") - 1)).alias("_file")
    )
    rest = lines.join(files.select(group, "_files"), group).select(
        group, "value", F.lit(1).alias("_place"), F.pmod(F.xxhash64("value"), F.col("_files")).cast("int").alias("_file")
    )
    (
        first.unionByName(rest)
        .repartitionById(tasks, home + F.col("_file"))
        .sortWithinPartitions(group, "_place")
        .select(group, "value")
        .write.mode("overwrite")
        .partitionBy(group)
        .option("lineSep", "\n")
        .text(path)
    )


def write_checklist(
    df: DataFrame, path: str, partition_by: str | None = None, groups: DataFrame | None = None, lines_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``df`` as comma-separated UTF-8 text, a header in every file, nulls as ``NA``.

    No file has more than ``lines_per_file`` rows, since a file is read back by one task. Without rows there is one file with the header. With ``partition_by``, one folder
    ``<col>=<value>`` per value, all in one job: for each value in ``groups``, or else in ``df``.
    """
    data = df if partition_by is None else df.drop(partition_by)
    header, line = csv_header(data.columns), csv_line(data.schema)
    if partition_by is not None:
        known = (df if groups is None else groups).select(partition_by).where(F.col(partition_by).isNotNull()).distinct()
        write_grouped_lines(df.select(partition_by, line.alias("value")), known.withColumn("header", F.lit(header)), path, partition_by)
        return
    # The low 33 bits of this id number the rows of a task, which begins a new file after so many of them.
    is_first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % lines_per_file == 0
    value = F.when(is_first, F.concat(F.lit(header + "\n"), "value")).otherwise(F.col("value"))
    writer = df.select(line.alias("value")).select(value.alias("value")).write.mode("overwrite")
    writer.option("lineSep", "\n").option("maxRecordsPerFile", lines_per_file).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([(header,)], "value string").write.mode("append").option("lineSep", "\n").text(path)


def _field_text(raw: Column) -> Column:
    """Text of a field as it stands in the file: without its quotes, a bare ``NA`` as null."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw == NA, F.lit(None).cast("string")).when(raw.startswith('"'), inner).otherwise(raw)


def _parse_field(text: Column, field: T.StructField) -> Column:
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return text
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.to_timestamp(text, TIMESTAMP_FORMAT).cast(dt)
    if isinstance(dt, T.BooleanType):
        return F.when(text == "TRUE", True).when(text == "FALSE", False)
    if isinstance(dt, T.DateType):
        return F.to_date(text, "yyyy-MM-dd")
    if isinstance(dt, T.NumericType):
        return text.cast(dt)
    return F.from_json(text, dt)


FIELD = r'(?s),("(?:[^"]++|"")*+"|[^,"]*+)'


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read files written by ``write_checklist`` back to the written values.

    Physical lines are joined into records where a quoted value spans lines (an odd
    number of quotes before a line means it continues a record). The first record of
    each file is its header and maps fields to ``schema`` by name. Folders named
    ``<col>=<value>`` below ``path`` become columns, as with Spark's file sources.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .withColumn("_file", F.input_file_name())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    part_cols = [c for c in lines.columns if c not in ("value", "_file", "_pos")]
    quotes = F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("_file").orderBy("_pos")
    before = F.coalesce(F.sum(quotes).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (before % 2 == 0).cast("int")
    numbered = lines.withColumn("_start", starts).withColumn("_rec", F.sum("_start").over(in_file))
    # Most records are one line; only lines of the others are gathered.
    alone = (F.col("_start") == 1) & (quotes % 2 == 0)
    gathered = numbered.where(~alone).groupBy("_file", "_rec", *part_cols).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "value"))), lambda x: x["value"]), "\n"
        ).alias("record")
    )
    records = numbered.where(alone).select("_file", "_rec", *part_cols, F.col("value").alias("record")).unionByName(gathered)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD), 1)
    records = records.withColumn("_fields", fields)
    headers = records.filter(F.col("_rec") == 1).select(
        "_file", F.transform("_fields", lambda h: F.replace(F.substring(h, F.lit(2), F.length(h) - 2), F.lit('""'), F.lit('"'))).alias("_header")
    )
    body = records.filter(F.col("_rec") > 1).join(headers, "_file")
    # One step for all fields keeps the code that Spark generates for a row short enough to be compiled.
    body = body.withColumn("_texts", F.transform("_fields", _field_text))
    cols = []
    for field in schema.fields:
        if field.name in part_cols:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        idx = F.array_position(F.col("_header"), F.lit(field.name)).cast("int")
        text = F.when(idx > 0, F.try_element_at(F.col("_texts"), F.greatest(idx, F.lit(1))))
        cols.append(_parse_field(text, field).alias(field.name))
    return body.select(*cols)
