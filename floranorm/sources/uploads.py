"""Raw uploaded checklist files: decode, split into lines, parse semicolon fields.

Each upload is one row holding the file's bytes. Decoding, line splitting and field
parsing are built-in expressions, so a file is parsed inside one task with no Python
and no driver round trip; only its lines are exploded into rows.

Rules: content is decoded by ``declared_encoding`` (``ISO-8859-1``, else UTF-8 with
invalid bytes replaced by U+FFFD) after dropping a leading UTF-8 byte-order mark. Lines
end at LF or CRLF and a final empty line is not a line. The first line is the header.
Fields are separated by ``;`` and may be double-quoted, with ``""`` for a quote and
``;`` allowed inside. An unquoted ``NA`` or empty field is null; quoted values are
literal. A data line whose field count differs from the header's is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "EFBBBF"
# One field, preceded by its separator: a quoted value that ends at a separator or the
# end of the line, or else any run of non-separator characters.
# The quantifiers are possessive: long values need no stack and no second attempt.
FIELD = r'(?s);("(?:[^"]++|"")*+"(?=;|$)|[^;]*+)'
QUOTED = r'(?s)^"(?:[^"]++|"")*+"$'


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), 1)


def unquote(raw: Column) -> Column:
    """Field text to value: quoted text literally, unquoted ``NA`` or empty as null."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.rlike(QUOTED), inner).when((raw == "NA") | (raw == ""), F.lit(None).cast("string")).otherwise(raw)


def decoded_text(uploads: DataFrame) -> DataFrame:
    """Add ``has_bom`` and ``text``: the content decoded by its declared encoding."""
    has_bom = F.hex(F.substring("content", 1, 3)) == F.lit(BOM)
    body = F.when(has_bom, F.expr("substr(content, 4)")).otherwise(F.col("content"))
    enc = F.upper(F.coalesce(F.col("declared_encoding"), F.lit("UTF-8")))
    text = F.when(enc.isin("ISO-8859-1", "LATIN1", "ISO8859-1"), F.decode(body, "ISO-8859-1")).otherwise(
        F.expr("make_valid_utf8(cast(_body as string))")
    )
    return uploads.withColumn("has_bom", has_bom).withColumn("_body", body).withColumn("text", text).drop("_body")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per data line (and one null line for a file without data lines).

    Columns: the upload's columns except ``content``, ``has_bom``, ``line_no``,
    ``header`` (unquoted names), ``fields`` (raw field text) and ``well_formed``.
    """
    dec = decoded_text(uploads)
    dec = dec.withColumn("_parts", F.split("text", "\n", -1))
    parts = F.col("_parts")
    parts = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = F.transform(parts, lambda x: F.regexp_replace(x, "\r$", ""))
    dec = dec.withColumn("_lines", lines)
    header = F.transform(_fields(F.try_element_at("_lines", F.lit(1))), unquote)
    data = F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))
    keep = [c for c in uploads.columns if c != "content"]
    # The header is taken first: computed beside the explode, it would copy all lines of a file into each of its rows.
    dec = dec.select(*keep, "has_bom", header.alias("header"), data.alias("_data"))
    exploded = dec.select(*keep, "has_bom", "header", F.posexplode_outer("_data").alias("_i", "line"))
    return exploded.select(
        *keep,
        "has_bom",
        (F.col("_i") + 1).cast("int").alias("line_no"),
        "header",
        "line",
        _fields(F.col("line")).alias("fields"),
    ).withColumn("well_formed", F.size("fields") == F.size("header"))


def field(name: str) -> Column:
    """Value of the header field ``name`` on a parsed line; null when the header lacks it."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(idx > 0, unquote(F.try_element_at(F.col("fields"), F.greatest(idx, F.lit(1)))))


def checklist_lines(parsed: DataFrame) -> DataFrame:
    """Well-formed data lines as records: id, species_name, cover, plot, notes."""
    good = parsed.filter(F.col("line_no").isNotNull() & F.col("well_formed"))
    return good.select(
        "upload_id",
        "checklist_id",
        "line_no",
        field("id").alias("id"),
        field("Species_name").alias("species_name"),
        field("cover").try_cast("double").alias("cover"),
        field("plot").alias("plot"),
        field("notes").alias("notes"),
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header's."""
    return parsed.filter(F.col("line_no").isNotNull() & ~F.col("well_formed")).select(
        "upload_id", "checklist_id", "line_no", "line", F.size("fields").alias("n_fields"), F.size("header").alias("n_header")
    )


def upload_report(parsed: DataFrame) -> DataFrame:
    """Per upload: data lines, good and bad lines, good lines without a name, BOM."""
    is_line = F.col("line_no").isNotNull()
    good = is_line & F.col("well_formed")
    return parsed.groupBy("upload_id").agg(
        F.count_if(is_line).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.count_if(is_line & ~F.col("well_formed")).alias("n_bad"),
        F.count_if(good & field("Species_name").isNull()).alias("n_null_names"),
        F.bool_or("has_bom").alias("has_bom"),
    )
