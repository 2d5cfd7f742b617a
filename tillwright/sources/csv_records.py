"""Parse CSV files with headers into records, preserving values exactly as written.

Spark's CSV reader can split a file across tasks or allow quoted line breaks, but not both. In
multiline mode it also expects uniform line endings and lets an unclosed quote consume the rest of
the file. This module instead reads files as plain text lines in parallel, then reassembles each
multiline record from the line that opens a quote through the line that closes it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.joins import join_skewed
from tillwright.sources.scratch import materialize

# RFC 4180, except that an unquoted field may contain quotes after its first character.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,\r\n]*+)'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_STARTS_IN_QUOTES_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines, assigning an ``id`` that is sequential within each ``file`` and ``split``.

    ``turn`` flags quote boundaries: lines that open or close a multiline quoted value.
    """
    text = F.col("value")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    is_boundary = (quote_count % 2 == 1) & (
        text.rlike(_ENDS_IN_QUOTES_PATTERN) | text.rlike(_STARTS_IN_QUOTES_PATTERN)
    )
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        text.alias("text"),
        is_boundary.alias("turn"),
    )


def _is_blank() -> Column:
    return F.col("text").isin("", "\r")


def _parse_fields(records: DataFrame) -> DataFrame:
    """Parse each record's ``text`` into a ``fields`` array, or null if its quoting is malformed."""
    text, tokens = F.col("text"), F.col("pieces")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    is_plain = ~text.contains('"') & ~text.contains("\r")
    matches = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.when(is_plain, F.split(text, ",")).when(
        F.array_join(tokens, ",") == text, F.transform(tokens, unquote)
    )
    tokenized = records.withColumn("text", stripped).withColumn(
        "pieces", F.when(~is_plain, matches)
    )
    return tokenized.withColumn("fields", fields).drop("pieces")


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each split's ID-to-line offset (``shift``), prior quote boundary count and header."""
    non_blank_id = F.when(~_is_blank(), F.col("id"))
    split_stats = lines.groupBy("file", "split").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("lines"),
        F.count_if("turn").alias("turns"),
        F.min(non_blank_id).alias("id"),
    )
    # Safe to broadcast: one ID per split is less than Spark already holds to plan the scan.
    first_line_texts = lines.join(F.broadcast(split_stats.select("id")), "id").select(
        "id", "text"
    )
    first_lines = split_stats.join(first_line_texts, "id", "left")
    running_window = Window.partitionBy("file").orderBy("split")
    file_window = Window.partitionBy("file")
    line_offset = (
        F.sum("lines").over(running_window) - F.col("lines") + 1 - F.col("first_id")
    )
    line_number = F.col("id") + F.col("shift")
    splits = first_lines.withColumn("shift", line_offset).select(
        *("file", "split", "shift", "turns"),
        (F.sum("turns").over(running_window) - F.col("turns")).alias("turns_before"),
        F.min(line_number).over(file_window).alias("header_line"),
        F.ltrim(F.min_by("text", line_number).over(file_window), F.lit("\ufeff")).alias(
            "text"
        ),
    )
    return _parse_fields(splits).drop("text").withColumnRenamed("fields", "header")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Pair each file's quote boundaries in order and merge each pair's line range into one record."""
    rank_in_split = F.row_number().over(
        Window.partitionBy("file", "split").orderBy("line")
    )
    boundaries = lines.filter("turn").withColumn(
        "pair", F.ceil((F.col("turns_before") + rank_in_split) / 2)
    )
    spans = boundaries.groupBy("file", "pair").agg(
        F.sequence(F.min("line"), F.max("line")).alias("all")
    )
    span_lines = materialize(
        spans.select("file", "pair", F.explode("all").alias("line")), "csv-spans"
    )
    tagged = lines.join(span_lines, ["file", "line"], "left")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line", "text"))).text, "\n"
    )
    merged = tagged.filter("pair IS NOT NULL").groupBy(
        "file", "width", "header_line", "pair"
    )
    merged = merged.agg(F.min("line").alias("line"), text.alias("text"))
    return tagged.filter("pair IS NULL").select(merged.columns).unionByName(merged)


class CsvRecords:
    """Parsed records of a CSV file or folder. Files are read once, into a scratch table of lines.

    ``headers`` contains the ``header`` of each ``file``, or null if its quoting is malformed.
    ``records`` contains each data record's ``file``, starting ``line``, ``fields`` and ``fault``,
    one of ``open_quote``, ``bad_quoting``, ``surplus_field``, ``missing_field`` or null. Outside
    quotes, LF and CRLF both end a record, a bare CR is bad quoting, and empty lines are skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Lines are mostly IDs and digits, which the default codec compresses poorly.
        lines = materialize(
            _read_lines(spark, str(path)), "csv-lines", compression="zstd"
        )
        splits = materialize(_compute_split_metadata(lines), "csv-splits")
        split_metadata = splits.withColumn("width", F.array_size("header")).drop(
            "header"
        )
        lines = join_skewed(lines, split_metadata, ["file", "split"])
        lines = lines.withColumn("line", F.col("id") + F.col("shift"))
        raw_records = (
            lines
            if splits.filter("turns > 0").isEmpty()
            else _merge_multiline_records(lines)
        )
        fields = F.col("fields")
        expected_count = F.col("width")
        error_type = (
            F.when(
                fields.isNull() & F.col("text").rlike(_ENDS_IN_QUOTES_PATTERN),
                "open_quote",
            )
            .when(fields.isNull() | expected_count.isNull(), "bad_quoting")
            .when(F.size(fields) > expected_count, "surplus_field")
            .when(F.size(fields) < expected_count, "missing_field")
        )
        parsed = _parse_fields(
            raw_records.filter((F.col("line") > F.col("header_line")) & ~_is_blank())
        )
        self.records = parsed.select(
            "file", "line", "fields", error_type.alias("fault")
        )
        self.headers = splits.filter("split = 0").select("file", "header")
