"""Read and write UTF-8 CSV files with headers, without splitting, dropping or altering records."""

import re
from collections.abc import Iterable, Sequence
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillwright.functions.joins import join_skewed
from tillwright.sources.csv_records import CsvRecords
from tillwright.sources.files import Location

# Strings that spreadsheets and pandas use to represent missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# RFC 4180 quoting: a quote inside a value is doubled, and a backslash is an ordinary character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Subfolder of the output folder where replaced exports are archived.
REPLACED_EXPORTS_FOLDER = "_replaced"

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
_PLAIN_TYPES = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate column names, compared case-insensitively: ``id``, ``id_1``, ``id_2``."""
    reserved = {name.lower() for name in names}
    unique = {}
    for name in names:
        if name.lower() in unique or not name:
            candidates = (f"{name}_{suffix}" for suffix in count(1))
            name = next(
                alias
                for alias in candidates
                if alias.lower() not in reserved | unique.keys()
            )
        unique[name.lower()] = name
    return list(unique.values())


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def is_missing(text: Column) -> Column:
    return text.isin(*NULL_MARKERS)


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to its declared type, returning null if it is missing or the cast fails."""
    if isinstance(data_type, IntegralType):
        # Tools that store nullable integers as floats export 5 as "5.0".
        return F.regexp_replace(text, "[.]0*$", "").try_cast(data_type)
    return F.when(~is_missing(text), text).try_cast(data_type)


def map_fields_by_header(
    records: DataFrame, headers: DataFrame, schema: StructType
) -> DataFrame:
    """Map fields to ``schema`` using each file's header, returning ``file`` and a ``row`` struct."""
    positions = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    joined = join_skewed(
        records, headers.select("file", positions.alias("places")), ["file"]
    )
    columns = (
        _cast_field(F.get("fields", F.col("places")[index]), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    )
    return joined.select("file", F.struct(*columns).alias("row"))


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file or folder, resolving columns by name from each file's header.

    Returns the columns in ``schema``, or all columns as strings if no schema is given. Null markers
    and values that fail to cast become null. Mixed line endings and multiline quoted values are
    supported, and large files are still split across tasks.

    Raises ``ValueError`` if a header is missing a column. A record with malformed quoting or the
    wrong number of fields fails the job that reads it, reporting the file and line number.
    """
    source = CsvRecords(spark, path)
    headers = sorted(
        header or [] for (header,) in source.headers.drop("file").distinct().collect()
    )
    if schema is None:
        names = dict.fromkeys(
            name for header in headers for name in deduplicate_column_names(header)
        )
        schema = _build_string_schema(names)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header_col = F.col("header")
    for header in headers or [[]]:
        if not header:
            raise ValueError(f"{path} lacks a readable header")
        if missing := [
            name
            for name in read_schema.names
            if name not in deduplicate_column_names(header)
        ]:
            raise ValueError(
                f"The header of {path} lacks the columns {', '.join(missing)}"
            )
        if deduplicate_column_names(header) != header:
            renamed = F.when(
                F.col("header") == F.lit(header),
                F.lit(deduplicate_column_names(header)),
            )
            header_col = renamed.otherwise(header_col)
    parse_error = F.raise_error(
        F.format_string("Broken CSV: %s in %s:%d", "fault", "file", "line")
    )
    # Wrap the check in explode so it also runs for count(), which prunes all columns.
    validated_fields = F.explode(
        F.array(F.when(F.isnull("fault"), F.col("fields")).otherwise(parse_error))
    )
    records = source.records.select("file", validated_fields.alias("fields"))
    return map_fields_by_header(
        records, source.headers.withColumn("header", header_col), read_schema
    ).select("row.*")


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str, range(len(df.columns))))


def make_csv_compatible(df: DataFrame) -> DataFrame:
    """Deduplicate column names and encode nested values as JSON and binary values as hex."""

    def serialize_field(field: StructField) -> Column:
        if isinstance(field.dataType, _NESTED_TYPES):
            return F.to_json(field.name, {"ignoreNullFields": "false"})
        if isinstance(field.dataType, BinaryType):
            return F.hex(field.name)
        column = F.col(field.name)
        return (
            column
            if isinstance(field.dataType, _PLAIN_TYPES)
            else column.cast("string")
        )

    renamed = _rename_columns_by_position(df)
    return renamed.select(*map(serialize_field, renamed.schema)).toDF(
        *deduplicate_column_names(df.columns)
    )


def _format_export_values(df: DataFrame) -> DataFrame:
    """Format timestamps to match the raw exports, and large doubles without scientific notation."""

    def format_column(name: str, data_type: str) -> Column:
        column = F.col(name)
        if data_type == "double":
            decimal_str = column.try_cast("decimal(38,10)").cast("string")
            fixed_point = F.when(
                F.abs(column) >= 1e7,
                F.regexp_replace(decimal_str, r"(\.\d+?)0*$", "$1"),
            )
            column = F.coalesce(fixed_point, column.cast("string"))
        if len(df.columns) == 1:
            # Spark drops a row whose only column is null, but writes an empty string as "".
            return F.coalesce(column.cast("string"), F.lit(""))
        return column.cast("string") if data_type == "timestamp_ntz" else column

    renamed = _rename_columns_by_position(df)
    return renamed.select(*(format_column(*field) for field in renamed.dtypes)).toDF(
        *df.columns
    )


def sanitize_export_name(label: str) -> str:
    """Convert ``label`` to the closest name that :func:`export_csv` accepts."""
    return re.sub(r"[^\w .-]+", "_", label).strip("_ .-") or "result"


def export_csv(df: DataFrame, folder: str, name: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV part files with headers to ``<folder>/<name>`` and return that path.

    Columns are converted with :func:`make_csv_compatible`. Part file names preserve the sort order.
    Nulls become empty fields. ``single_file`` coalesces to one partition; use it only for small reports.

    The export is staged and then renamed into place, so a failed write leaves the previous export
    intact. On success, the previous export is archived in ``<folder>/_replaced``. Raises
    ``FileExistsError`` if the target path contains anything other than an export.
    """
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(
            f"An export needs a plain name that starts with a letter or digit: {name}"
        )
    root = Location(df.sparkSession, folder)
    target = root / name
    if target.is_file() or target.count("*") > target.count("{part-*.csv*,_*,.*}"):
        raise FileExistsError(
            f"{target} is not an earlier export, so it will not be replaced"
        )

    output_df = _format_export_values(
        make_csv_compatible(df.coalesce(1) if single_file else df)
    )
    with root.draft() as staging_path:
        output_df.write.options(**_CSV_OPTIONS).csv(str(staging_path))
        if target.exists():
            target.rename_to((root / REPLACED_EXPORTS_FOLDER).new_folder(name) / name)
        staging_path.rename_to(target)
    return str(target)


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`export_csv` using ``schema``, or as strings if none is given.

    Empty strings and values such as ``N/A`` are preserved. An export with a single string column
    cannot represent null, so its nulls are read back as empty strings.
    """
    # A random nullValue matches no real data, so only empty, unquoted fields are read as null.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
    if schema is None:
        return reader.csv(str(path))
    raw_df = _rename_columns_by_position(
        reader.csv(str(path), _build_string_schema(schema.names))
    )
    columns = (
        raw_df[index].try_cast(field.dataType) for index, field in enumerate(schema)
    )
    return raw_df.select(*columns).toDF(*schema.names)


def export_and_read(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Export ``df`` to CSV and read it back as downstream consumers will see it."""
    path = export_csv(df, folder, name)
    return read_export(df.sparkSession, path, make_csv_compatible(df).schema)
