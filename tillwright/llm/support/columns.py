"""Column expressions for tokenization and fold assignment, and passthrough column handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only ASCII whitespace delimits words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, treating null as an empty string."""
    return F.substring(F.unhex(F.sha1(text_or_empty())), 1, 16)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    A null ``doc_id`` evaluates to false.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


class PassthroughColumns:
    """Aliases every column except ``input_columns`` to avoid name collisions in an operator."""

    def __init__(self, df: DataFrame, *input_columns: str):
        self._names = {
            name if name in input_columns else f"_carried_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.frame = df.toDF(*self._names)

    def restore(self, df: DataFrame, *names: str, **expressions: Column) -> DataFrame:
        """Select the caller's columns under their original names, then the result columns."""
        results = {name: F.col(name) for name in names} | expressions
        passthrough = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in results
        }
        return df.select(*passthrough, *results.values()).toDF(
            *passthrough.values(), *results
        )
