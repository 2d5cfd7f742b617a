"""Streaming data quality audit for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.times import parse_time
from tillwright.operators.audit import count_null_cells
from tillwright.sources.warehouse import Warehouse
from tillwright.streaming.runner import deduplicate_stream, start_stream

REVIEW_AUDIT_TABLE = "daily_review_audit"


def audit_reviews(
    reviews: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_review_audit``: row, null and duplicate counts and mean score by answer date.

    The duplicate count is total rows minus distinct rows. Deduplication state stores a SHA-256
    digest of each full row, so its size does not depend on the length of the review comments.
    """
    answer_date = F.to_date(parse_time("review_answer_timestamp")).alias("answer_date")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*reviews.columns)), 256)).alias("digest")
    row_stats_df = reviews.select(
        answer_date, count_null_cells(reviews).alias("nulls"), "review_score"
    )
    distinct_df = deduplicate_stream(reviews.select(answer_date, digest))
    audit_df = (
        row_stats_df.unionByName(distinct_df, allowMissingColumns=True)
        .groupBy("answer_date")
        .agg(
            F.count("nulls").alias("row_count"),
            F.sum("nulls").alias("nulls"),
            (F.count("nulls") - F.count("digest")).alias("duplicates"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )
    return start_stream(
        audit_df,
        warehouse,
        REVIEW_AUDIT_TABLE,
        lambda batch_df, update: update.upsert(
            REVIEW_AUDIT_TABLE, batch_df, ["answer_date"]
        ),
        interval,
    )
