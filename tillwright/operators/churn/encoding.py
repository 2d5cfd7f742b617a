"""Encode churn features as the random forest's eight-element feature vector."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.frames import explode_structs, named_struct
from tillwright.operators.churn.features import (
    LABEL,
    NUMERIC_FEATURES,
    ROW_KEY,
    TEXT_FEATURES,
    UNKNOWN,
)

MODEL_FEATURES = (*NUMERIC_FEATURES, *(f"{name}_encoded" for name in TEXT_FEATURES))


def encode_categories(features: DataFrame) -> DataFrame:
    """Return the :func:`fit_encoder` code and row count for each category and seller state.

    Each feature's values are indexed from 0 in code point order; nulls are treated as ``unknown``.
    """
    value_counts = (
        features.select(
            explode_structs(
                named_struct(feature=name, value=F.col(name)) for name in TEXT_FEATURES
            )
        )
        .fillna(UNKNOWN)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("row_count"))
    )
    code = F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1
    return value_counts.select("feature", "value", code.alias("code"), "row_count")


def _build_column_transformer(column_exprs: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def fit_encoder(features: DataFrame) -> PipelineModel:
    """Fit a pipeline that indexes categorical features and adds a ``features`` vector column.

    Numeric nulls are imputed with 0, and unseen categorical values get the next unused code.
    """
    text_exprs = {
        f"{name}_text": f"coalesce({name}, '{UNKNOWN}')" for name in TEXT_FEATURES
    }
    input_exprs = {
        f"{name}_input": f"coalesce(double({name}), 0)" for name in NUMERIC_FEATURES
    }
    # Adding 0 drops the indexer's categorical metadata, so trees treat the codes as continuous.
    input_exprs |= {
        f"{name}_encoded_input": f"{name}_index + 0" for name in TEXT_FEATURES
    }
    indexer = StringIndexer(
        inputCols=list(text_exprs),
        outputCols=[f"{name}_index" for name in TEXT_FEATURES],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=list(input_exprs), outputCol="features")
    return Pipeline(
        stages=[
            _build_column_transformer(text_exprs),
            indexer,
            _build_column_transformer(input_exprs),
            assembler,
        ]
    ).fit(features)


def assemble_features(features: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Return the row key, the eight encoded model inputs and the label for each feature row."""
    input_cols = (F.col(f"{name}_input").alias(name) for name in MODEL_FEATURES)
    return encoder.transform(features).select(*ROW_KEY, *input_cols, LABEL)
