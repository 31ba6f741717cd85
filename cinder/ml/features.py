"""Feature preparation with ``pyspark.ml``: index, encode, scale, assemble.

Categorical columns share one multi-column ``StringIndexer`` and one
``OneHotEncoder`` (one pass over the data each, however many columns),
and everything is assembled into a single vector.  Fitting happens on
training rows only; the fitted pipeline is saved and reused for scoring.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
                                StringIndexerModel, VectorAssembler, VectorIndexer)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def trimmed(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim the blanks around the values of text columns."""
    wanted = set(cols)
    return df.select([F.trim(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def index_names(cols: Sequence[str]) -> list[str]:
    return [f"{c}__idx" for c in cols]


def vector_names(cols: Sequence[str]) -> list[str]:
    return [f"{c}__vec" for c in cols]


def category_indexer(cols: Sequence[str], handle_invalid: str = "keep") -> StringIndexer:
    """Most frequent value gets 0, ties by value; unseen values get one extra
    index (``keep``) instead of failing."""
    return StringIndexer(inputCols=list(cols), outputCols=index_names(cols),
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def cap_unseen(indexer: StringIndexerModel, cols: Sequence[str]) -> SQLTransformer:
    """Send the extra "unseen" index of each column to its last real index.

    With the encoder dropping the last category, both then encode as the
    all-zero vector: n categories take n - 1 slots and unseen values add
    none.
    """
    caps = ", ".join(
        f"LEAST(`{i}`, {float(len(labels) - 1)}) AS `{i}__cap`"
        for i, labels in zip(index_names(cols), indexer.labelsArray))
    return SQLTransformer(statement=f"SELECT *, {caps} FROM __THIS__")


def fit_encoder(train: DataFrame, cols: Sequence[str]) -> PipelineModel:
    """Fitted indexing and one-hot encoding of ``cols`` (n - 1 slots each)."""
    indexer = category_indexer(cols).fit(train)
    capper = cap_unseen(indexer, cols)
    capped = [f"{i}__cap" for i in index_names(cols)]
    encoder = OneHotEncoder(inputCols=capped, outputCols=vector_names(cols), dropLast=True,
                            handleInvalid="error")
    staged = capper.transform(indexer.transform(train))
    return PipelineModel(stages=[indexer, capper, encoder.fit(staged)])


def ordinal_names(cols: Sequence[str]) -> list[str]:
    return [f"{c}__ord" for c in cols]


def as_ordinal(cols: Sequence[str]) -> SQLTransformer:
    """Frequency ranks as plain numbers rather than nominal categories.

    Trees then split ranks by thresholds (frequent levels against rare
    ones) instead of searching subsets of hundreds of levels, which
    overfits levels seen a handful of times.
    """
    ranks = ", ".join(f"`{i}` + 0.0 AS `{o}`" for i, o in zip(index_names(cols), ordinal_names(cols)))
    return SQLTransformer(statement=f"SELECT *, {ranks} FROM __THIS__")


def label_indexer(col: str, output: str = "label") -> StringIndexer:
    """String target to a numeric label; the majority class is 0."""
    return StringIndexer(inputCol=col, outputCol=output, stringOrderType="frequencyDesc")


def assembler(inputs: Sequence[str], output: str = "features",
              handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid=handle_invalid)


def fit_features(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                 scale: bool = False, max_categories: int | None = None,
                 output: str = "features") -> PipelineModel:
    """Encode, optionally standardise numbers and mark low-cardinality slots.

    Returns one fitted pipeline: one-hot blocks first (in column order),
    then the numeric columns.  Helper columns (``*__idx``, ``*__vec``)
    stay in the output; callers select what they need.
    """
    stages: list[Transformer] = []
    current = train
    if categorical:
        enc = fit_encoder(current, categorical)
        stages.append(enc)
        current = enc.transform(current)
    num_inputs = list(numeric)
    if scale and numeric:
        num_asm = assembler(numeric, "__num")
        scaler = StandardScaler(inputCol="__num", outputCol="__num_z", withMean=True, withStd=True)
        scaler_model = scaler.fit(num_asm.transform(current))
        stages += [num_asm, scaler_model]
        current = scaler_model.transform(num_asm.transform(current))
        num_inputs = ["__num_z"]
    target = "__assembled" if max_categories else output
    asm = assembler([*vector_names(categorical), *num_inputs], target)
    stages.append(asm)
    current = asm.transform(current)
    if max_categories:
        vidx = VectorIndexer(inputCol=target, outputCol=output, maxCategories=max_categories,
                             handleInvalid="keep").fit(current)
        stages.append(vidx)
    return PipelineModel(stages=stages)


def encoding_layout(spark: SparkSession, encoder: PipelineModel, categorical: Sequence[str],
                    numeric: Sequence[str]) -> DataFrame:
    """One row per feature slot: (source, slot, category), in vector order."""
    indexer = encoder.stages[0]
    rows, slot = [], 0
    for col, labels in zip(categorical, indexer.labelsArray):
        for value in labels[:-1]:
            rows.append((col, slot, value))
            slot += 1
    for col in numeric:
        rows.append((col, slot, None))
        slot += 1
    return spark.createDataFrame(rows, "source string, slot int, category string")


def slot_categories(spark: SparkSession, df: DataFrame, slots: Sequence[str],
                    max_categories: int) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values and their value maps.

    ``VectorIndexer`` decides and numbers the values: ascending, except
    that 0.0 always takes index 0.  The maps are model metadata, one entry
    per category.
    """
    asm = assembler(slots, "__slots", handle_invalid="error")
    model = VectorIndexer(inputCol="__slots", outputCol="__indexed",
                          maxCategories=max_categories).fit(asm.transform(df))
    rows = [(int(slot), slots[int(slot)], float(value), int(index))
            for slot, mapping in model.categoryMaps.items()
            for value, index in mapping.items()]
    return spark.createDataFrame(rows, "slot int, column string, value double, index int")


def planned_stages(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    """An unfitted pipeline of the same steps, for use inside tuning."""
    stages = []
    if categorical:
        stages += [category_indexer(categorical),
                   OneHotEncoder(inputCols=index_names(categorical),
                                 outputCols=vector_names(categorical), handleInvalid="keep")]
    stages.append(assembler([*vector_names(categorical), *numeric]))
    return Pipeline(stages=stages)
