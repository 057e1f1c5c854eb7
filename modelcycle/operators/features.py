"""Encoding cleaned listings as feature vectors, splits and scaling.

The encoder is an MLlib ``PipelineModel``, so the exact transformation used
in training is saved with every model and reapplied at scoring time:

1. ``SQLTransformer``: the location key, lower-cased and stripped, so
   lookups ignore case and surrounding white space.
2. ``StringIndexerModel`` over the sorted vocabulary of known locations
   (``other`` excluded) with ``handleInvalid='keep'``: unknown names get
   the extra last index.
3. ``OneHotEncoderModel`` with ``dropLast=True``: that extra index (the
   ``other`` baseline and any unseen name) encodes as all zeros.
4. ``VectorAssembler``: ``[total_sqft, bath, bhk, indicators...]``.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (ElementwiseProduct, OneHotEncoder, SQLTransformer, StandardScaler,
                                StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import seeded_bucket
from ..functions.text import strip_ws
from .cleaning import OTHER

NUMERIC_FEATURES = ("total_sqft", "bath", "bhk")
LOCATION_KEY = "_location_key"
SPLIT_SEED = 42
TEST_PERCENT = 20
FOLD_SEED = 7
FOLDS = 3


def location_key(c="location"):
    return F.lower(strip_ws(c))


def vocabulary(clean: DataFrame) -> list[str]:
    """Sorted distinct lower-cased locations other than ``other`` (model-sized)."""
    keys = (clean.select(location_key().alias("k")).where(F.col("k") != OTHER)
            .distinct().orderBy("k"))
    return [r.k for r in keys.collect()]


def manifest_frame(spark, vocab: list[str]) -> DataFrame:
    """The ordered feature names: ``(position, feature)`` from 1."""
    names = list(NUMERIC_FEATURES) + list(vocab)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def fit_encoder(clean: DataFrame, vocab: list[str] | None = None) -> PipelineModel:
    """The fitted encoding pipeline for cleaned listings."""
    if vocab is None:
        vocab = vocabulary(clean)
    key = SQLTransformer(statement=(
        f"SELECT *, lower(regexp_replace(location, '^\\\\s+|\\\\s+$', '')) AS {LOCATION_KEY} "
        "FROM __THIS__"))
    if not vocab:  # every place is rare: the numbers are all there is
        return PipelineModel(stages=[key, VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features",
                                                          handleInvalid="keep")])
    # The indexer's output carries its label count as metadata, so the
    # encoder takes its size from there without reading the rows.
    indexer = StringIndexerModel.from_labels(vocab, inputCol=LOCATION_KEY, outputCol="_location_index",
                                             handleInvalid="keep")
    indexed = indexer.transform(key.transform(clean))
    onehot = OneHotEncoder(inputCols=["_location_index"], outputCols=["_location_vec"],
                           dropLast=True).fit(indexed)
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["_location_vec"],
                                outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[key, indexer, onehot, assembler])


def encoded_columns(df: DataFrame) -> DataFrame:
    return df.drop(LOCATION_KEY, "_location_index", "_location_vec")


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(col))


def split_bucket(key="listing_id", seed: int = SPLIT_SEED):
    return seeded_bucket(seed, key, 100)


def with_split(df: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT,
               key: str = "listing_id") -> DataFrame:
    """Add ``bucket`` and ``split`` ('test' below ``test_percent``, else 'train')."""
    b = split_bucket(key, seed)
    return df.withColumn("bucket", b).withColumn(
        "split", F.when(b < test_percent, F.lit("test")).otherwise(F.lit("train")))


def with_fold(df: DataFrame, seed: int = FOLD_SEED, folds: int = FOLDS, key: str = "listing_id") -> DataFrame:
    """Add ``fold``: a seeded hash bucket of the listing id modulo ``folds``."""
    return df.withColumn("fold", seeded_bucket(seed, key, folds))


def population_scale_stats(train: DataFrame, cols) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column over the training rows."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scale_columns(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """``(x - mean) / sd`` per column, 0 where the sd is 0."""
    out = df
    for c, (m, s) in stats.items():
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{prefix}{c}", z)
    return out


def vector_scaler(train_encoded: DataFrame, n_rows: int, input_col: str = "features",
                  output_col: str = "scaled") -> PipelineModel:
    """Standardize a feature vector with the training mean and population sd.

    MLlib's ``StandardScaler`` divides by the sample sd (zero-variance
    features give 0); multiplying by ``sqrt(n / (n - 1))`` turns that into
    the population sd.
    """
    scaler = StandardScaler(inputCol=input_col, outputCol="_sample_scaled", withMean=True,
                            withStd=True).fit(train_encoded)
    size = len(scaler.mean)
    factor = math.sqrt(n_rows / (n_rows - 1)) if n_rows > 1 else 1.0
    product = ElementwiseProduct(scalingVec=Vectors.dense([factor] * size), inputCol="_sample_scaled",
                                 outputCol=output_col)
    return PipelineModel(stages=[scaler, product])
