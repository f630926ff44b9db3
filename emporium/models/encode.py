"""Feature encoding fitted on the train part only.

Numerics: missing values take the train median, then are standardised with
the train mean and deviation.  Categoricals: missing becomes 'Missing', then a
one-hot block per column; the indexer keeps an extra slot for values unseen in
train and the encoder drops exactly that slot, so an unseen value encodes as
all zeros without a spare column.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.models.dataset import CATEGORICAL, NUMERIC

MISSING_CATEGORY = "Missing"


def fill_categories(df: DataFrame) -> DataFrame:
    return df.fillna(MISSING_CATEGORY, subset=CATEGORICAL)


def encoder(extra_numeric: list[str] | None = None) -> Pipeline:
    """Unfitted encoding pipeline producing a ``features`` vector column."""
    imputed = [f"{c}__imp" for c in NUMERIC]
    stages = [
        Imputer(inputCols=NUMERIC, outputCols=imputed, strategy="median", relativeError=0.0005),
        VectorAssembler(inputCols=imputed, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True),
    ]
    for c in CATEGORICAL:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                 stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__ohe", dropLast=True)]
    stages.append(VectorAssembler(
        inputCols=["_num_scaled"] + [f"{c}__ohe" for c in CATEGORICAL] + (extra_numeric or []),
        outputCol="features"))
    return Pipeline(stages=stages)


def encoded_names(model: PipelineModel, extra_numeric: list[str] | None = None) -> list[str]:
    """Readable name of every slot of the ``features`` vector, in order."""
    names = list(NUMERIC)
    indexers = [s for s in model.stages if hasattr(s, "labels") and hasattr(s, "getInputCol")]
    for c in CATEGORICAL:
        idx = next(s for s in indexers if s.getInputCol() == c)
        names += [f"{c}_{label}" for label in idx.labels]
    return names + list(extra_numeric or [])


def one_hot_sizes(model: PipelineModel) -> list[int]:
    """Slots of each categorical column's block, which follow the numerics."""
    found = {s.getInputCol(): len(s.labels) for s in model.stages if hasattr(s, "labels") and hasattr(s, "getInputCol")}
    return [found[c] for c in CATEGORICAL]


def fit_encoder(train: DataFrame, extra_numeric: list[str] | None = None) -> PipelineModel:
    return encoder(extra_numeric).fit(fill_categories(train))


def encode(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(fill_categories(df)).select(*keep, "features")


def probability_of_one(col: str = "probability"):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))[1]
