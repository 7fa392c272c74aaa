"""Classify violation descriptions as critical or not, training on the official labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.dates import start_of_day
from kitchenscope.functions.text import parse_critical_flag
from kitchenscope.models.fitted import drop_training_summary
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.scratch import materialize

# Words are hashed into this many features, so model size is independent of vocabulary size.
NUM_TEXT_FEATURES = 2**15


def _text() -> Column:
    return F.lower("violation_description").alias("_text")


def split_descriptions(
    cleaned_df: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Add `label` to rows with a description; split into labelled rows before `cutoff` and the rest."""
    descriptions_df = cleaned_df.dropna(subset=["violation_description"])
    examples_df = descriptions_df.withColumn(
        "label", parse_critical_flag(F.col("critical_flag"))
    )
    is_before_cutoff = F.col("inspection_date") < start_of_day(cutoff)
    is_training = F.col("label").isNotNull() & F.coalesce(
        is_before_cutoff, F.lit(False)
    )
    return examples_df.filter(is_training), examples_df.filter(~is_training)


def train_classifier(labelled_df: DataFrame) -> PipelineModel:
    """Train a bag-of-words logistic regression on full descriptions.

    Descriptions repeat heavily, so they are deduplicated and weighted by count before training.
    One empty description per class acts as a prior and makes any input trainable.
    """
    examples_df = labelled_df.groupBy(_text(), "label").count()
    prior_rows = [("", False, 1), ("", True, 1)]
    examples_df = examples_df.union(
        create_small_dataframe(
            labelled_df.sparkSession, prior_rows, examples_df.schema.toDDL()
        )
    )
    stages = [
        RegexTokenizer(
            inputCol="_text", outputCol="_words", pattern=r"(?U)\W+", toLowercase=False
        ),
        HashingTF(
            inputCol="_words",
            outputCol="_features",
            numFeatures=NUM_TEXT_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_target",
            weightCol="count",
            probabilityCol="_chances",
            predictionCol="",
            rawPredictionCol="",
            regParam=1e-3,
            standardization=False,
            maxIter=25,
        ),
    ]
    train_df = examples_df.withColumn("_target", F.col("label").cast("double"))
    model = Pipeline(stages=stages).fit(materialize(train_df))
    drop_training_summary(model.stages[-1])
    return model


def classify(descriptions_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each description's `probability` of being critical and its `predicted` label."""
    probability = vector_to_array(F.col("_chances"))[1]
    prediction_cols = probability.alias("probability"), (probability >= 0.5).alias(
        "predicted"
    )
    return model.transform(descriptions_df.select("*", _text())).select(
        *descriptions_df.columns, *prediction_cols
    )
