"""Helpers that make fitted MLlib models serializable for use on executors."""

from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession


def drop_training_summary(model: JavaModel) -> JavaModel:
    """Remove the training summary in place and return the model.

    The summary references the session, which Spark 4.1 cannot serialize once it has observed a
    metric.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model
