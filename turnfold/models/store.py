"""Persist fitted models so that new data can be scored without retraining."""

from pyspark.ml import PipelineModel


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and return the reloaded copy.

    The reloaded model matches what later runs will score with. Reloading also drops the training summary, which would
    otherwise cause the Spark session to be serialized into every scoring task.
    """
    model.save(path)
    return PipelineModel.load(path)
