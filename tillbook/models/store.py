"""Save and load fitted models alongside a job's output tables."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillbook.sources.outputs import OutputFolder


def save_model(outputs: OutputFolder, name: str, model: PipelineModel) -> None:
    """Save the model under `name`, making it the current version only after the write completes."""
    outputs.table(name).replace_with(lambda folder: model.save(f"{folder}/model"))


def load_model(spark: SparkSession, output_dir: str, name: str) -> PipelineModel:
    """Load the latest saved version of a model from a job's output folder."""
    folders = OutputFolder(spark, output_dir).table(name).folders()
    if not folders:
        raise FileNotFoundError(f"no model {name} in {output_dir}")
    return PipelineModel.load(f"{folders[0]}/model")
