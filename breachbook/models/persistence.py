"""Save and load fitted models. An output folder's model is replaced only by a complete write."""

from pyspark.ml import PipelineModel

from breachbook.sources.store import Store

MODEL_DIR = "model"


def save_model(store: Store, model: PipelineModel) -> None:
    """Commit `model` as the current model of an output folder."""
    with store.commit() as commit:
        model.save(f"{commit.replace_folder(MODEL_DIR)}/fitted")


def load_model(store: Store) -> PipelineModel:
    """Load the current model of an output folder."""
    return PipelineModel.load(f"{store.folder(MODEL_DIR)}/fitted")
