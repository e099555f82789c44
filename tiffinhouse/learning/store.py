"""Warehouse storage for trained MLlib models. A new version becomes current only after it is fully saved."""

from pyspark.ml import Model

from tiffinhouse.sources import files
from tiffinhouse.sources.journal import Journal
from tiffinhouse.sources.warehouse import Warehouse


def stage_model(warehouse: Warehouse, name: str, model: Model) -> files.ManagedFolder:
    """Save a model to a new folder without publishing it."""
    staged_folder = files.ManagedFolder(
        warehouse.spark, warehouse.path("_models", name), "model"
    )
    model.save(staged_folder.path)
    return staged_folder


def publish_model(
    warehouse: Warehouse, name: str, staged_folder: files.ManagedFolder, **metadata
) -> None:
    """Publish a staged model as the current version of ``name``, with any small metadata values needed to use it."""
    _journal(warehouse, name).record({"folder": staged_folder.name, "notes": metadata})


def load_model(
    warehouse: Warehouse, name: str, model_class: type[Model]
) -> tuple[Model, dict]:
    """Load the current version of a model and the metadata published with it."""
    state = _journal(warehouse, name).state
    if not state:
        raise FileNotFoundError(
            f"no model {name} has been trained in {warehouse.folder}"
        )
    return (
        model_class.load(warehouse.path("_models", name, state["folder"])),
        state["notes"],
    )


def _journal(warehouse: Warehouse, name: str) -> Journal:
    return Journal(warehouse.spark, warehouse.path("_models", name, "_journal"))
