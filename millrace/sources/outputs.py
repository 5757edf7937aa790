"""The output directory for a job's tables, models and reports."""

import json
import logging
import uuid
from datetime import datetime, timezone
from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.filesystem import SharedPath
from millrace.sources.stored_table import StoredTable
from millrace.workspace import create_scratch_folder

log = logging.getLogger(__name__)

Model = TypeVar("Model", bound=MLReadable)


class Outputs:
    """Named outputs under ``folder``. Defaults to a scratch folder that lasts only as long as the application."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_version(self, name: str) -> str:
        """Return a unique, timestamped path under ``name`` that sorts after all earlier versions."""
        return self.path(
            f"{name}/{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"
        )

    def table(self, name: str, **table_options: Any) -> StoredTable:
        return StoredTable(self.spark, self.path(name), **table_options)

    def publish(self, name: str, df: DataFrame, **table_options: Any) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, **table_options)
        table.replace(df)
        return table.read()

    def save(self, name: str, content: Any) -> None:
        """Save a small JSON document, such as fitted weights. Earlier versions are retained."""
        SharedPath(self.spark, f"{self.new_version(name)}.json").write_bytes(
            _to_json(content).encode()
        )

    def has(self, name: str) -> bool:
        return bool(SharedPath(self.spark, self.path(name)).names())

    def load(self, name: str) -> Any:
        """Load the latest version of a saved document or report."""
        versions = SharedPath(self.spark, self.path(name)).names()
        if not versions:
            raise FileNotFoundError(f"nothing has been saved as {self.path(name)}")
        return json.loads(
            SharedPath(self.spark, self.path(f"{name}/{versions[-1]}")).read_bytes()
        )

    def save_model(self, name: str, model: MLWritable, **metadata: Any) -> None:
        """Save an MLlib model. Its path is recorded in the document ``name`` only after the write completes."""
        model_path = self.new_version(f"models/{name}")
        model.save(model_path)
        self.save(name, {"model": model_path.removeprefix(self.path("")), **metadata})

    def load_model(self, name: str, model_type: type[Model]) -> Model:
        return model_type.load(self.path(self.load(name)["model"]))

    def report(self, name: str, content: Any) -> None:
        """Log a report and save it as a JSON document."""
        log.info("%s: %s", name, _to_json(content))
        self.save(name, content)


def _to_json(content: Any) -> str:
    return json.dumps(
        content,
        default=lambda value: (
            value.tolist() if hasattr(value, "tolist") else str(value)
        ),
    )
