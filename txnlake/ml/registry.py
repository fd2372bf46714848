"""Model registry that stores the current model and a version for each training date."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from txnlake.errors import MalformedModelError, ModelNotFoundError
from txnlake.functions.timestamps import calendar_day
from txnlake.ml.model import LogisticModel
from txnlake.session import create_local_df
from txnlake.sources.files import Folder

CURRENT_SLOT = "current"
_LINEAGE_SCHEMA = (
    "slot string, loaded boolean, dt string, threshold_amount double, numeric_features string, "
    "categorical_features string, label_column string, trained_at string"
)


@dataclass(frozen=True)
class ModelRegistry:
    """A folder with one JSON document per slot. A slot is a training date or `CURRENT_SLOT`."""

    spark: SparkSession
    path: str

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def save(self, model: LogisticModel, make_current: bool = True) -> None:
        """Save a model under its training date, if set, then optionally as the current model."""
        if model.dt:
            self.folder.write_text(
                f"{calendar_day(model.dt)}/model.json", model.to_json()
            )
        if make_current:
            self.folder.write_text(f"{CURRENT_SLOT}/model.json", model.to_json())

    def load(self, slot: str = CURRENT_SLOT) -> LogisticModel:
        """Load the model from a slot. Raises `ModelNotFoundError` or `MalformedModelError`."""
        try:
            text = self.folder.read_text(f"{slot}/model.json")
        except UnicodeDecodeError as error:
            raise MalformedModelError(
                f"the model in slot {slot!r} isn't text"
            ) from error
        if text is None:
            raise ModelNotFoundError(
                f"{self.path} has no model in slot {slot!r}; train one first"
            )
        return LogisticModel.from_json(text)

    def describe(self, slots: Sequence[str]) -> DataFrame:
        """Return the lineage of each slot. Empty slots have `loaded` false and null metadata."""
        return create_local_df(
            self.spark, map(self._lineage_row, slots), _LINEAGE_SCHEMA
        )

    def _lineage_row(self, slot: str) -> tuple:
        try:
            model = self.load(slot)
        except ModelNotFoundError:
            return slot, False, None, None, None, None, None, None
        spec = model.spec
        features = ",".join(spec.numeric), ",".join(spec.categorical)
        return (
            slot,
            True,
            model.dt,
            spec.threshold,
            *features,
            spec.label,
            model.trained_at,
        )
