"""Fulfillment rate models: fitting, saving, loading and scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from fillrate.toolkit.joins import broadcast_if_small, lookup_join, add_missing_columns


class Model(ABC):
    """Base class for models that score an order line from its columns and a product lookup row."""

    @abstractmethod
    def product_table(self, history: DataFrame | None) -> DataFrame:
        """Return the scoring lookup table: one row per ``product``, with ``history`` columns."""

    @abstractmethod
    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_fulfillment_rate`` to lines already joined to the product table."""

    def reads(self, column: str) -> bool:
        """Return whether the column can affect any prediction."""
        return True

    def scorer(
        self, history: DataFrame | None = None, wanted: Collection[str] | None = None
    ) -> Callable[[DataFrame], DataFrame]:
        """Build the product table once and return a function that scores batches of order lines.

        If ``wanted`` is given, only those history columns and the ones the model reads are computed
        and joined. The remaining columns are null.
        """
        lookup_table = full_table = self.product_table(history)
        if wanted is not None:
            required_columns = {
                "product",
                *wanted,
                *filter(self.reads, full_table.columns),
            }
            lookup_table = full_table.select(
                [name for name in full_table.columns if name in required_columns]
            )
        lookup_table = broadcast_if_small(lookup_table)
        return lambda lines: self.predict(
            add_missing_columns(lookup_join(lines, lookup_table, "product"), full_table)
        )

    def score(self, lines: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Add product history and the prediction to order lines using a single join."""
        return self.scorer(history)(lines)
