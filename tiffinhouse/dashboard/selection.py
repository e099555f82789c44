"""City and month filters for the dashboard."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    sequence,
)


@dataclass(frozen=True)
class Selection:
    """A filter on cities and months. ``None`` means no restriction; an empty ``cities`` selects nothing."""

    cities: Collection[str] | None = None
    except_cities: Collection[str] = ()
    first_month: date | None = None
    last_month: date | None = None

    # Grouping keys that identify each selection in a batch. A single selection needs none.
    keys: ClassVar[tuple[str, ...]] = ()

    def offer(self, df: DataFrame) -> DataFrame:
        """Return the input unchanged, since a single selection has no ``keys`` columns to add."""
        return df

    def has_city(self) -> Column:
        """Return whether ``city`` is selected. Names must match exactly."""
        city = col("city")
        is_included = (
            city.isNotNull() if self.cities is None else city.isin(list(self.cities))
        )
        return is_included & ~city.isin(list(self.except_cities))

    def has_month(self) -> Column:
        """Return whether ``month`` is within the inclusive range. A null month never matches."""
        month = col("month")
        return (month >= (self.first_month or month)) & (
            month <= (self.last_month or month)
        )

    def apply(self, mart_df: DataFrame) -> DataFrame:
        """Filter a mart to the selection. A mart without a ``month`` column is filtered by city only."""
        return _apply_selection(self, mart_df)


@dataclass(frozen=True)
class SelectionBatch:
    """Multiple selections that the panels compute in a single query. Each row is tagged with its ``selection_no``."""

    members: Sequence[Selection]

    keys: ClassVar[tuple[str, ...]] = ("selection_no",)

    def offer(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per selection, adding ``selection_no``."""
        return df.withColumn(
            "selection_no", explode(sequence(lit(0), lit(len(self.members) - 1)))
        )

    def has_city(self) -> Column:
        """Return whether ``city`` is in the row's selection."""
        row_selection = self._of_row()
        city = col("city")
        is_included = row_selection["cities"].isNull() | array_contains(
            row_selection["cities"], city
        )
        return is_included & ~array_contains(row_selection["except_cities"], city)

    def has_month(self) -> Column:
        """Return whether ``month`` is within the range of the row's selection."""
        row_selection = self._of_row()
        month = col("month")
        return month.between(
            coalesce(row_selection["first_month"], month),
            coalesce(row_selection["last_month"], month),
        )

    def apply(self, mart_df: DataFrame) -> DataFrame:
        """Return each row of a mart once per selection it matches."""
        return _apply_selection(self, mart_df)

    def _of_row(self) -> Column:
        def to_serializable(value: date | Collection[str]) -> str | list[str]:
            return value.isoformat() if isinstance(value, date) else list(value)

        schema = "array<struct<cities array<string>, except_cities array<string>, first_month date, last_month date>>"
        selections_json = json.dumps(
            [vars(selection) for selection in self.members], default=to_serializable
        )
        return from_json(lit(selections_json), schema)[col("selection_no")]


AnySelection = Selection | SelectionBatch
UNFILTERED = Selection()


def _apply_selection(selection: AnySelection, mart_df: DataFrame) -> DataFrame:
    filtered_df = selection.offer(mart_df).filter(selection.has_city())
    return (
        filtered_df.filter(selection.has_month())
        if "month" in mart_df.columns
        else filtered_df
    )
