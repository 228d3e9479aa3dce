"""One-hot encoding that drops the first level of each category.

A row has at most one active indicator per category, so it stores one code per category instead of
hundreds of zeros: code k represents the indicator for level k. The first level in code-point order,
nulls and unseen values all map to code 0, which activates no indicator.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc,
    coalesce,
    concat_ws,
    count_if,
    get,
    lit,
    when,
)

from fareloom.functions import collection_literal
from fareloom.models.features import CATEGORIES, NUMERIC_FEATURES
from fareloom.operators.frequency import value_counts
from fareloom.operators.lookup import CheckpointedTable, measure
from fareloom.operators.ranking import number_rows

CODE_COLUMNS = tuple(f"{category}_code" for category in CATEGORIES)
LEVEL_COLUMNS = (
    "category",
    "level",
    "level_number",
    "is_base",
    "indicator_name",
    "row_count",
)


@dataclass(frozen=True)
class FeatureLayout:
    """The order of a model's features: the numeric columns, then each category's indicators."""

    indicator_counts: tuple[int, ...]
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    codes: tuple[str, ...] = CODE_COLUMNS

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.codes

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(self.indicator_counts)

    @property
    def offsets(self) -> tuple[int, ...]:
        """Per-category offsets that map a non-zero code to its indicator's position."""
        return tuple(accumulate(self.indicator_counts, initial=len(self.numeric) - 1))[
            :-1
        ]

    def indicator_positions(self) -> list[Column]:
        """Return the position of each category's active indicator, or null if there is none."""
        pairs = zip(map(F.col, self.codes), self.offsets, strict=True)
        return [when(code > 0, code + offset) for code, offset in pairs]


@dataclass(frozen=True)
class Encoding:
    """A table of fitted category levels and the feature layout derived from it."""

    levels: CheckpointedTable
    layout: FeatureLayout

    @classmethod
    def learn(
        cls, features: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES
    ) -> Encoding:
        return cls.of_levels(learn_levels(features), numeric)

    @classmethod
    def of_levels(
        cls, levels: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES
    ) -> Encoding:
        """Build an encoding from `learn_levels` output, such as the levels saved with a model."""
        has_indicator = ~F.col("is_base")
        counts = {
            cat: count_if(has_indicator & (F.col("category") == cat))
            for cat in CATEGORIES
        }
        levels_table = measure(levels, **counts)
        indicator_counts = tuple(levels_table.statistics[cat] for cat in CATEGORIES)
        return cls(levels_table, FeatureLayout(indicator_counts, tuple(numeric)))

    def encode(self, features: DataFrame) -> DataFrame:
        """Add a code column for each category."""
        encoded_df = features
        for category, code in zip(CATEGORIES, CODE_COLUMNS, strict=True):
            columns = F.col("level").alias(category), F.col("level_number").alias(code)
            lookup = self.levels.part(F.col("category") == category, *columns)
            encoded_df = lookup.join_to(encoded_df, [category], "left")
        return encoded_df.select(*features.columns, *CODE_COLUMNS).fillna(
            0, list(CODE_COLUMNS)
        )

    def name_positions(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column `name` with the name of the feature at each row's `position`."""
        offsets = collection_literal(
            dict(zip(CATEGORIES, self.layout.offsets)), "map<string,int>"
        )
        position = (offsets[F.col("category")] + F.col("level_number")).alias(
            "position"
        )
        lookup = self.levels.part(
            ~F.col("is_base"), position, F.col("indicator_name").alias(name)
        )
        numeric_name = get(
            collection_literal(self.layout.numeric, "array<string>"), "position"
        )
        joined_df = lookup.join_to(df, ["position"], "left")
        return joined_df.withColumn(name, coalesce(numeric_name, name))


def learn_levels(features: DataFrame) -> DataFrame:
    """Return the non-null levels of each category, indexed from 0 in code-point order."""
    values = features.unpivot([], list(CATEGORIES), "category", "level")
    counts = value_counts(values, "category", "level")
    is_base = F.col("place") == 1
    return number_rows(counts, {"place": [asc("level")]}, within=["category"]).select(
        "category",
        "level",
        (F.col("place") - 1).alias("level_number"),
        is_base.alias("is_base"),
        when(~is_base, concat_ws("_", "category", "level")).alias("indicator_name"),
        "row_count",
    )


def indicator_names() -> Column:
    """Return the names of an encoded row's active indicators, in category order."""
    pairs = zip(CATEGORIES, CODE_COLUMNS, strict=True)
    names = [
        when(F.col(code) > 0, concat_ws("_", lit(cat), cat)) for cat, code in pairs
    ]
    return _compact_array(names, "")


def sparse_vector(layout: FeatureLayout) -> list[Column]:
    """Return an encoded row's `vector_size`, ascending non-zero `positions` and their `entries`."""
    values = [F.col(name).cast("double") for name in layout.numeric]
    positions = [when(value != 0, position) for position, value in enumerate(values)]
    indicators = [when(F.col(code) > 0, 1.0) for code in layout.codes]
    return [
        lit(layout.width).alias("vector_size"),
        _compact_array(positions + layout.indicator_positions(), -1).alias("positions"),
        _compact_array(values + indicators, 0.0).alias("entries"),
    ]


def _compact_array(values: list[Column], sentinel: object) -> Column:
    """Build an array without nulls or `sentinel`. Avoids `array_compact`, which lacks codegen."""
    return array_remove(
        array(*(coalesce(col, lit(sentinel)) for col in values)), sentinel
    )
