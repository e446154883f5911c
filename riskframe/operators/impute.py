"""Missing value imputation for numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from riskframe.functions.numeric import count_true, finite_or_null
from riskframe.functions.sql import ident, literal
from riskframe.operators.columns import require_columns, with_columns
from riskframe.operators.quantiles import compute_lower_medians


@dataclass(frozen=True)
class MedianImputer:
    """Imputes NULL, NaN and infinite values with the column's median, or 0 if it had no valid values at fit time."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        return cls(dict.fromkeys(columns, 0.0) | compute_lower_medians(df, columns))

    @property
    def filled(self) -> dict[str, str]:
        """The imputation expression for each column, in the order the columns were fitted."""
        return {
            name: f"coalesce({finite_or_null(ident(name))}, {literal(median)})"
            for name, median in self.medians.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns and add `n_filled`, the number of values imputed in each row."""
        require_columns(df, self.medians)
        n_filled = count_true(
            f"{finite_or_null(ident(name))} IS NULL" for name in self.medians
        )
        return with_columns(df, self.filled | {"n_filled": n_filled})
