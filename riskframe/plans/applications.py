"""Features derived from the loan application tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from riskframe.functions.numeric import count_true, ratio
from riskframe.functions.sql import ident, literal_array
from riskframe.operators.columns import (
    union_with_source,
    string_columns,
    with_columns,
    replace_nan_with_null,
    replace_sentinel_with_null,
)
from riskframe.operators.encode import CategoryCodes, Vocabulary
from riskframe.plans.schema import (
    APPLICANT_ID,
    MISSING_DATE_SENTINEL,
    ORIGIN,
    TARGET,
    LoanTables,
)
from riskframe.session import run_concurrently

# Categorical columns expected to be binary. They are label-encoded rather than one-hot encoded.
LABEL_ENCODED_COLUMNS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_contract_type",
)

# Application-level ratio features.
RATIOS = {
    "days_employed_perc": ratio("days_employed", "days_birth"),
    "income_credit_perc": ratio("amt_income_total", "amt_credit"),
    "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ratio("amt_annuity", "amt_income_total"),
    "payment_rate": ratio("amt_annuity", "amt_credit"),
}


def union_applications(tables: LoanTables) -> DataFrame:
    """Union decided (`origin` 'train') and open ('test') applications. Open applications have a NULL target."""
    return union_with_source(
        {
            "train": tables["application_train"],
            "test": tables["application_test"].drop(TARGET),
        },
        ORIGIN,
    )


def with_ratios(applications: DataFrame) -> DataFrame:
    """Replace NaN and the "not employed" sentinel with NULL, then add the five ratio features."""
    return with_columns(
        replace_sentinel_with_null(
            replace_nan_with_null(applications),
            ["days_employed"],
            MISSING_DATE_SENTINEL,
        ),
        RATIOS,
    )


@dataclass(frozen=True)
class ApplicationEncoder:
    """Label and one-hot encoder fitted on train and test applications together, so that both share a schema."""

    codes: CategoryCodes
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        applications: DataFrame,
        null_indicator: bool = False,
        entry_order: str = APPLICANT_ID,
    ) -> Self:
        """Fit on the output of `union_applications`.

        Label codes are assigned in order of first appearance: train rows first, then by `entry_order`.
        """
        flagged_df = with_columns(applications, {"is_open": f"{ORIGIN} = 'test'"})
        one_hot_cols = string_columns(
            applications, without=[ORIGIN, *LABEL_ENCODED_COLUMNS]
        )
        return cls(
            *run_concurrently(
                applications.sparkSession,
                lambda: CategoryCodes.fit(
                    flagged_df, LABEL_ENCODED_COLUMNS, order_by=["is_open", entry_order]
                ),
                lambda: Vocabulary.fit(
                    with_ratios(applications), one_hot_cols, null_indicator
                ),
            )
        )

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(CategoryCodes(**data["codes"]), Vocabulary(**data["vocabulary"]))

    @property
    def n_unseen(self) -> str:
        """SQL expression that counts an application's categorical values not seen during fitting."""
        known_levels = self.codes.levels | self.vocabulary.levels
        return count_true(
            f"array_contains({literal_array(known_levels[name])}, {ident(name)}) <=> false"
            for name in known_levels
        )

    def encode(self, applications: DataFrame) -> DataFrame:
        """Return the numeric and label-encoded columns, followed by the one-hot indicators and the ratios."""
        return with_ratios(self.vocabulary.encode(self.codes.encode(applications)))
