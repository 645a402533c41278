"""Definitions of the two claims datasets: source columns, staging column names and row validation rules."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

FIRST_CLAIM_YEAR = 2013


class SourceField(NamedTuple):
    """A source column and its mapping to the staging layer.

    ``need`` is the requirement level: a delivery missing a ``required`` column is rejected,
    ``expected`` columns are in the source's declared schema, and ``staged`` ones are only read by staging.
    """

    raw: str
    staged: str
    kind: Literal["text", "count", "amount"]
    need: Literal["required", "expected", "staged"]


class ValidationRule(NamedTuple):
    """A SQL predicate that ``column`` must satisfy for a row to be staged, and the rejection reason."""

    reason: str
    column: str
    test: str


@dataclass(frozen=True)
class Dataset:
    """A claims feed. ``provider``, ``code`` and ``volume`` hold the corresponding raw column names."""

    name: str
    raw_table: str
    staged_model: str
    provider: str
    code: str
    volume: str
    fields: tuple[SourceField, ...]
    rules: tuple[ValidationRule, ...]

    @property
    def raw_columns(self) -> list[str]:
        return [field.raw for field in self.fields]

    @property
    def staged_columns(self) -> list[str]:
        return [field.staged for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.raw for field in self.fields if field.need == "required"]

    @property
    def expected_columns(self) -> list[str]:
        """The columns in the source's declared schema, including the required ones."""
        return [field.raw for field in self.fields if field.need != "staged"]

    @property
    def raw_schema(self) -> str:
        """DDL schema of the raw table: source columns as unparsed strings, plus run date and load timestamp."""
        columns_ddl = ", ".join(f"{column} string" for column in self.raw_columns)
        return f"{columns_ddl}, run_date date, loaded_at timestamp"


# Inpatient claims: source-to-staging column mapping.
PART_A = Dataset(
    name="part_a",
    raw_table="claims_part_a",
    staged_model="stg_claims_parta",
    provider="rndrng_prvdr_ccn",
    code="drg_cd",
    volume="tot_dschrgs",
    fields=(
        SourceField("rndrng_prvdr_ccn", "provider_ccn", "text", "required"),
        SourceField("rndrng_prvdr_org_name", "provider_name", "text", "expected"),
        SourceField("rndrng_prvdr_state_abrvtn", "provider_state", "text", "required"),
        SourceField("drg_cd", "drg_code", "text", "required"),
        SourceField("drg_desc", "drg_description", "text", "expected"),
        SourceField("tot_dschrgs", "total_discharges", "count", "required"),
        SourceField("avg_submtd_cvrd_chrg", "avg_covered_charge", "amount", "expected"),
        SourceField("avg_ttl_pymt_amt", "avg_total_payment", "amount", "expected"),
        SourceField("avg_mdcr_pymt_amt", "avg_medicare_payment", "amount", "required"),
        SourceField("year", "claim_year", "count", "staged"),
    ),
    rules=(
        ValidationRule("ccn", "rndrng_prvdr_ccn", "IS NOT NULL"),
        ValidationRule("drg", "drg_cd", "IS NOT NULL"),
    ),
)

# Physician claims: source-to-staging column mapping.
PART_B = Dataset(
    name="part_b",
    raw_table="claims_part_b",
    staged_model="stg_claims_partb",
    provider="rndrng_npi",
    code="hcpcs_cd",
    volume="tot_srvcs",
    fields=(
        SourceField("rndrng_npi", "provider_npi", "text", "required"),
        SourceField("rndrng_prvdr_last_org_name", "provider_name", "text", "expected"),
        SourceField("rndrng_prvdr_type", "provider_specialty", "text", "required"),
        SourceField("rndrng_prvdr_state_abrvtn", "provider_state", "text", "required"),
        SourceField("rndrng_prvdr_city", "provider_city", "text", "staged"),
        SourceField("hcpcs_cd", "hcpcs_code", "text", "required"),
        SourceField("hcpcs_desc", "hcpcs_description", "text", "expected"),
        SourceField("hcpcs_drug_ind", "is_drug_indicator", "text", "staged"),
        SourceField("tot_benes", "total_beneficiaries", "count", "expected"),
        SourceField("tot_srvcs", "total_services", "count", "required"),
        SourceField(
            "tot_bene_day_srvcs", "total_beneficiary_day_services", "count", "staged"
        ),
        SourceField(
            "avg_mdcr_alowd_amt", "avg_medicare_allowed_amount", "amount", "expected"
        ),
        SourceField("avg_submtd_chrg", "avg_submitted_charge", "amount", "staged"),
        SourceField("avg_mdcr_pymt_amt", "avg_medicare_payment", "amount", "required"),
        SourceField(
            "avg_mdcr_stdzd_amt", "avg_medicare_standardized_amount", "amount", "staged"
        ),
        SourceField("year", "claim_year", "count", "staged"),
    ),
    rules=(
        ValidationRule("npi", "rndrng_npi", "IS NOT NULL"),
        ValidationRule("hcpcs", "hcpcs_cd", "IS NOT NULL"),
        ValidationRule("services", "total_services", "> 0"),
        ValidationRule("payment", "avg_medicare_payment", ">= 0"),
        ValidationRule(
            "year", "claim_year", f"BETWEEN {FIRST_CLAIM_YEAR} AND year(current_date())"
        ),
    ),
)

DATASETS = (PART_A, PART_B)
DATASET_NAMES = [dataset.name for dataset in DATASETS]
ALL_RAW_COLUMNS = sorted(
    {column for dataset in DATASETS for column in dataset.raw_columns}
)


def get_dataset(name: str) -> Dataset:
    """Look up a dataset by its exact name."""
    for dataset in DATASETS:
        if dataset.name == name:
            return dataset
    raise ValueError(f"unknown dataset {name!r}; choose from {DATASET_NAMES}")
