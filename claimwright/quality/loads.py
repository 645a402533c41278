"""Load audits: duplicates in the raw tables, source restatements and missing records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimwright.datasets import PART_B, Dataset
from claimwright.functions.numbers import money_ratio
from claimwright.models.intermediate import (
    CLAIM_VERSION_ORDER,
    PHYSICIAN_CLAIM_KEY,
    total_physician_payment,
)
from claimwright.models.staging import stage_claims
from claimwright.operators.frames import checkpoint_with_values
from claimwright.operators.lookup import join_lookup
from claimwright.operators.versions import deduplicate_by_max
from claimwright.sources.landing import LandingZone


def repeated_loads(claim_versions: DataFrame) -> DataFrame:
    """Measure how much duplicate loads of physician claims inflate each year's row counts and payments."""
    latest_claims = deduplicate_by_max(
        claim_versions,
        PHYSICIAN_CLAIM_KEY,
        CLAIM_VERSION_ORDER,
        F.expr("count(*) AS row_count"),
        F.expr("min(run_date) < max(run_date) AS reloaded"),
        F.expr("""min(total_services) < max(total_services)
               OR min(avg_medicare_payment) < max(avg_medicare_payment) AS restated"""),
        total_physician_payment().alias("stored_payment"),
    )
    return (
        latest_claims.groupBy("claim_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("claim_count"),
            F.count_if("reloaded").alias("reloaded_claims"),
            F.count_if("restated").alias("restated_claims"),
            F.sum("stored_payment").alias("stored_payment"),
            total_physician_payment().alias("current_payment"),
        )
        .withColumn("inflation", money_ratio("stored_payment", "current_payment"))
    )


def _accepted_run_dates(zone: LandingZone, dataset: Dataset) -> DataFrame:
    return (
        zone.accepted_pulls.where(F.col("dataset") == dataset.name)
        .select("run_date")
        .distinct()
    )


def find_restatements(zone: LandingZone) -> DataFrame:
    """Return physician claims that the source added, removed or restated between each year's last two runs."""
    # Each window partition has only one row per run date in the year.
    recency_window = Window.partitionBy(F.year("run_date")).orderBy(F.desc("run_date"))
    run_pairs, run_date_filter = checkpoint_with_values(
        _accepted_run_dates(zone, PART_B)
        .select(
            F.col("run_date").alias("later_run"),
            F.lead("run_date").over(recency_window).alias("earlier_run"),
            F.row_number().over(recency_window).alias("recency"),
        )
        .where("recency = 1 AND earlier_run IS NOT NULL")
        .selectExpr(
            "explode(array(earlier_run, later_run)) AS run_date",
            "earlier_run",
            "later_run",
        ),
        "run_date",
    )
    # Filter to the two compared dates per calendar year to avoid parsing any other pages.
    claims = stage_claims(
        zone.records(PART_B).where(run_date_filter), PART_B, keep=["run_date"]
    )
    metrics_struct = (
        "struct(total_services AS services, avg_medicare_payment AS payment)"
    )
    return (
        join_lookup(
            claims.select(*PHYSICIAN_CLAIM_KEY, *CLAIM_VERSION_ORDER),
            run_pairs,
            ["run_date"],
        )
        .groupBy("earlier_run", "later_run", *PHYSICIAN_CLAIM_KEY)
        .agg(
            F.expr(
                f"max({metrics_struct}) FILTER (WHERE run_date = earlier_run) AS old"
            ),
            F.expr(f"max({metrics_struct}) FILTER (WHERE run_date = later_run) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "later_run AS run_date",
            *PHYSICIAN_CLAIM_KEY,
            "earlier_run AS previous_run_date",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'restated' END AS change_type",
            "old.services AS old_services",
            "new.services AS new_services",
            "old.payment AS old_payment",
            "new.payment AS new_payment",
        )
    )


def reconcile_loads(
    zone: LandingZone, raw_claims: DataFrame, dataset: Dataset
) -> DataFrame:
    """Reconcile each run's landed records against its raw rows by provider and code.

    Both sides are counted per provider and code, and the smaller count is the number of matches.
    Comparing counts instead of joining rows avoids fan-out on duplicate keys.
    """
    keys = ["run_date", dataset.provider, dataset.code]
    landed_keys = zone.records(dataset, [dataset.provider, dataset.code]).selectExpr(
        *keys, "true AS landed"
    )
    raw_keys = join_lookup(
        raw_claims.select(*keys),
        _accepted_run_dates(zone, dataset),
        ["run_date"],
        "left_semi",
    )
    return (
        landed_keys.unionByName(raw_keys.selectExpr(*keys, "false AS landed"))
        .groupBy(*keys)
        .agg(
            F.expr("count_if(landed) AS landed_rows"),
            F.expr("count_if(NOT landed) AS raw_rows"),
        )
        .groupBy(F.lit(dataset.name).alias("dataset"), "run_date")
        .agg(
            F.expr("sum(landed_rows) AS landed_rows"),
            F.expr("sum(raw_rows) AS raw_rows"),
            F.expr("sum(least(landed_rows, raw_rows)) AS matched_rows"),
        )
        .selectExpr(
            "*",
            "landed_rows - matched_rows AS missing_rows",
            "raw_rows - matched_rows AS surplus_rows",
            "landed_rows = matched_rows AND raw_rows = matched_rows AS balanced",
        )
    )
