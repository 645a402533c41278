"""Incremental table updates whose cost scales with the new rows rather than the table size."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.datasets import PART_B
from claimwright.functions.clock import timestamp_literal
from claimwright.models.catalog import MODELS
from claimwright.models.intermediate import (
    CLAIM_VERSION_ORDER,
    PHYSICIAN_CLAIM_KEY,
    get_latest_claims,
)
from claimwright.models.staging import stage_claims
from claimwright.operators.frames import checkpoint_with_values, data_skipping_filter
from claimwright.operators.sizing import broadcast_if_small
from claimwright.operators.versions import MergeSpec
from claimwright.storage import files
from claimwright.storage.tables import Table, Warehouse

_CLAIM_VALUE_COLUMNS = ["total_services", "avg_medicare_payment", "run_date"]
_NON_FEATURE_COLUMNS = [
    "provider_city",
    "hcpcs_description",
    "is_drug_indicator",
    "avg_medicare_standardized_amount",
]
_SINGLE_LOAD_ID = "all"

_MERGE_ACTION = """CASE
    WHEN old IS NULL THEN 'inserted'
    WHEN run_date <= old.run_date THEN NULL
    WHEN total_services <> old.total_services OR avg_medicare_payment <> old.avg_medicare_payment THEN 'updated'
    ELSE 'confirmed'
END AS action"""


class CurrentClaims:
    """Maintains one current row per physician claim by upserting newly landed records.

    ``action`` records how each row was written: 'kept' by the initial load, 'inserted' by a merge, or
    replaced by a later run, as 'updated' if its values changed or 'confirmed' if they did not.
    """

    def __init__(self, warehouse: Warehouse):
        merge_spec = MergeSpec(PHYSICIAN_CLAIM_KEY, [*CLAIM_VERSION_ORDER, "action"])
        self.table = warehouse.table(
            "current_claims_part_b", ["claim_year", "batch_id"], merge_spec
        )

    def create(self, raw_df: DataFrame) -> "CurrentClaims":
        """Initialize the table from the raw physician claims if it does not exist."""
        if not self.table.exists():
            claims_df = get_latest_claims(
                stage_claims(raw_df, PART_B, keep=["run_date"])
            )
            self.table.add_changes(
                claims_df.selectExpr(
                    *PHYSICIAN_CLAIM_KEY, *_CLAIM_VALUE_COLUMNS, "'kept' AS action"
                ),
                0,
            )
        return self

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert raw records. Only a strictly later run replaces a row, so the merge is idempotent."""
        latest_df = get_latest_claims(stage_claims(raw_df, PART_B, keep=["run_date"]))
        updates_df, year_filter = checkpoint_with_values(latest_df, "claim_year")
        keys_df = broadcast_if_small(updates_df.select(*PHYSICIAN_CLAIM_KEY))
        pruned_df = self.table.read().where(
            year_filter & data_skipping_filter(updates_df, "provider_npi")
        )
        matched_df = pruned_df.join(keys_df, PHYSICIAN_CLAIM_KEY, "left_semi")
        old_values_df = matched_df.select(
            *PHYSICIAN_CLAIM_KEY, F.struct(*_CLAIM_VALUE_COLUMNS).alias("old")
        )
        joined_df = updates_df.join(old_values_df, PHYSICIAN_CLAIM_KEY, "left")
        changes_df = joined_df.selectExpr(
            *PHYSICIAN_CLAIM_KEY, *_CLAIM_VALUE_COLUMNS, _MERGE_ACTION
        ).where("action IS NOT NULL")
        self.table.add_changes(changes_df, self.table.next_batch_id())


def _load_signatures(
    raw_df: DataFrame, before: datetime | None
) -> dict[str, str | None]:
    """Map each load ID to a hash of its file listing, or to None if the DataFrame is not backed by files."""
    files_by_load = defaultdict(list)
    for path in sorted(raw_df.inputFiles()):
        if "load_id" in raw_df.columns and (
            load_match := re.search("/load_id=([^/]+)/", path)
        ):
            files_by_load[load_match[1]].append(path)
        else:
            files_by_load[_SINGLE_LOAD_ID] += [
                path,
                files.file_fingerprint(raw_df.sparkSession, unquote(path)),
            ]
    signatures = {
        load_id: hashlib.sha256(repr((paths, before)).encode()).hexdigest()
        for load_id, paths in files_by_load.items()
    }
    return signatures or {_SINGLE_LOAD_ID: None}


def _collect_load_stats(
    staging_table: Table, load_ids: list[str]
) -> dict[str, list[int]]:
    """Return the staged row count and latest ``loaded_at`` for each load and claim year."""
    staged_df = staging_table.read().where(F.col("load_id").isin(load_ids))
    stats_df = staged_df.groupBy("load_id", "claim_year").agg(
        F.count("*"), F.unix_micros(F.max("loaded_at"))
    )
    return {
        f"{load_id}/{year}": metrics for load_id, year, *metrics in stats_df.collect()
    }


def refresh_features(
    raw_df: DataFrame, warehouse: Warehouse, before: datetime | None = None
) -> list[int]:
    """Incrementally refresh the feature table from a full raw table and return the refreshed years.

    If ``before`` is set, only rows loaded earlier are used. Loads are compared by file listing, so only new and
    changed loads are read. Their staged rows are partitioned by year. A change affects its own year and, through
    growth rates, the next. Change detection includes row counts because a backfilled run may have an old
    ``loaded_at``. The state file is written last, so an interrupted refresh is retried on the next call.
    """
    model = MODELS["mart_ml_features"]
    feature_table = model.table(warehouse)
    staging_table = warehouse.table("feature_claims", ["load_id", "claim_year"])
    state_path = f"{feature_table.path}/_refreshed.json"
    prev_signatures, prev_stats = json.loads(
        files.read_metadata_file(warehouse.spark, state_path) or "[{}, {}]"
    )
    signatures = _load_signatures(raw_df, before)
    stale_ids = [
        load_id
        for load_id in signatures | prev_signatures
        if signatures.get(load_id) is None
        or signatures[load_id] != prev_signatures.get(load_id)
    ]
    if not stale_ids:
        return []

    raw_df = (
        raw_df.withColumn("load_id", F.lit(_SINGLE_LOAD_ID))
        if _SINGLE_LOAD_ID in signatures
        else raw_df
    )
    eligible_df = (
        raw_df.where(F.col("loaded_at") < timestamp_literal(before))
        if before
        else raw_df
    )
    staged_df = stage_claims(
        eligible_df.where(F.col("load_id").isin(stale_ids)),
        PART_B,
        keep=["loaded_at", "load_id"],
    )
    staging_table.replace_partitions(
        staged_df.drop(*_NON_FEATURE_COLUMNS), zip(stale_ids)
    )
    stats = {
        key: metrics
        for key, metrics in prev_stats.items()
        if key.partition("/")[0] not in stale_ids
    }
    stats |= _collect_load_stats(staging_table, stale_ids)

    changed_keys = [
        key for key in stats | prev_stats if stats.get(key) != prev_stats.get(key)
    ]
    years = sorted(
        {
            int(key.partition("/")[2]) + offset
            for key in changed_keys
            for offset in (0, 1)
        }
    )
    if years or not feature_table.exists():
        claims_df = staging_table.read().where(
            F.col("claim_year").isin([*years, *(year - 1 for year in years)])
        )
        features_df = model.audited(
            model.build(claims_df).where(F.col("claim_year").isin(years))
        )
        if feature_table.exists():
            feature_table.replace_partitions(features_df, zip(years))
        else:
            feature_table.replace(features_df)
    files.write_note(warehouse.spark, state_path, json.dumps([signatures, stats]))
    return years
