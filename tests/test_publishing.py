"""Every published table must be readable by its name alone."""

from claimwright.duckdb_sql import has_statement
from claimwright.plans.publish import NamedTables
from claimwright.plans.queries import publish_named_tables
from claimwright.storage.tables import Warehouse
from tests.comparing import expected_rows


def test_published_tables_match_their_queries_and_reflect_overwrites(
    spark, warehouse, awkward_data
):
    published = {
        row.table_name: row
        for row in publish_named_tables(spark, awkward_data, warehouse.root).collect()
    }
    assert len(published) == 25 and published["claims_part_b"].row_count >= 1500
    for name in filter(has_statement, published):
        rows = [
            row
            for row in expected_rows(name, awkward_data).to_pylist()
            if not row.get("passed")
        ]
        provider_ids = {
            row.get(column)
            for row in rows
            for column in ("provider_npi", "provider_ccn", "provider_id")
        }
        assert (published[name].row_count, published[name].provider_count or 0) == (
            len(rows),
            len(provider_ids - {None}),
        )

    named_tables = NamedTables(Warehouse(spark, warehouse.root))
    dictionary_rows = (
        named_tables.read("data_dictionary")
        .where("table_name = 'mart_ml_features'")
        .dropna()
        .collect()
    )
    assert [(row.field, row.type) for row in dictionary_rows] == named_tables.read(
        "mart_ml_features"
    ).dtypes
    warehouse.store("report/eda_correlations", spark.range(3))
    assert named_tables.read("eda_correlations").count() == 3
