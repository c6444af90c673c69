"""Data quality jobs for warehouse tables and registers. These jobs never modify their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tenderscreen.operators.loading import quality
from tenderscreen.session import new_checkpoint_path
from tenderscreen.sources.reports import write_json, write_table
from tenderscreen.sources.warehouse import Warehouse, read_tables


def post_load_checks(
    spark: SparkSession, data_dir: str, out: str | None = None, gate: bool = False
) -> DataFrame:
    """Run post-load data quality checks and write the findings and their counts.

    If ``gate`` is true and there are findings, raise ``DataQualityError`` after writing them.
    """
    out = out or new_checkpoint_path(spark, "report")
    tables = read_tables(
        spark, data_dir, "procurements", "contracts", "bids", "source_documents"
    )
    findings = write_table(quality.post_load_findings(*tables), f"{out}/findings")
    counts = findings.groupBy("check_name").agg(count("*").alias("findings"))
    write_json(counts, f"{out}/counts.json")
    if gate and not findings.isEmpty():
        raise quality.DataQualityError(f"The checks have findings; see {out}")
    return findings


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report register entries that violate required-field, value or foreign key constraints."""
    return quality.register_violations(Warehouse.open(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, tax ID and referential integrity violations in the five loaded tables."""
    return quality.key_violations(Warehouse.open(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's reported contract count per firm with the stored count."""
    tables = read_tables(spark, data_dir, "firm_records", "contracts", "participations")
    return quality.reconcile_claims(*tables)
