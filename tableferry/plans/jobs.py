"""Ready-to-run jobs over a folder of warehouse tables.

Each job takes a Spark session and ``tables_dir``, a folder holding the migration's tables as
Parquet (``catalog_tables``, ``catalog_columns``, ``copy_manifest``, ``run_events``,
``wh_payments``, ``lake_payments`` and, for the lake copy, ``orders``), and returns a DataFrame.
Jobs with side effects (creating targets, writing copies, appending to the audit log) do them in
a fresh folder under the cluster's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pathlib import Path


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.values import utc_month
from tableferry.operators import catalog, discover, ledger, meaning, profile, reconcile, schema, scope
from tableferry.plans import ddl, migrate
from tableferry.sources import lake, manifest
from tableferry.sources.endpoints import LakeEndpoint
from tableferry.workspace import materialize, read_table, work_area

DEFAULT_SCHEMA = scope.DEFAULT_SCHEMA
PAYMENTS_KEY = "payment_id"
#: A planned target schema with types that are narrower than, or just different from, the source's.
NARROW_PAYMENT_TYPES = {
    "payment_id": "double", "merchant_id": "int", "amount": "decimal(6,2)", "fee": "float", "status": "varchar(7)",
    "created_at": "date", "booked_on": "timestamp", "note": "varchar(255)",
}
NOT_NULL_PAYMENT_COLUMNS = ["payment_id", "merchant_id", "amount", "currency", "status", "created_at"]


def _tables(spark, d):
    return read_table(spark, d, "catalog_tables")


def _columns(spark, d):
    return read_table(spark, d, "catalog_columns")


def _manifest(spark, d):
    return read_table(spark, d, "copy_manifest")


def _events(spark, d):
    return read_table(spark, d, "run_events")


def _payments(spark, d):
    return read_table(spark, d, "wh_payments"), read_table(spark, d, "lake_payments")


# ---------------------------------------------------------------- catalog


def catalog_base_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every base table, ordered by schema, table and position."""
    return catalog.base_columns(_tables(spark, tables_dir), _columns(spark, tables_dir))


def catalog_base_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base tables with at least one column, once each."""
    return catalog.base_tables(_tables(spark, tables_dir), _columns(spark, tables_dir))


def catalog_schema_tables(spark: SparkSession, tables_dir: str, schema_name: str = DEFAULT_SCHEMA) -> DataFrame:
    """Distinct tables of one schema in the column catalog, for a whole-schema copy."""
    return catalog.schema_tables(_columns(spark, tables_dir), schema_name)


def catalog_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column catalog without whole-row duplicates."""
    return catalog.dedup(_columns(spark, tables_dir))


# ---------------------------------------------------------------- schema translation


def schema_map_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.map_types(_columns(spark, tables_dir))


def schema_map_nullability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.map_nullability(_columns(spark, tables_dir))


def schema_column_defs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.column_defs(_tables(spark, tables_dir), _columns(spark, tables_dir))


def schema_column_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.column_lists(schema.column_defs(_tables(spark, tables_dir), _columns(spark, tables_dir)))


def schema_spark_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.spark_types(_columns(spark, tables_dir))


def schema_unmapped_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema.unmapped_types(_columns(spark, tables_dir))


def schema_ddl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.schema_ddl(_tables(spark, tables_dir), _columns(spark, tables_dir), _manifest(spark, tables_dir))


def schema_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the payments source against its lake copy: missing, extra, retyped or moved."""
    src, tgt = _payments(spark, tables_dir)
    return schema.compare_schemas(src, tgt)


# ---------------------------------------------------------------- scope


def scope_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.namespaces(_tables(spark, tables_dir), _manifest(spark, tables_dir))


def scope_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.tables_in_scope(_tables(spark, tables_dir), _manifest(spark, tables_dir))


def scope_partition_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.partition_columns(_tables(spark, tables_dir), _manifest(spark, tables_dir))


def transfer_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.work_list(_manifest(spark, tables_dir))


def manifest_validation(spark: SparkSession, tables_dir: str, set_aside: str | None = None) -> DataFrame:
    """One verdict per manifest line; lines not 'ok' or 'repeat' are written, with it, to the new folder ``set_aside``.

    Without a path they go to a folder of their own under the shared folder.
    """
    verdicts = scope.validate_manifest(
        _manifest(spark, tables_dir), _tables(spark, tables_dir), _columns(spark, tables_dir)
    )
    path = set_aside or work_area(spark, "manifest-set-aside")
    m = _manifest(spark, tables_dir)
    bad = verdicts.where(~F.col("verdict").isin("ok", "repeat")).select("entry_id", "verdict")
    m.join(bad, "entry_id").write.mode("errorifexists").parquet(path)
    return verdicts


def estate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.estate_inventory(_tables(spark, tables_dir), _columns(spark, tables_dir), _manifest(spark, tables_dir))


# ---------------------------------------------------------------- target creation


def create_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the in-scope namespaces in a new, empty lake catalog."""
    target = ddl.LakeCatalog(spark, work_area(spark, "target-catalog"))
    return ddl.create_namespaces(target, _tables(spark, tables_dir), _manifest(spark, tables_dir))


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create every in-scope table, empty and typed, in a new lake catalog; one outcome per table."""
    target = ddl.LakeCatalog(spark, work_area(spark, "target-catalog"))
    t, m = _tables(spark, tables_dir), _manifest(spark, tables_dir)
    ddl.create_namespaces(target, t, m)
    return ddl.create_tables(target, t, _columns(spark, tables_dir), m)


def create_target_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole DDL job against a new lake catalog."""
    target = ddl.LakeCatalog(spark, work_area(spark, "target-catalog"))
    return ddl.create_target_tables(target, _tables(spark, tables_dir), _columns(spark, tables_dir), _manifest(spark, tables_dir))


# ---------------------------------------------------------------- audit log


def audit_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.current_state(_events(spark, tables_dir))


def audit_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.pending(ledger.current_state(_events(spark, tables_dir)))


def audit_resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.resume_plan(scope.work_list(_manifest(spark, tables_dir)), ledger.current_state(_events(spark, tables_dir)))


def audit_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.run_summary(_events(spark, tables_dir))


def audit_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.errors(_events(spark, tables_dir))


def migration_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.status_report(
        scope.work_list(_manifest(spark, tables_dir)), _tables(spark, tables_dir), _events(spark, tables_dir)
    )


def audit_seed(spark: SparkSession, tables_dir: str, clock: str = "2025-01-01 00:00:00") -> DataFrame:
    """Seed a new audit log with one not-started event per catalog base table."""
    log = ledger.Ledger.create(spark, work_area(spark, "audit-log"))
    base = catalog.base_tables(_tables(spark, tables_dir), _columns(spark, tables_dir))
    seeded = log.seed(base.select(F.col("table_schema").alias("dataset"), "table_name"), clock=clock)
    return seeded.select(
        "dataset", "table_name", "status", "start", "finish", *ledger.COUNTS, "error", "seq"
    )


# ---------------------------------------------------------------- reconciliation


def reconcile_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.reconcile(*_payments(spark, tables_dir))


def recon_counts(spark: SparkSession, tables_dir: str, label: str = "FIN_0000.WH_PAYMENTS") -> DataFrame:
    return reconcile.compare_counts(*_payments(spark, tables_dir), label=label)


def recon_unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.unmatched_rows(*_payments(spark, tables_dir))


def recon_unmatched_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.unmatched_count(*_payments(spark, tables_dir))


def recon_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.verdicts(*_payments(spark, tables_dir))


def recon_key_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.key_differences(*_payments(spark, tables_dir), key=PAYMENTS_KEY)


def drift_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What happened to the payments' values on the way to their copy."""
    return reconcile.drift_causes(*_payments(spark, tables_dir), key=PAYMENTS_KEY)


def find_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key that each column of the order tables refers to, and the rows that it leaves orphaned."""
    names = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]
    return discover.find_references({name: read_table(spark, tables_dir, name) for name in names})


def find_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that identify a row in three tables that declare no key."""
    found = [
        discover.find_keys(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "key_columns", "num_columns")
        for name in ("wh_payments", "orders", "lineitem")
    ]
    return found[0].union(found[1]).union(found[2])


def json_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the devices' state column holds."""
    return discover.json_structure(read_table(spark, tables_dir, "wh_devices"), "state")


def recon_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and amounts per month and currency, in the source and in its copy."""
    groups = {"month": utc_month("created_at"), "currency": F.col("currency")}
    return reconcile.totals(*_payments(spark, tables_dir), groups, "amount")


def recon_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, _ = _payments(spark, tables_dir)
    return reconcile.hash_sample(src, PAYMENTS_KEY, seed=123, fraction=0.1)


def recon_sampled_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.sampled_unmatched_rows(*_payments(spark, tables_dir), key=PAYMENTS_KEY)


def recon_sampled_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.sampled_estimate(*_payments(spark, tables_dir), key=PAYMENTS_KEY)


def store_unmatched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows that differ, both ways, to a shared folder and return them as read back."""
    diff = reconcile.difference_rows(*_payments(spark, tables_dir))
    path = work_area(spark, "difference-rows")
    diff.write.mode("errorifexists").parquet(path)
    return spark.read.schema(diff.schema).parquet(path)


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, tgt = _payments(spark, tables_dir)
    return reconcile.not_null_violations(tgt, NOT_NULL_PAYMENT_COLUMNS)


def lake_copy_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy orders to a lake folder partitioned by status, read it back by name and reconcile."""
    orders = read_table(spark, tables_dir, "orders")
    path = lake.write_lake(orders, work_area(spark, "lake"), "sales", "orders", "overwrite", "o_orderstatus")
    copy = lake.read_lake(spark, path, orders.schema)
    return reconcile.reconcile(orders, copy).select(*reconcile.SUMMARY_COLUMNS)


def recon_map_and_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that differ between source and copy once maps and JSON are compared by meaning."""
    src, tgt = (read_table(spark, tables_dir, t) for t in ("wh_devices", "lake_devices"))
    return meaning.differences_by_meaning(src, tgt, "device_id", "settings", ["state"])


def repair_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a repaired version of the payments copy, prove it against the source, and report what it took."""
    src, tgt = _payments(spark, tables_dir)
    plan = materialize(reconcile.repair_plan(src, tgt, PAYMENTS_KEY), spark, "repair-plan")
    fixed = materialize(reconcile.repaired(src, tgt, PAYMENTS_KEY, plan), spark, "repaired-copy")
    _require_intact(src, fixed)
    return reconcile.repair_summary(plan)


def _require_intact(source: DataFrame, copy: DataFrame) -> None:
    found = reconcile.reconcile(source, copy).first()
    if found["status"] != "F":
        raise RuntimeError(f"the copy differs from its source: {found.asDict()}")


def type_change_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the payments table that a narrower target schema could not hold."""
    src, _ = _payments(spark, tables_dir)
    return schema.type_change_loss(src, NARROW_PAYMENT_TYPES)


def copy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the devices into a lake table partitioned by region and reconcile each region."""
    src = read_table(spark, tables_dir, "wh_devices")
    copy = lake.LakeTable(spark, work_area(spark, "devices-by-region")).create(src.schema, "region")
    copy.write(src)
    return reconcile.reconcile_by(src, copy.read(), "region")


# ---------------------------------------------------------------- profiling


def _profile(spark, tables_dir, metrics=None):
    src, _ = _payments(spark, tables_dir)
    return profile.profile(src, schema_name="FIN_0000", table_name="wh_payments", metrics=metrics)


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _profile(spark, tables_dir)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, _ = _payments(spark, tables_dir)
    return profile.column_list(src, "FIN_0000", "wh_payments")


def _metric_job(*metrics):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _profile(spark, tables_dir, list(metrics)).select("column_names", *metrics)

    return job


profile_row_count = _metric_job("num_rows")
profile_nulls = _metric_job("num_null")
profile_whitespace = _metric_job("num_spaces")
profile_blanks = _metric_job("num_blank")
profile_moments = _metric_job("count", "mean", "stddev")
profile_min_max = _metric_job("min", "max")
profile_extreme_counts = _metric_job("counts_min", "counts_max")
profile_distinct = _metric_job("num_distinct")
profile_most_frequent = _metric_job("most_freq_value", "most_freq_value_count")
profile_least_frequent = _metric_job("least_freq_value", "least_freq_value_count")


def profile_approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    src, _ = _payments(spark, tables_dir)
    return profile.approx_distinct(src)


def profile_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.compare_profiles(*_payments(spark, tables_dir))


def suggest_partition_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.suggest_partition_column(_profile(spark, tables_dir))


# ---------------------------------------------------------------- sinks and the copy job


def sink_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payments table to <storage>/fin/wh_payments, unpartitioned, and read it back."""
    src, _ = _payments(spark, tables_dir)
    path = lake.write_lake(src, work_area(spark, "storage"), "fin", "wh_payments", "overwrite")
    return lake.read_lake(spark, path, src.schema)


def sink_lake_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the payments table partitioned by booked_on and read it back with the source schema."""
    src, _ = _payments(spark, tables_dir)
    path = lake.write_lake(src, work_area(spark, "storage"), "fin", "wh_payments", "overwrite", "booked_on")
    return lake.read_lake(spark, path, src.schema)


def sink_table_list(spark: SparkSession, tables_dir: str, schema_name: str = DEFAULT_SCHEMA) -> DataFrame:
    """Export one schema's table list as CSV with a header and read the file back."""
    path = work_area(spark, "table-list")
    manifest.write_table_list(catalog.schema_table_list(_tables(spark, tables_dir), schema_name), path)
    return manifest.read_table_list(spark, path)


def transfer_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of the payments table into an empty lake target, reconciled and logged."""
    src_dir = tables_dir.rstrip("/")
    source = LakeEndpoint(spark, src_dir, locate=lambda s, t: f"{src_dir}/wh_payments.parquet")
    target = LakeEndpoint(spark, work_area(spark, "target"))
    log = ledger.Ledger.create(spark, work_area(spark, "audit-log"))
    out = migrate.transfer_table(spark, source, target, log, "FIN_0000", "WH_PAYMENTS")
    return spark.createDataFrame([tuple(out[c] for c in migrate.OUTCOME_COLUMNS)], migrate.OUTCOME_SCHEMA)




SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Plain SQL stating what some jobs return, keyed by job name, for checking them in another engine.

    The SQL reads the same tables registered as views under their names (DuckDB dialect).
    """
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
