"""Ingest raw product exports into cleaned tables and the versioned feature store."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.sql import literal, aliased_columns, with_columns
from holdfast.product.cleaning import ProductTables, clean_all, with_ingestion_time
from holdfast.product.features import filter_as_of, build_feature_table
from holdfast.product.quality import profile_data_quality
from holdfast.session import run_concurrently, map_concurrently
from holdfast.settings import VERSION_FORMAT
from holdfast.sources.datasets import CUSTOMER_FEATURES, Dataset
from holdfast.sources.exports import read_exports
from holdfast.sources.reports import round_floats
from holdfast.sources.scratch import staging
from holdfast.sources.tables import create_small_dataframe, union
from holdfast.sources.warehouse import TABLE_WRITE_OPTIONS, Warehouse

CLEANED_TABLES = "cleaned"


def ingest_exports(
    warehouse: Warehouse,
    exports_dir: str,
    as_of: datetime,
    version: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Clean the four CSV exports in ``exports_dir``, overwrite the cleaned tables and publish their features.

    All exports are validated before anything is written. Returns a data quality profile per cleaned table,
    which is also recorded in the new feature version's ledger row. ``single_line`` is passed to ``read_exports``.
    """
    spark = warehouse.spark
    raw_tables = ProductTables(
        *read_exports(
            spark, exports_dir, ProductTables._fields, single_line, spread=False
        )
    )
    with staging(spark, **TABLE_WRITE_OPTIONS) as stage, warehouse.publish(
        CLEANED_TABLES
    ) as release:
        cleaned_tables = release.write_all(
            **with_ingestion_time(clean_all(raw_tables, stage=stage))._asdict()
        )

    profiles = union(
        map_concurrently(
            spark,
            lambda name: profile_data_quality(cleaned_tables[name], name),
            cleaned_tables,
        )
    )
    quality_rows, features = run_concurrently(
        spark,
        profiles.collect,
        lambda: build_feature_table(ProductTables(**cleaned_tables), as_of),
    )
    metadata = {
        "as_of": as_of.isoformat(),
        "quality": round_floats([row.asDict() for row in quality_rows]),
    }
    Dataset(warehouse, CUSTOMER_FEATURES).save(features, version, metadata)
    return create_small_dataframe(spark, quality_rows, profiles.schema.toDDL())


def load_cleaned_tables(warehouse: Warehouse) -> ProductTables:
    """Load the cleaned tables from the latest ingestion run."""
    release = warehouse.current(CLEANED_TABLES)
    return ProductTables(*map(release.read, ProductTables._fields))


def backfill_snapshots(
    warehouse: Warehouse,
    cleaned_tables: ProductTables,
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Backfill point-in-time feature snapshots, each versioned by its as-of timestamp.

    Returns the snapshot rows with their ``version`` and an ``is_latest`` flag marking the store's latest version.
    """
    feature_store = Dataset(warehouse, CUSTOMER_FEATURES)
    as_of_by_version = {
        as_of.strftime(VERSION_FORMAT): as_of for as_of in snapshot_times
    }

    def rebuild_snapshot(version: str) -> DataFrame:
        as_of = as_of_by_version[version]
        snapshot = feature_store.save(
            build_feature_table(filter_as_of(cleaned_tables, as_of), as_of),
            version,
            {"as_of": as_of.isoformat()},
        )
        return snapshot.select(*aliased_columns(version=literal(version)), "*")

    snapshots = union(
        map_concurrently(warehouse.spark, rebuild_snapshot, as_of_by_version)
    )
    return with_columns(
        snapshots, {"is_latest": f"version = {literal(max(feature_store.versions()))}"}
    )
