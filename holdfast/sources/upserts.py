"""A keyed, partitioned Parquet table that supports incremental upserts without full rewrites."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from holdfast.operators.dedupe import keep_last_per_key
from holdfast.sources import files
from holdfast.sources.warehouse import TABLE_WRITE_OPTIONS, Release, Warehouse

DataFrameTransform = Callable[[DataFrame], DataFrame]


def keep_latest_per_key(*key: str) -> DataFrameTransform:
    """Return the standard merge function, which keeps the row from the latest layer for each key."""
    return lambda df: keep_last_per_key(df, key, "_layer")


class UpsertResult(NamedTuple):
    """The rows written by an upsert and the partitions it affected."""

    rows: DataFrame
    partitions: set[str]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each upsert adds a layer to the affected partitions, and reads merge those layers.

    ``merge`` reduces the rows of each key to one, and can order them by their ``_layer`` sequence number.
    ``partition`` is a SQL expression that derives a path-safe partition name from the key.

    A layer is compacted with all newer layers once it is no larger than their combined size, so layer count
    and write amplification grow logarithmically with partition size. A single manifest lists the active
    layers, so readers never scan obsolete ones.

    With ``sort_by``, each layer is rebalanced into a small number of files and sorted to enable data skipping.
    Set ``dealt`` if incoming changes already have suitably sized partitions: they are then sorted within
    partitions without rebalancing.
    """

    warehouse: Warehouse
    name: str
    merge: DataFrameTransform
    partition: str = "'all'"
    sort_by: Sequence[str] = ()
    dealt: bool = False

    def notes(self) -> dict[str, Any] | None:
        """Return the metadata of the latest commit, or None if there are no commits."""
        release = self.warehouse.find("tables", self.name)
        return release.read_json("manifest")["notes"] if release else None

    def read(
        self,
        partition_filter: Callable[[str], bool] = bool,
        key_filter: DataFrameTransform = lambda df: df,
    ) -> DataFrame:
        """Read the partitions that match ``partition_filter``.

        ``key_filter`` can select a subset of keys before the merge, which avoids merging the rest.
        """
        manifest = self.warehouse.current("tables", self.name).read_json("manifest")
        layer_groups = [
            layers
            for partition, layers in manifest["layers"].items()
            if partition_filter(partition)
        ]
        df = key_filter(
            self._scan(
                manifest["schema"], (group for group in layer_groups if len(group) == 1)
            )
        )
        if groups_to_merge := [group for group in layer_groups if len(group) > 1]:
            merged_df = self.merge(
                key_filter(self._scan(manifest["schema"], groups_to_merge))
            )
            df = df.unionByName(merged_df, allowMissingColumns=True)
        return df.drop("_layer")

    def upsert(self, changes: DataFrame, **metadata: Any) -> UpsertResult:
        """Upsert rows in a single commit. Keys must be unique within ``changes``."""
        previous_release = self.warehouse.find("tables", self.name)
        return self._publish(
            changes,
            (
                previous_release.read_json("manifest")["layers"]
                if previous_release
                else {}
            ),
            metadata,
        )

    def replace(self, df: DataFrame, **metadata: Any) -> UpsertResult:
        """Replace the table's contents. Keys must be unique within ``df``."""
        return self._publish(df, {}, metadata)

    def _publish(
        self, changes: DataFrame, layers: dict[str, list], metadata: dict[str, Any]
    ) -> UpsertResult:
        schema = changes.schema.toNullable().toDDL()
        layers_to_compact = {}
        with self.warehouse.publish("tables", self.name) as release:
            new_layers = self._write(release, "changes", changes, self.dealt)
            for partition, layer in new_layers.items():
                group = [*layers.get(partition, ()), layer]
                sizes = [size for _, size in group]
                compact_from = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(group),
                )
                layers[partition], layers_to_compact[partition] = (
                    group[:compact_from],
                    group[compact_from:],
                )
            if any(layers_to_compact.values()):
                compacted_df = self.merge(
                    self._scan(schema, layers_to_compact.values())
                ).select(*changes.columns)
                for partition, layer in self._write(
                    release, "merged", compacted_df
                ).items():
                    layers[partition].append(layer)
            release.write_json(
                "manifest", {"schema": schema, "layers": layers, "notes": metadata}
            )
        return UpsertResult(
            self._scan(schema, [new_layers.values()]).drop("_layer"), set(new_layers)
        )

    def _write(
        self, release: Release, table: str, df: DataFrame, skip_rebalance: bool = False
    ) -> dict[str, tuple[str, int]]:
        """Write one layer per partition and return each layer's folder and size, keyed by partition."""
        spark = df.sparkSession
        path = f"{release.path}/{table}"
        layer_df = df.selectExpr(
            "*", f"{release.sequence} AS _layer", f"string({self.partition}) AS part"
        )
        if self.sort_by:
            layer_df = (
                layer_df if skip_rebalance else layer_df.hint("rebalance", "part")
            ).sortWithinPartitions("part", *self.sort_by)
        layer_df.write.options(**TABLE_WRITE_OPTIONS).partitionBy("part").parquet(path)
        return {
            name.removeprefix("part="): (
                f"{release.name}/{table}/{name}",
                files.size(spark, f"{path}/{name}"),
            )
            for name in files.names(spark, path)
            if name.startswith("part=")
        }

    def _scan(
        self, schema: str, layer_groups: Iterable[Iterable[Sequence]]
    ) -> DataFrame:
        root = self.warehouse.folder("tables", self.name)
        folders = (f"{root}/{folder}" for group in layer_groups for folder, _ in group)
        return self.warehouse.spark.read.schema(f"{schema}, _layer int").parquet(
            *folders
        )
