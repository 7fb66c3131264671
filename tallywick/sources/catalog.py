"""Parquet tables with explicit schemas in the session catalog.

Tables are external: an update writes new files and then points the catalog at them. Files are never deleted, so an
interrupted run cannot corrupt existing data.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.functions.columns import (
    as_column,
    as_columns,
    isin_numbers,
    quoted,
    sql_string_literal,
)
from tallywick.operators.bounded import collect_bounded, create_local_dataframe
from tallywick.operators.merging import update_by_key, upsert
from tallywick.sources.files import (
    exists,
    glob_paths,
    qualify_path,
    read_json,
    write_json,
)
from tallywick.sources.versions import VersionedFolder

_TABLE_COMMENT = "A versioned table kept by tallywick"
_BUCKETS_FILE = "_buckets.json"
_TARGET_BUCKET_BYTES = 128 << 20
_MIN_BUCKETS = 8


def table_name(spark: SparkSession, prefix: str, path: str) -> str:
    """Return a deterministic table name that is unique to ``path``."""
    return f"{prefix}_{hashlib.sha256(qualify_path(spark, path).encode()).hexdigest()[:12]}"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: rows are hashed by ``key`` into ``count`` buckets, each sorted by ``key``."""

    key: str
    count: int

    @classmethod
    def for_size(cls, key: str, table_bytes: int) -> BucketSpec:
        return cls(
            key, max(_MIN_BUCKETS, math.ceil(table_bytes / _TARGET_BUCKET_BYTES))
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.count, as_column(self.key))


@dataclass(frozen=True)
class CatalogTable:
    """A table that publishes a new version on every update.

    With ``buckets``, an update on the bucket key shuffles only the incoming rows. Each task merges one existing
    bucket with the matching updates and rewrites that bucket.
    """

    name: str
    folder: VersionedFolder
    buckets: BucketSpec | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType,
        path: str,
        data: Sequence[Sequence] | DataFrame = (),
        buckets: BucketSpec | None = None,
    ) -> CatalogTable:
        """Create the table under ``path``, optionally populated with ``data``.

        If this library already registered a table with this name, its catalog entry is replaced and its files are kept.
        A name conflict with any other table raises ``FileExistsError``.
        """
        _unregister_table(spark, name)
        table = cls(name, VersionedFolder(spark, path), buckets)
        df = (
            data.to(schema)
            if isinstance(data, DataFrame)
            else create_local_dataframe(spark, data, schema)
        )
        _create_external_table(
            spark,
            name,
            schema,
            table._write(table._dealt(df)),
            _build_bucket_clause(buckets),
        )
        return table

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, schema: StructType, path: str
    ) -> CatalogTable | None:
        """Register and return the existing table under ``path``, or return None if it has no published version."""
        folder = VersionedFolder(spark, path)
        if (location := folder.latest()) is None:
            return None
        spec_path = f"{location}/{_BUCKETS_FILE}"
        buckets = (
            BucketSpec(**read_json(spark, spec_path))
            if exists(spark, spec_path)
            else None
        )
        _unregister_table(spark, name)
        _create_external_table(
            spark, name, schema, location, _build_bucket_clause(buckets)
        )
        return cls(name, folder, buckets)

    def read(self) -> DataFrame:
        return self.folder.spark.table(quoted(self.name))

    def insert(self, df: DataFrame, columns: Sequence[str] | None = None) -> None:
        """Append ``df`` by column position, or insert only ``columns`` by name and leave the rest null."""
        source_df = (
            df.select(as_columns(columns)) if columns else df.toDF(*self.read().columns)
        )
        columns_sql = ", ".join(map(quoted, source_df.columns))
        statement = (
            f"INSERT INTO {quoted(self.name)} ({columns_sql}) SELECT * FROM {{source}}"
        )
        self.folder.spark.sql(statement, source=self._dealt(source_df))

    def add_column(self, column: str, data_type: str) -> None:
        """Add a column without rewriting any files. The column is null for existing rows."""
        self.folder.spark.sql(
            f"ALTER TABLE {quoted(self.name)} ADD COLUMNS ({quoted(column)} {data_type})"
        )

    def update(self, updates_df: DataFrame, key: str) -> None:
        """Overwrite columns with those of ``updates_df``, joining on ``key``. Unmatched rows get null values."""
        self._replace(update_by_key(self.read(), self._aligned(updates_df, key), key))

    def upsert(self, updates_df: DataFrame, key: str) -> None:
        """Upsert ``updates_df``, which must have one row per key. Columns it omits keep their existing values."""
        self._replace(upsert(self.read(), self._aligned(updates_df, key), key))

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key, if present, to avoid writing one file per task per bucket."""
        return (
            self.buckets.dealt(df)
            if self.buckets and self.buckets.key in df.columns
            else df
        )

    def _aligned(self, updates_df: DataFrame, key: str) -> DataFrame:
        """Co-partition the updates with the table. The key is cast first because its hash depends on its type."""
        if not self.buckets or key != self.buckets.key:
            return updates_df
        cast_df = updates_df.withColumn(
            key, as_column(key).cast(self.read().schema[key].dataType)
        )
        return self.buckets.dealt(cast_df).hint("merge")

    def _replace(self, df: DataFrame) -> None:
        location = qualify_path(self.folder.spark, self._write(df))
        self.folder.spark.sql(
            f"ALTER TABLE {quoted(self.name)} SET LOCATION {sql_string_literal(location)}"
        )

    def _write(self, df: DataFrame) -> str:
        if not self.buckets:
            return self.folder.publish(df.write.format("parquet"))

        def write_bucket_spec(version_path: str) -> None:
            write_json(
                self.folder.spark,
                f"{version_path}/{_BUCKETS_FILE}",
                asdict(self.buckets),
            )

        return self.folder.publish(
            _BucketWriter(df, self.buckets), complete=write_bucket_spec
        )


@dataclass(frozen=True)
class _BucketWriter:
    """Writer that uses a temporary external table, since Spark only supports bucketed writes to tables."""

    rows: DataFrame
    buckets: BucketSpec

    def save(self, path: str) -> None:
        spark = self.rows.sparkSession
        temp_table = f"writing_{uuid.uuid4().hex}"
        writer = self.rows.write.format("parquet").bucketBy(
            self.buckets.count, self.buckets.key
        )
        writer.sortBy(self.buckets.key).option(
            "path", qualify_path(spark, path)
        ).saveAsTable(temp_table)
        spark.sql(f"DROP TABLE {temp_table}")


@dataclass(frozen=True)
class PartitionedCatalogTable:
    """A table partitioned by integer columns. Updates overwrite only the affected partitions.

    Partition locations are tracked in the catalog, so partition pruning is available to any query on the table.
    """

    name: str
    folder: VersionedFolder
    partition_by: Sequence[str]

    @classmethod
    def open(
        cls,
        name: str,
        folder: VersionedFolder,
        schema: str,
        partition_by: Sequence[str],
    ) -> PartitionedCatalogTable:
        """Register the table and recover the partitions that previous runs published in ``folder``."""
        _unregister_table(folder.spark, name)
        partition_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        _create_external_table(
            folder.spark,
            name,
            StructType.fromDDL(schema),
            folder.path,
            partition_clause,
        )
        table = cls(name, folder, partition_by)
        published_paths = set(folder.published())
        partition_paths = table._partitions_in(f"{folder.path}/*")
        table._attach(
            [
                path
                for path in partition_paths
                if path.rsplit("/", len(partition_by))[0] in published_paths
            ]
        )
        return table

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtering the first partition column to the values found in ``like``."""
        df = self.folder.spark.table(quoted(self.name))
        partition_column = self.partition_by[0]
        if like is None:
            return df
        partition_values = collect_bounded(
            like.select(as_column(partition_column)).distinct(), "partitions"
        )
        return df.where(
            isin_numbers(partition_column, [value for (value,) in partition_values])
        )

    def replace_partitions(self, df: DataFrame, version: int) -> None:
        """Publish ``df`` as ``version``, overwriting only the partitions it contains."""
        writer = (
            df.hint("rebalance", *self.partition_by)
            .write.format("parquet")
            .partitionBy(*self.partition_by)
        )
        self._attach(self._partitions_in(self.folder.publish(writer, version)))

    def _partitions_in(self, version_glob: str) -> list[str]:
        return glob_paths(
            self.folder.spark,
            "/".join([version_glob, *(f"{name}=*" for name in self.partition_by)]),
        )

    def _attach(self, paths: Sequence[str]) -> None:
        """Register ``paths`` as partition locations. If a partition has several paths, the last one is used."""
        locations = {
            f"PARTITION ({', '.join(path.split('/')[-len(self.partition_by) :])})": path
            for path in paths
        }
        if locations:
            clauses = " ".join(
                f"{spec} LOCATION {sql_string_literal(path)}"
                for spec, path in locations.items()
            )
            self.folder.spark.sql(
                f"ALTER TABLE {quoted(self.name)} DROP IF EXISTS {', '.join(locations)}"
            )
            self.folder.spark.sql(f"ALTER TABLE {quoted(self.name)} ADD {clauses}")


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of a table created by this library, keeping its data files."""
    if spark.catalog.tableExists(quoted(name)):
        existing_table = spark.catalog.getTable(quoted(name))
        if (existing_table.description, existing_table.tableType) != (
            _TABLE_COMMENT,
            "EXTERNAL",
        ):
            raise FileExistsError(f"the catalog holds another table named {name}")
        spark.sql(f"DROP TABLE {quoted(name)}")


def _build_bucket_clause(buckets: BucketSpec | None) -> str:
    if not buckets:
        return ""
    return f"CLUSTERED BY ({quoted(buckets.key)}) SORTED BY ({quoted(buckets.key)}) INTO {buckets.count} BUCKETS"


def _create_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str, layout_clause: str
) -> None:
    clauses = f"LOCATION {sql_string_literal(qualify_path(spark, path))} COMMENT {sql_string_literal(_TABLE_COMMENT)}"
    spark.sql(
        f"CREATE TABLE {quoted(name)} ({schema.toNullable().toDDL()}) USING parquet {layout_clause} {clauses}"
    )
