"""Versioned Parquet tables, updated with the write-audit-publish pattern.

A job writes its tables to new directories, validates them, and then publishes them atomically
by creating one small manifest. A job that fails before publishing has no visible effect, and a
job can safely read the table it is replacing::

    <root>/tables/<table>/_run=<run id>/[<column>=<value>/]part-*.parquet
    <root>/releases/<number>.json

A job may rewrite a subset of a table's partitions; the rest stay in earlier runs' directories.
This module never modifies or deletes published directories; ``Store.superseded`` lists the ones
that a retention job can delete.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dialmart.files import Location
from dialmart.scratch import is_local_mode, new_scratch_dir
from dialmart.sources import catalog

_RUN = "_run"


class MissingTableError(LookupError):
    """Raised when a table is not found in any release of the store."""


class ConflictError(RuntimeError):
    """Raised when a concurrent job has replaced a table that this job is about to publish."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    Attributes:
        run_id: ID of the latest run that wrote any part of this version.
        partitions: Maps each ``partition_by`` value to the ID of the run that wrote the partition.
        notes: Settings and statistics used to build this version, which merges must reuse.
    """

    run_id: str
    schema: str
    partition_by: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)


class Store:
    """A collection of versioned tables under one root directory.

    With ``in_catalog``, publishing also registers the new tables in the session catalog, so SQL
    users can query tables such as ``dim.customer`` by name. The catalog is updated one table at
    a time; only ``load_all`` guarantees a consistent snapshot across tables.
    """

    def __init__(
        self, spark: SparkSession, root: str, *, in_catalog: bool = True
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root).qualified()
        self.in_catalog = in_catalog
        self._releases = self.root / "releases"
        # The latest release number as of each table's last lookup.
        self._read_at: dict[str, int] = {}

    @classmethod
    def default(cls, spark: SparkSession) -> "Store":
        """Return the store in the session's warehouse directory.

        Like the scratch directory, it must be set on a cluster, as Spark defaults to a local path.
        """
        config_key = "spark.sql.warehouse.dir"
        warehouse_dir = spark.conf.get(config_key)
        is_default = warehouse_dir.startswith("file:") and warehouse_dir.endswith(
            "/spark-warehouse"
        )
        if is_default and not is_local_mode(spark):
            raise RuntimeError(f"set {config_key} to a folder that all executors share")
        return cls(spark, f"{warehouse_dir}/dialmart")

    @classmethod
    def fresh(cls, spark: SparkSession, *, in_catalog: bool = False) -> "Store":
        """Create an empty store in the shared scratch directory, for a standalone run."""
        return cls(spark, new_scratch_dir(spark, "store").path, in_catalog=in_catalog)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Yield a new release, and publish its tables atomically if the block succeeds."""
        release = Release(self, self._newest_number())
        yield release
        if release.versions:
            self._publish(release)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table and return the stored result."""
        with self.release() as release:
            return release.write(name, df)

    def load(self, name: str) -> DataFrame:
        return self.load_all([name])[name]

    def load_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load a consistent snapshot of the named tables, even while another job is publishing."""
        return {
            name: self.read(name, version)
            for name, version in self.versions(names).items()
        }

    def holds(self, name: str) -> bool:
        return any(name in manifest for _, manifest in self._manifests())

    def version(self, name: str) -> TableVersion:
        return self.versions([name])[name]

    def versions(self, names: Sequence[str]) -> dict[str, TableVersion]:
        """Return the current version of each named table."""
        found, latest_number = {}, 0
        for number, manifest in self._manifests():
            found, latest_number = manifest | found, max(latest_number, number)
            if all(name in found for name in names):
                self._read_at |= dict.fromkeys(names, latest_number)
                return {name: found[name] for name in names}
        missing = ", ".join(name for name in names if name not in found)
        raise MissingTableError(f"{self.root.path} holds no table {missing}")

    def superseded(self) -> list[str]:
        """List the paths of published tables and partitions that a later release has replaced."""
        current, published = {}, set()
        for _, manifest in self._manifests():
            for name, version in manifest.items():
                published.update(self._folders(name, version))
                current.setdefault(name, self._folders(name, version))
        return sorted(published.difference(*current.values()))

    def create_namespaces(self, namespaces: Sequence[str]) -> None:
        if self.in_catalog:
            for namespace in namespaces:
                folder = self.root / "namespaces" / namespace
                catalog.create_namespace(self.spark, namespace, folder.path)

    def run_folder(self, name: str, run_id: str) -> Location:
        return self.root / "tables" / name / f"{_RUN}={run_id}"

    def read(self, name: str, version: TableVersion) -> DataFrame:
        reader = self.spark.read.schema(version.schema)
        if not version.partitions:
            return reader.parquet(*self._folders(name, version))
        reader = reader.schema(f"{version.schema}, {_RUN} string")
        base_path = (self.root / "tables" / name).path
        return (
            reader.option("basePath", base_path)
            .parquet(*self._folders(name, version))
            .drop(_RUN)
        )

    def require_no_conflict(self, release: "Release") -> int:
        """Raise if a table in the release was replaced since it was read or the release started.

        Returns the number of the latest release checked.
        """
        base_number = release.follows
        latest_number = release.follows
        baselines = {
            name: min(self._read_at.get(name, base_number), base_number)
            for name in release.versions
        }
        for number, manifest in self._manifests(
            after=min(baselines.values(), default=base_number)
        ):
            latest_number = max(latest_number, number)
            if conflicts := [
                name for name in manifest if baselines.get(name, number) < number
            ]:
                self._forget_reads(release)
                raise ConflictError(
                    f"another job has replaced {', '.join(conflicts)}; run again"
                )
        return latest_number

    def _folders(self, name: str, version: TableVersion) -> list[str]:
        partitions = self._partition_folders(name, version)
        return list(partitions.values()) or [self.run_folder(name, version.run_id).path]

    def _partition_folders(self, name: str, version: TableVersion) -> dict[str, str]:
        return {
            value: (
                self.run_folder(name, run_id) / f"{version.partition_by}={value}"
            ).path
            for value, run_id in version.partitions.items()
        }

    def _newest_number(self) -> int:
        return int(next(self._releases.numbered_names(), "0").removesuffix(".json"))

    def _manifests(
        self, after: int = 0
    ) -> Iterator[tuple[int, dict[str, TableVersion]]]:
        """Yield each release's number and table versions, newest first."""
        for number in range(self._newest_number(), after, -1):
            tables = json.loads(self._manifest(number).read_text())
            yield number, {
                table: TableVersion(**version) for table, version in tables.items()
            }

    def _manifest(self, number: int) -> Location:
        return self._releases / f"{number:08d}.json"

    def _forget_reads(self, release: "Release") -> None:
        for name in release.versions:
            self._read_at.pop(name, None)

    def _publish(self, release: "Release") -> None:
        """Commit a release. If concurrent jobs pass the check, only one can create the manifest."""
        tables = {name: asdict(version) for name, version in release.versions.items()}
        self._manifest(self.require_no_conflict(release) + 1).create(
            json.dumps(tables, indent=2)
        )
        self._forget_reads(release)
        if self.in_catalog:
            self.create_namespaces(
                sorted({name.split(".")[0] for name in tables if "." in name})
            )
            for name, version in release.versions.items():
                catalog.register_external_table(
                    self.spark,
                    name,
                    self.run_folder(name, version.run_id).path,
                    version.schema,
                    version.partition_by,
                    self._partition_folders(name, version),
                )


class Release:
    """The tables that one run has written but not yet published."""

    def __init__(self, store: Store, base_number: int) -> None:
        self.store = store
        self.follows = base_number
        self.run_id = uuid4().hex
        self.versions: dict[str, TableVersion] = {}

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Write a new version of a table and return it, read back from its files.

        The ``partition_by`` column must come last and contain only integers or path-safe strings.
        """
        catalog.require_valid_identifier(name)
        if self.store.in_catalog:
            catalog.require_replaceable(self.store.spark, name)
        folder = self.store.run_folder(name, self.run_id)
        df.write.options(**(options or {})).parquet(
            folder.path, partitionBy=partition_by
        )

        entries = folder.names() if partition_by else []
        partitions = {
            entry.partition("=")[2]: self.run_id for entry in entries if "=" in entry
        }
        schema = df.schema.toNullable().toDDL()
        self.versions[name] = TableVersion(
            self.run_id, schema, partition_by, partitions, notes or {}
        )
        return self.store.read(name, self.versions[name])

    def keep_partitions(
        self, name: str, previous: TableVersion, but: Collection[object]
    ) -> DataFrame:
        """Carry a previous version's notes and partitions over to a newly written table.

        ``but`` lists the partitions to exclude, which the new rows replace. Returns the full table.
        """
        written = self.versions[name]
        replaced = set(map(str, but))
        retained = {
            value: run_id
            for value, run_id in previous.partitions.items()
            if value not in replaced
        }
        if (written.schema, written.partition_by) != (
            previous.schema,
            previous.partition_by,
        ):
            raise ValueError(
                f"the new partitions of {name} aren't laid out like the others"
            )
        if overlap := retained.keys() & written.partitions.keys():
            raise ValueError(
                f"the partitions {sorted(overlap)} of {name} are both new and kept"
            )
        self.versions[name] = replace(
            written,
            partitions=retained | written.partitions,
            notes=previous.notes | written.notes,
        )
        return self.store.read(name, self.versions[name])
