"""Sorted indexes over live tables that use Parquet statistics and Bloom filters for data skipping."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from txnrisk.runtime import union_all
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.reports import read_json, write_json
from txnrisk.sources.tables import (
    AppendTable,
    scan,
    list_versions,
    write_sorted,
    get_writer_name_from_part,
)

# Compaction is triggered when the uncompacted parts reach either threshold.
LOOSE_PARTS = 16
MAX_UNCOMPACTED_BYTES = 2 << 20

_MANIFEST_FILE = "_contents.json"

Transform = Callable[[DataFrame], DataFrame]


def is_one_of(name: str, values: Collection[str]) -> Column:
    """Like `isin` for strings, but built in one call for any number of values. Supports Parquet predicate pushdown."""
    return expr(
        f"{name} IN ({', '.join(f"string(X'{value.encode().hex()}')" for value in values) or 'NULL'})"
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class SortedRunIndex:
    """An LSM-style index that stores an append-only table and an optional `seed` as a few runs sorted by `order`.

    `rows_of` maps source rows to index rows. New parts are merged with runs at most twice their size, so n parts are
    read as about log n runs and each row is rewritten about log n times. `roll_up` can aggregate rows during a merge;
    its output is range-partitioned unless `is_ranged` says it already is. The `key` column gets Bloom filters. A lost
    index is rebuilt from its table, unless `replaces_parts` is set.
    """

    table: AppendTable
    path: str
    order: Sequence[Column | str]
    rows_of: Transform = _identity
    roll_up: Transform = _identity
    key: str | None = None
    seed: Callable[[], DataFrame] | None = None
    replaces_parts: bool = False
    is_ranged: bool = False

    def read(
        self, spark: SparkSession | None = None, with_loose_parts: bool = True
    ) -> DataFrame:
        """Read all rows. Filters are pushed down to the run files, using the configuration of `spark` if given."""
        manifest = self._contents()
        return self._rows(
            manifest,
            manifest["runs"],
            self._loose(manifest) if with_loose_parts else [],
            spark,
        )

    def compact(self) -> None:
        """Merge the uncompacted parts if they reach a threshold. Only the job that uses the index may call this."""
        uncompacted_parts, fs = self._loose(
            manifest := self._contents()
        ), HadoopFileSystem(self.table.spark)
        if (
            len(uncompacted_parts) >= LOOSE_PARTS
            or sum(fs.size(self.table.folder(part)) for part in uncompacted_parts)
            >= MAX_UNCOMPACTED_BYTES
        ):
            self._merge(manifest, uncompacted_parts)

    def sort_seed(self) -> None:
        """Merge the seed into a sorted run if it is not in one yet."""
        if self._lacks_seed(manifest := self._contents()):
            self._merge(manifest, self._loose(manifest))

    def clean(self, is_expired: Column | None = None) -> list[str]:
        """Merge all uncompacted parts and rewrite runs that contain expired rows. Return the result of `_sweep`."""
        self.sort_seed()
        manifest = self._contents()
        candidate_runs = () if is_expired is None else manifest["runs"]
        stale_runs = [
            name
            for name in candidate_runs
            if not self._run(name).filter(is_expired).isEmpty()
        ]
        if (uncompacted_parts := self._loose(manifest)) or stale_runs:
            self._merge(manifest, uncompacted_parts, stale_runs, is_expired)
        return self._sweep()

    def _contents(self) -> dict:
        """Read the latest manifest: its version number, run sizes by directory, and each writer's last merged part."""
        if not (version_paths := list_versions(self.table.spark, self.path)):
            return {"version": 0, "runs": {}, "through": {}, "has_seed": False}
        return read_json(self.table.spark, f"{version_paths[-1]}/{_MANIFEST_FILE}")

    def _lacks_seed(self, manifest: dict) -> bool:
        return self.seed is not None and not manifest["has_seed"]

    def _loose(self, manifest: dict) -> list[str]:
        return [
            part
            for part in self.table.parts()
            if part > manifest["through"].get(get_writer_name_from_part(part), "")
        ]

    def _rows(
        self,
        manifest: dict,
        runs: Collection[str],
        uncompacted_parts: Sequence[str],
        spark: SparkSession | None = None,
    ) -> DataFrame:
        uncompacted_dfs = [self.seed()] if self._lacks_seed(manifest) else []
        if uncompacted_parts:
            uncompacted_dfs.append(self.table.read_parts(uncompacted_parts))
        return union_all(
            [self._run(*runs, spark=spark), *map(self.rows_of, uncompacted_dfs)]
        )

    def _run(self, *names: str, spark: SparkSession | None = None) -> DataFrame:
        return scan(
            spark or self.table.spark,
            [f"{self.path}/{name}" for name in names],
            self._schema,
        )

    @cached_property
    def _schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in self.rows_of(self.table.read_parts([])).dtypes
        )

    def _merge(
        self,
        manifest: dict,
        uncompacted_parts: Sequence[str],
        stale_runs: Sequence[str] = (),
        is_expired: Column | None = None,
    ) -> None:
        spark = self.table.spark
        fs = HadoopFileSystem(self.table.spark)
        run_sizes = dict(manifest["runs"])
        runs_to_merge = list(stale_runs)
        input_bytes = sum(
            fs.size(self.table.folder(part)) for part in uncompacted_parts
        ) + sum(map(run_sizes.pop, stale_runs))
        while (
            run_sizes
            and run_sizes[latest_run := next(reversed(run_sizes))] <= 2 * input_bytes
        ):
            input_bytes += run_sizes.pop(latest_run)
            runs_to_merge.append(latest_run)
        df = self._rows(manifest, runs_to_merge, uncompacted_parts)
        df = self.roll_up(df if is_expired is None else df.filter(~is_expired))
        df = df if self.is_ranged else df.repartitionByRange(*self.order)
        version = manifest["version"] + 1
        last_merged_parts = manifest["through"] | {
            get_writer_name_from_part(part): part for part in uncompacted_parts
        }
        with fs.temporary_folder(f"{self.path}/_drafts") as temp_dir:
            write_sorted(df, staging_path := f"{temp_dir}/run", self.order, self.key)
            # Record the input size as the run's size, unless expired rows were dropped or the seed was merged in.
            run_sizes[run_name := f"v{version:06d}"] = (
                fs.size(staging_path)
                if stale_runs or self._lacks_seed(manifest)
                else input_bytes
            )
            has_seed = manifest["has_seed"] or self.seed is not None
            new_manifest = {
                "version": version,
                "runs": run_sizes,
                "through": last_merged_parts,
                "has_seed": has_seed,
            }
            write_json(spark, f"{staging_path}/{_MANIFEST_FILE}", new_manifest)
            # If another process merged concurrently, this commit fails instead of losing rows.
            fs.reveal(staging_path, f"{self.path}/{run_name}")
        self._sweep()

    def _sweep(self) -> list[str]:
        """Delete the superseded directories this process created, and return those left by earlier processes."""
        version_paths = list_versions(self.table.spark, self.path)
        manifest = self._contents()
        superseded_paths = [
            path
            for path in version_paths
            if path.rpartition("/")[2] not in manifest["runs"]
        ]
        if self.replaces_parts:
            superseded_paths += map(
                self.table.folder,
                sorted(set(self.table.parts()) - set(self._loose(manifest))),
            )
        return [
            path
            for path in superseded_paths
            if not HadoopFileSystem(self.table.spark).remove_own(path)
        ]
