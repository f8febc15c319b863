"""A published table with one row per key that supports upserts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.scaling.ranking import first_per_group
from filmloom.sources import files
from filmloom.sources.outputs import (
    CHANGES,
    FOLDED,
    Output,
    writer_with_success_marker,
    write_table,
)

# Rewrite the full table only when the compacted deltas exceed this fraction of the base size.
_REWRITE_FRACTION = 0.2


class KeyedTable:
    """A merge-on-read Parquet table with non-null keys, where the latest row per key wins.

    Each upsert writes only its own rows as a delta. Once ``fold_after`` deltas accumulate, they are
    compacted into one to keep reads cheap. Concurrent writers are not supported.
    """

    def __init__(self, output: Output, keys: Sequence[str], fold_after: int = 16):
        self.output = output
        self.keys = list(keys)
        self.fold_after = fold_after
        self._schema = None

    def replace(self, df: DataFrame) -> None:
        """Publish the DataFrame as a new full snapshot of the table."""
        self._schema = write_table(df, self.output).schema

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows idempotently. The input must have at most one row per key."""
        if not self.output.is_complete():
            self.replace(df)
            return
        writer_with_success_marker(df).parquet(self.output.next_version(CHANGES))
        base_dir, *delta_dirs = self.output.layers()
        if len(delta_dirs) >= self.fold_after:
            spark = self.output.spark
            compacted_dir = self.output.next_version(FOLDED)
            writer_with_success_marker(self._newest_rows(delta_dirs)).parquet(
                compacted_dir
            )
            if (
                files.get_folder_size(spark, compacted_dir)
                > files.get_folder_size(spark, base_dir) * _REWRITE_FRACTION
            ):
                self.replace(self.read())
                return
        base_dir, *delta_dirs = self.output.layers()
        contents = {
            "format": "parquet",
            "path": base_dir,
            "updates": delta_dirs,
            "keys": self.keys,
        }
        self.output.write_manifest(delta_dirs[-1], **contents)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        base_dir, *delta_dirs = self.output.layers()
        base_df = self._read_layer(base_dir)
        if not delta_dirs:
            return base_df
        latest_df = self._newest_rows(delta_dirs)
        return (
            base_df.join(latest_df, self.keys, "left_anti")
            .select(base_df.columns)
            .unionByName(latest_df)
        )

    def _read_layer(self, layer_dir: str) -> DataFrame:
        reader = self.output.spark.read
        self._schema = self._schema or reader.parquet(layer_dir).schema
        return reader.schema(self._schema).parquet(layer_dir)

    def _newest_rows(self, delta_dirs: Sequence[str]) -> DataFrame:
        delta_dfs = [self._read_layer(delta_dir) for delta_dir in delta_dirs]
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        numbered_dfs = (
            df.withColumn("_update", F.lit(n)) for n, df in enumerate(delta_dfs)
        )
        history_df = reduce(DataFrame.unionByName, numbered_dfs)
        return first_per_group(history_df, self.keys, [F.desc("_update")]).drop(
            "_update"
        )
