"""Films published as Parquet, partitioned by genre into ``genre=<name>`` directories."""

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.session import run_concurrently
from filmloom.sources import files
from filmloom.sources.outputs import CHANGES, Output, writer_with_success_marker
from filmloom.sources.schema_file import read_schema_file
from filmloom.sources.tables import literal_table

_PARTITION_PREFIX = "genre="
_SCHEMA_FILE = "_schema.json"
# Partition discovery skips names that start with an underscore.
_TABLES_FOLDER = "_tables"
# A film is stored once per genre and again in each release, so compression ratio matters most.
_COMPRESSION = "zstd"
# File systems limit names to 255 bytes.
_MAX_NAME_BYTES = 255 - len(_PARTITION_PREFIX)
# Characters that Spark percent-encodes as three bytes in a partition directory name.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
# The partition value that Spark reads as null.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def genre_partition_name(genre: Column) -> Column:
    """Return the genre, or its SHA-256 hash if it is not a valid partition name."""
    escaped_size = F.octet_length(genre) + 2 * F.regexp_count(
        genre, F.lit(_ESCAPED_CHARS_PATTERN)
    )
    is_valid = (escaped_size <= _MAX_NAME_BYTES) & (genre != _NULL_PARTITION_NAME)
    return F.when(is_valid, genre).otherwise(F.sha2(genre, 256))


def encode_genre_partition(df: DataFrame) -> DataFrame:
    """Replace ``genre`` with its partition name, keeping the original in ``full_genre`` if hashed."""
    genre = F.col("genre")
    name = genre_partition_name(genre)
    return df.withColumns({"genre": name, "full_genre": F.when(name != genre, genre)})


def decode_genre_partition(df: DataFrame) -> DataFrame:
    """Restore the original genre names, reversing :func:`encode_genre_partition`."""
    return df.withColumn("genre", F.coalesce("full_genre", "genre")).drop("full_genre")


class GenreFolders:
    """A published dataset partitioned by the ``genre`` column.

    A version may include auxiliary ``tables``, which are committed atomically with its partitions.
    The output's manifest lists the current path of each under ``genres`` and ``tables``.
    """

    def __init__(self, output: Output):
        self.output = output
        self.spark = output.spark

    def publish(self, film_genres_df: DataFrame, **tables: DataFrame) -> None:
        """Write all partitions as a new version, which is committed only once all are written."""
        self._write(film_genres_df, tables, self.output.next_version())

    def publish_from(
        self,
        name: str,
        films: DataFrame,
        assign_genres: Callable[[DataFrame], DataFrame],
        **tables: DataFrame,
    ) -> None:
        """Publish the films as the table ``name``, then build the partitions from that table."""
        version_dir = self.output.next_version()
        films.write.parquet(
            path := f"{version_dir}/{_TABLES_FOLDER}/{name}", compression=_COMPRESSION
        )
        self._write(
            assign_genres(self.spark.read.schema(films.schema).parquet(path)),
            tables,
            version_dir,
        )

    def replace_folders(
        self,
        partition_names: Collection[str],
        film_genres_df: DataFrame,
        prepartitioned_df: DataFrame | None = None,
        **tables: DataFrame,
    ) -> None:
        """Atomically replace the partitions with the given encoded names.

        The new version contains only those partitions; the rest are left in place. A partition
        with no new rows is written as an empty directory, which hides its previous rows.
        ``prepartitioned_df`` holds additional rows taken directly from :meth:`read`, which are
        already partitioned by genre and need no shuffle.
        """
        version_dir = self.output.next_version(CHANGES)
        for name, (_, partition_dir) in self._current_folders().items():
            if name in partition_names:
                files.make_folder(self.spark, f"{version_dir}/{partition_dir}")
        self._write(film_genres_df, tables, version_dir, prepartitioned_df)

    def table(self, name: str) -> DataFrame | None:
        """Read an auxiliary table from the latest version, or return ``None`` if it is absent."""
        path = self._table_paths().get(name)
        return self.spark.read.parquet(path) if path else None

    def write_manifest(self) -> None:
        """Update the manifest to the latest committed version."""
        contents = {
            "format": "parquet",
            "genres": self.locations(),
            "tables": self._table_paths(),
        }
        self.output.write_manifest(self.output.layers()[-1], **contents)

    def locations(self) -> dict[str, str]:
        """Return each genre's current partition path, which any Parquet reader can load directly."""
        return {
            name: "/".join(parts) for name, parts in self._current_folders().items()
        }

    def read(self, partition_names: Collection[str] | None = None) -> DataFrame:
        """Read all partitions, or only those with the given encoded names."""
        layers = self.output.layers()
        schema = read_schema_file(self.spark, f"{layers[-1]}/{_SCHEMA_FILE}")
        if partition_names is None and len(layers) == 1:
            return decode_genre_partition(
                self.spark.read.schema(schema).parquet(layers[0])
            )
        paths_by_layer: dict[str, list[str]] = {}
        for name, (layer, partition_dir) in self._current_folders().items():
            if partition_names is None or name in partition_names:
                paths_by_layer.setdefault(layer, []).append(f"{layer}/{partition_dir}")
        layer_dfs = [
            self.spark.read.schema(schema).option("basePath", layer).parquet(*paths)
            for layer, paths in paths_by_layer.items()
        ]
        empty_df = literal_table(self.spark, [], schema.toDDL())
        return decode_genre_partition(
            reduce(DataFrame.unionByName, layer_dfs, empty_df)
        )

    def _current_folders(self) -> dict[str, tuple[str, str]]:
        return {
            unquote(entry.removeprefix(_PARTITION_PREFIX)): (layer, entry)
            for layer in self.output.layers()
            for entry in files.list_names(self.spark, layer)
            if entry.startswith(_PARTITION_PREFIX)
        }

    def _table_paths(self) -> dict[str, str]:
        tables_dir = f"{self.output.layers()[-1]}/{_TABLES_FOLDER}"
        return {
            name: f"{tables_dir}/{name}"
            for name in files.list_names(self.spark, tables_dir)
        }

    def _write(
        self,
        film_genres_df: DataFrame,
        tables: Mapping[str, DataFrame],
        version_dir: str,
        prepartitioned_df: DataFrame | None = None,
    ) -> None:
        def write_auxiliary_table(name: str) -> None:
            tables[name].write.parquet(
                f"{version_dir}/{_TABLES_FOLDER}/{name}", compression=_COMPRESSION
            )

        run_concurrently(
            self.spark, {name: partial(write_auxiliary_table, name) for name in tables}
        )
        # Rebalance by genre to avoid small files and split skewed partitions.
        df = encode_genre_partition(film_genres_df).hint("rebalance", "genre")
        if prepartitioned_df is not None:
            df = encode_genre_partition(prepartitioned_df).unionByName(df)
        files.write_text(self.spark, f"{version_dir}/{_SCHEMA_FILE}", df.schema.json())
        writer = writer_with_success_marker(df).mode("append").partitionBy("genre")
        writer.parquet(version_dir, compression=_COMPRESSION)
        self.write_manifest()
