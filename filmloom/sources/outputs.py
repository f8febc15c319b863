"""Versioned outputs for published tables and reports.

An output is a directory of numbered versions (``v000001``, ``v000002``, ...). A version is
committed only once it has a ``_SUCCESS`` marker, and is never overwritten or deleted. A failed job
therefore leaves the previous version readable, and commit status depends only on the stored files.

A version named ``v000003-changes`` is a delta on top of earlier versions, not a full snapshot. One
named ``v000019-folded`` is a compacted delta that supersedes all deltas since the last snapshot.

For external tools, ``manifest.json`` in the output directory lists the current paths.
"""

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from filmloom.sources import files

COMPLETION_MARKER = "_SUCCESS"
MANIFEST_FILE = "manifest.json"
WHOLE, CHANGES, FOLDED = "", "-changes", "-folded"
_VERSION_NAME_PATTERN = re.compile(rf"v([0-9]+)(|{CHANGES}|{FOLDED})")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class Output:
    """The versioned output location of one table or report."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def _versions(self) -> list[tuple[int, str]]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return sorted((int(match[1]), match[2]) for match in matches if match)

    def _folder(self, number: int, kind: str) -> str:
        return f"{self.path}/v{number:06d}{kind}"

    def _finished_layers(self) -> list[str]:
        layers = []
        allowed_kinds = {WHOLE, CHANGES, FOLDED}
        for number, kind in reversed(self._versions()):
            version_dir = self._folder(number, kind)
            if kind in allowed_kinds and files.exists(
                self.spark, f"{version_dir}/{COMPLETION_MARKER}"
            ):
                layers.insert(0, version_dir)
                if kind == WHOLE:
                    return layers
                if kind == FOLDED:
                    allowed_kinds = {WHOLE}
        return []

    def is_complete(self) -> bool:
        """Return whether a full snapshot has been committed."""
        return bool(self._finished_layers())

    def layers(self) -> list[str]:
        """Return the paths of the latest committed snapshot and its deltas, oldest first."""
        layers = self._finished_layers()
        if not layers:
            raise FileNotFoundError(f"No complete version in {self.path}")
        return layers

    def current(self) -> str:
        """Return the path of the latest committed full snapshot."""
        return self.layers()[0]

    def next_version(self, kind: str = WHOLE) -> str:
        """Return the path for the next write, numbered after all versions, committed or not."""
        number = max((number for number, _ in self._versions()), default=0) + 1
        return self._folder(number, kind)

    def write_manifest(self, version: str, **contents: object) -> None:
        """Write a committed version's manifest to its directory and make it the current manifest."""
        text = json.dumps({"version": version.rsplit("/", 1)[1], **contents}, indent=2)
        if not files.exists(
            self.spark, version_manifest := f"{version}/_{MANIFEST_FILE}"
        ):
            files.write_text(self.spark, version_manifest, text)
        current_manifest = f"{self.path}/{MANIFEST_FILE}"
        if (
            not files.exists(self.spark, current_manifest)
            or files.read_text(self.spark, current_manifest) != text
        ):
            files.write_text_atomically(self.spark, current_manifest, text)

    def manifest(self) -> dict:
        """Read the current manifest."""
        return json.loads(files.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}"))


def write_table(df: DataFrame, output: Output) -> DataFrame:
    """Publish the DataFrame as Parquet and return a DataFrame backed by the written files."""
    version_dir = output.next_version()
    writer_with_success_marker(df).parquet(version_dir)
    output.write_manifest(version_dir, format="parquet", path=version_dir)
    return output.spark.read.schema(df.schema).parquet(version_dir)


def read_table(output: Output) -> DataFrame:
    """Read the current version of a published Parquet table."""
    return output.spark.read.parquet(output.current())
