"""Read and write JSON reports.

A report is a set of named sections, each a DataFrame, with a one-row ``summary`` for its totals
and parameters. Each section is stored as JSON Lines in a ``section=<name>`` partition. Sections
are written by the executors, so they can be as large as the catalog.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.session import run_concurrently
from filmloom.sources import files
from filmloom.sources.outputs import COMPLETION_MARKER, Output

Report = dict[str, DataFrame]


def write_report(report: Report, output: Output) -> Report:
    """Publish all sections, adding ``generated_at`` to the summary, and read them back."""
    spark = output.spark
    version_dir = output.next_version()
    section_dirs = {name: f"{version_dir}/section={name}" for name in report}

    def write_section(name: str) -> DataFrame:
        df, section_dir = report[name], section_dirs[name]
        audit_columns = (
            {"generated_at": F.current_timestamp()} if name == "summary" else {}
        )
        df.withColumns(audit_columns).write.json(section_dir, ignoreNullFields=False)
        return spark.read.schema(df.schema).json(section_dir)

    written_sections = run_concurrently(
        spark, {name: partial(write_section, name) for name in report}
    )
    files.write_text(spark, f"{version_dir}/{COMPLETION_MARKER}", "")
    output.write_manifest(version_dir, format="json", sections=section_dirs)
    return written_sections


def read_sections(output: Output, schema_ddl: str, *sections: str) -> DataFrame:
    """Read the given report sections with the columns in ``schema_ddl`` plus ``section``.

    Columns missing from a section are null, and a missing section yields no rows.
    """
    df = output.spark.read.schema(f"{schema_ddl}, section string").json(
        output.current()
    )
    return df.filter(F.col("section").isin(*sections))
