"""Split CSV files of any size into numbered records in parallel.

A quoted field may contain line breaks, so a task that starts mid-file cannot tell where a record
begins. The lines are therefore materialized once, each flagged with whether it ends inside quotes
when it starts outside them (``opens``) and when it starts inside (``stays``). Window functions
propagate this quote state across the lines of each input split and then across the splits of each
file, after which the lines are grouped into records.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from filmloom.sources import files
from filmloom.sources.scratch import materialize_and_count

# The contents of a quoted field. Possessive groups avoid a regex stack overflow on long lines.
QUOTED_TEXT_PATTERN = r'(?>[^"]*)(?:""[^"]*)*+'
_OPEN_FIELD_PATTERN = (
    rf'(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!")(?>[^,]*)),)*+"{QUOTED_TEXT_PATTERN}'
)
_OPENS_QUOTE_PATTERN = rf"\A{_OPEN_FIELD_PATTERN}\z"
_COLUMN_NAME_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}")?[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"[\r\n]*+({_COLUMN_NAME_PATTERN}(?:,{_COLUMN_NAME_PATTERN})*+)(\r?\n?)"
)
_HEADER_BYTES = 1 << 14
_MAX_CONCURRENT_FILES = 16
_BLANK_LINES = ["", "\r"]
_UNCLOSED_QUOTE_MESSAGE = "A quote is never closed in {}"


def _detect_layout(
    spark: SparkSession, file: str, size: int = _HEADER_BYTES
) -> tuple[str, str]:
    """Detect a file's header and line separator from its leading bytes."""
    prefix = files.read_first_bytes(spark, file, size)
    match = _HEADER_PATTERN.match(prefix.decode("utf-8-sig", "replace"))
    if len(prefix) == size and match.end() == len(match.string):
        return _detect_layout(spark, file, 8 * size)
    return match[1], "\r" if match[2] == "\r" else "\n"


def _select_lines(text_df: DataFrame, layout_id: int, line_sep: str) -> DataFrame:
    file = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    return text_df.select(
        F.xxhash64(file, block_start).alias("split"),
        file.alias("file"),
        block_start.alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.lit(layout_id).alias("layout"),
        line.alias("line"),
        F.lit(line_sep).alias("line_end"),
        line.isin(_BLANK_LINES).alias("blank"),
        (has_quote & line.rlike(_OPENS_QUOTE_PATTERN)).alias("opens"),
        (
            ~has_quote
            | line.rlike(rf'\A{QUOTED_TEXT_PATTERN}(?:",{_OPEN_FIELD_PATTERN})?\z')
        ).alias("stays"),
    )


def _with_quote_state(
    df: DataFrame, window: WindowSpec, **initial_states: bool
) -> DataFrame:
    """Add one column per named initial state, flagging the rows that start inside quotes.

    Each row resets, toggles or preserves the state, so the result depends on the last reset and
    the parity of the toggles since then.
    """
    opens = F.col("opens")
    stays = F.col("stays")
    flips = F.col("flips")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = F.last(F.when(opens == stays, opens.cast("int") + flips), True).over(
        preceding
    )
    return df.withColumn(
        "flips", F.count_if(opens & ~stays).over(preceding)
    ).withColumns(
        {
            name: (F.coalesce(last_reset, F.lit(int(state))) + flips) % 2 == 1
            for name, state in initial_states.items()
        }
    )


def _ends_inside_quotes(start_state_col: str) -> Column:
    return F.when(F.col(start_state_col), F.col("stays")).otherwise(F.col("opens"))


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Compute the quote state and record numbering of each input split.

    ``own`` numbers the records that start in the split. ``earlier`` holds the numbering for a
    record that continues from a previous split.
    """
    split_window = Window.partitionBy("split").orderBy("serial")
    states_df = _with_quote_state(
        lines_df, split_window, if_outside=False, if_inside=True
    )
    summaries_df = states_df.groupBy("split", "file", "start").agg(
        F.max_by(_ends_inside_quotes("if_outside"), "serial").alias("opens"),
        F.max_by(_ends_inside_quotes("if_inside"), "serial").alias("stays"),
        F.min(F.when(~F.col("stays"), F.col("serial"))).alias("closed_at"),
        F.expr("count_if(NOT if_outside AND NOT blank) AS if_outside"),
        F.expr("count_if(NOT if_inside AND NOT blank) AS if_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    record_count = F.col("records")
    has_header = (record_count > 0) & (
        F.sum(record_count).over(file_window) == record_count
    )
    # The unpartitioned window is safe: it sees one narrow row per split, which is no more than
    # Spark itself lists to plan the scan.
    running_total = F.sum(record_count - F.col("has_header").cast("int")).over(
        Window.orderBy("file", "start")
    )
    return (
        _with_quote_state(summaries_df, file_window, inside=False)
        .withColumn("records", F.expr("if(inside, if_inside, if_outside)"))
        .withColumn("has_header", has_header)
        .withColumn(
            "unclosed",
            _ends_inside_quotes("inside") & F.lead("start").over(file_window).isNull(),
        )
        .withColumn("before", running_total - record_count)
        .withColumn(
            "own", F.when(record_count > 0, F.struct("split", "before", "has_header"))
        )
        .withColumn(
            "earlier", F.expr("lag(own) IGNORE NULLS OVER (ORDER BY file, start)")
        )
        .select("split", "file", "unclosed", "inside", "closed_at", "own", "earlier")
    )


def _with_record_start_split(lines_df: DataFrame) -> DataFrame:
    """Add ``home``: the split where each line's record starts, with that split's numbering."""
    splits_df, _, unclosed_count = materialize_and_count(
        _summarize_splits(lines_df), F.col("unclosed")
    )
    if unclosed_count:
        raise ValueError(
            _UNCLOSED_QUOTE_MESSAGE.format(splits_df.filter("unclosed").first().file)
        )
    is_continuation = F.col("inside") & (
        F.col("serial") <= F.coalesce("closed_at", "serial")
    )
    start_split = F.when(is_continuation, F.col("earlier")).otherwise(F.col("own"))
    return (
        lines_df.join(splits_df.drop("file"), "split")
        .withColumn("home", start_split)
        .dropna(subset="home")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Partition lines by their record's starting split and concatenate them into records."""
    window = Window.partitionBy("home").orderBy("start", "serial")
    record_number = F.count_if(~F.col("inside") & ~F.col("blank")).over(window)
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "serial", "line")))
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return (
        _with_quote_state(lines_df, window, inside=False)
        .withColumn("number", record_number)
        .filter("(inside OR NOT blank) AND number > int(home.has_header)")
        .groupBy("home", "number", "layout", "line_end")
        .agg(
            F.call_function(
                "array_join", sorted_lines["line"], F.col("line_end")
            ).alias("text")
        )
        .select(
            F.expr("home.before + number").alias("record_no"),
            "layout",
            stripped_text.alias("csv_text"),
        )
    )


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, dict[int, str]]:
    """Read CSV files and return their raw records and a mapping of ``layout`` ID to header.

    Each record has a ``layout``, its ``csv_text`` without the trailing line ending, and a 1-based
    ``record_no`` ordered by file name and position. Each file's line ending (LF, CRLF or CR) is
    detected from its header. Blank lines between records are skipped. A file that ends inside
    quotes fails the read.
    """
    files.require_input(spark, path, "CSV input")
    file_paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        for file_path, layout in zip(
            file_paths, pool.map(partial(_detect_layout, spark), file_paths)
        ):
            paths_by_layout[layout].append(re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path))
    line_dfs, headers = [], {}
    for layout_id, ((header, line_sep), layout_paths) in enumerate(
        paths_by_layout.items()
    ):
        if header:
            headers[layout_id] = header
            text_df = spark.read.text(
                layout_paths if len(paths_by_layout) > 1 else path, lineSep=line_sep
            )
            line_dfs.append(_select_lines(text_df, layout_id, line_sep))
    if not headers:
        raise ValueError(f"CSV input has no header: {path}")
    lines_df, _, later_split_line_count = materialize_and_count(
        reduce(DataFrame.union, line_dfs), F.col("start") > 0
    )
    if later_split_line_count or len(file_paths) > 1:
        return _assemble_records(_with_record_start_split(lines_df)), headers
    # With a single split, there is no quote state to propagate across splits.
    start_split = F.expr("struct(split, -1L AS before, true AS has_header)")
    is_closed = F.assert_true(
        ~F.col("csv_text").rlike(_OPENS_QUOTE_PATTERN),
        _UNCLOSED_QUOTE_MESSAGE.format(*file_paths),
    ).isNull()
    return (
        _assemble_records(lines_df.withColumn("home", start_split)).filter(is_closed),
        headers,
    )
