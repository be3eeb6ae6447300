"""Read JSONL files as raw lines, including blank and malformed ones."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.schemas import LINES
from pulselake.sources.files import Files, create_file_stream_reader, escape_glob
from pulselake.sources.scratch import lookup_table, materialize, new_scratch_path

logger = logging.getLogger(__name__)

_PRODUCER_SQL = """if(contains(file_name, 'producer='),
    nullif(regexp_extract(file_name, '(?:^|/)producer=([^/]*)/', 1), ''), NULL)"""


@dataclass(frozen=True)
class _Source:
    """Input paths that Spark can read, and an expression for each file's `file_name`."""

    paths: list[str]
    file_name: Column


def scan_lines(
    spark: SparkSession,
    path: str,
    *,
    numbered: bool = False,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read a file, or a directory recursively, into one row per line.

    `file_name` is the path relative to the directory and `received_at` is the modification time.
    `producer` is parsed from a `producer=<name>` segment of that path, or is null. If `numbered`,
    `line_id` is the zero-based line index within the file, at the cost of materializing the lines.
    Files whose `file_name` is in `skip` are not opened.

    Dotfiles are read like any other file. Names that start with an underscore indicate in-progress
    writes or metadata and are skipped with a warning.
    """
    sources = _resolve_sources(spark, path)
    if skip is not None:
        sources = [_exclude_files(spark, source, skip) for source in sources]
    source_dfs = (
        _select_line_columns(
            spark.read.text(source.paths, recursiveFileLookup=True), source.file_name
        )
        for source in sources
    )
    lines_df = reduce(DataFrame.union, source_dfs)
    return (_with_line_ids(lines_df) if numbered else lines_df).select(*LINES)


def stream_lines(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines like `scan_lines`, reading each new file once and up to `max_files` per batch.

    Unlike in batch reads, dotfiles are treated as in-progress writes and skipped.
    """
    file_name_col = _file_name_column(spark, path)
    _warn_skipped_files(list(_find_hidden_files(spark, path)))
    return _select_line_columns(
        create_file_stream_reader(spark, max_files).text(path), file_name_col
    ).select(*LINES)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name`, `raw` and the zero-based `line_index` of each line in its file."""
    lines_df = scan_lines(spark, path, numbered=True)
    return lines_df.selectExpr("file_name", "line_id AS line_index", "raw")


def has_input_files(spark: SparkSession, path: str) -> bool:
    """Return whether `scan_lines` would find any file, even an empty one."""
    if not Files(spark, path).count_matching(path):
        return False
    text_df = spark.read.text(path, recursiveFileLookup=True)
    if not text_df.isEmpty() or text_df.inputFiles():
        return True
    return not all(map(_is_in_progress_file, _find_hidden_files(spark, path)))


def _with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Set `line_id` to a line's index in its split plus the line count of all preceding splits.

    This avoids sorting the lines. They are materialized first because Spark sizes splits by the
    currently available cores, so a second read could have different split boundaries.
    """
    split_keys = ["file_name", "split_start"]
    # IDs are consecutive within a task, and a retried task reads its splits in the same order.
    positioned_df = lines_df.withColumn("position", F.monotonically_increasing_id())
    materialized_df = materialize(positioned_df, "positioned-lines")
    running_count = F.sum("line_count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        materialized_df.groupBy(split_keys)
        .agg(F.expr("count(*) AS line_count"), F.expr("max(position) AS last_position"))
        .select(
            *split_keys, (running_count - 1 - F.col("last_position")).alias("shift")
        )
    )
    joined_df = materialized_df.join(
        lookup_table(offsets_df, "line-shifts"), split_keys
    )
    return joined_df.withColumn("line_id", F.col("position") + F.col("shift"))


def _resolve_sources(spark: SparkSession, path: str) -> list[_Source]:
    """Return sources for `path` and for renamed copies of its dotfiles, which Spark would skip."""
    sources = [_Source([path], _file_name_column(spark, path))]
    hidden_files = _find_hidden_files(spark, path)
    _warn_skipped_files([name for name in hidden_files if _is_in_progress_file(name)])
    if dotfiles := [name for name in hidden_files if not _is_in_progress_file(name)]:
        scratch_dir = new_scratch_path(spark, "dot-files")
        fs = Files(spark, path)
        for name in dotfiles:
            fs.copy(hidden_files[name], scratch_dir + f"/{name}".replace("/", "/x"))
        original_name = F.regexp_replace(
            _file_name_column(spark, scratch_dir), "(^|/)x", "$1"
        )
        sources.append(_Source([scratch_dir], original_name))
    return sources


def _exclude_files(spark: SparkSession, source: _Source, skip: DataFrame) -> _Source:
    listing_df = spark.read.load(source.paths, "binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select("path", source.file_name.alias("file_name"))
    remaining_files = files_df.join(skip, "file_name", "left_anti").collect()
    return _Source(
        [escape_glob(file.path) for file in remaining_files], source.file_name
    )


def _find_hidden_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map relative names to full paths for the hidden files that Spark's readers skip."""
    fs, hidden_files = Files(spark, path), {}
    for root in fs.matching(path):
        basename = root.rsplit("/", 1)[-1]
        if fs.is_file(root):
            hidden_files |= {basename: root} if basename.startswith((".", "_")) else {}
            continue
        dir_glob = escape_glob(root)
        while fs.count_matching(f"{dir_glob}/*"):
            for entry in fs.matching(f"{dir_glob}/[._]*"):
                hidden_files |= {
                    file[len(root) + 1 :]: file for file in fs.files_below(entry)
                }
            dir_glob += "/[!._]*"
    return {
        name: file
        for name, file in hidden_files.items()
        if not name.endswith((".crc", "_SUCCESS"))
    }


def _is_in_progress_file(name: str) -> bool:
    return "/_" in f"/{name}"


def _warn_skipped_files(names: list[str]) -> None:
    if names:
        logger.warning(
            "skipping %d files with hidden names, such as %s", len(names), names[0]
        )


def _file_name_column(spark: SparkSession, path: str) -> Column:
    fs = Files(spark, path)
    roots = fs.matching(path)
    if not roots:
        raise FileNotFoundError(f"no input at {path}")
    depth = len([part for part in roots[0].split("/") if part])
    # Avoid regexes because this runs for every line. A plus sign in a URI is literal, not a space.
    uri_sql = "replace(replace(_metadata.file_path, ':///', ':/'), '://', ':/')"
    relative_path_sql = (
        f"substr({uri_sql}, length(substring_index({uri_sql}, '/', {depth})) + 2)"
    )
    name_sql = "_metadata.file_name" if fs.is_file(roots[0]) else relative_path_sql
    return F.expr(
        f"if(contains(_metadata.file_path, '%'), url_decode(replace({name_sql}, '+', '%2B')), {name_sql})"
    )


def _select_line_columns(text_df: DataFrame, file_name_col: Column) -> DataFrame:
    return text_df.select(
        F.expr("bigint(NULL) AS line_id"),
        file_name_col.alias("file_name"),
        F.expr("_metadata.file_modification_time AS received_at"),
        F.expr("_metadata.file_block_start AS split_start"),
        F.expr("value AS raw"),
    ).withColumn("producer", F.expr(_PRODUCER_SQL))
