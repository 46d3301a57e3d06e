"""I/O for CSV files with headers, directories of prediction files and word-vector text files."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    expr,
    get,
    left,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    raise_error,
    rtrim,
    split,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from foldwise.concurrency import map_concurrently
from foldwise.functions.columns import quoted
from foldwise.operators.checks import DataCheckError
from foldwise.operators.reshape import union_all
from foldwise.sources.filesystem import exists, literal_path, resolve_hadoop_path
from foldwise.sources.tables import get_save_mode, create_small_table

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read UTF-8 header CSV. A header that contradicts ``schema`` or a malformed line fails the job.

    Without a schema the types are inferred, at the cost of an extra pass. ``multiline`` allows line
    breaks inside quotes; such files cannot be split, so deliver many of them.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Spark's default nullValue is the empty string, which would also turn a quoted "" into null.
    raw_df = reader.csv(
        path,
        StructType([StructField(name, StringType()) for name in target_schema.names]),
        nullValue="\0null",
    )
    return raw_df.selectExpr(*map(_build_cast_expr, target_schema))


def _build_cast_expr(field: StructField) -> str:
    name = quoted(field.name)
    dtype = field.dataType.simpleString()
    return (
        name if dtype == "string" else f"CAST(nullif({name}, '') AS {dtype}) AS {name}"
    )


def write_csv(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] = ()
) -> None:
    """Write one CSV file with a header per partition. Nulls are written as empty fields and empty strings as ``""``."""
    writer = df.write.mode(get_save_mode(replace)).options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)


@dataclass(frozen=True)
class MatchedFiles:
    """The result of :func:`read_matching_files`.

    ``lines`` holds the rows, each with its source ``path`` relative to the root. ``paths`` lists those
    paths, and ``n_headers`` is the number of distinct headers.
    """

    lines: DataFrame
    paths: list[str]
    n_headers: int


def read_matching_files(
    spark: SparkSession, root: str, patterns: Sequence[str], schema: str
) -> MatchedFiles:
    """Read the CSV files under ``root`` that match any glob in ``patterns``. A match may be a directory of part files.

    Files come from different tools, so columns are mapped to ``schema`` by header name, ignoring order and case.
    Extra columns are ignored, and a missing column fails the job. All headers are found in one pass over the raw
    text, then files that share a header are read in a single scan. Empty files are skipped.
    """
    target_schema = StructType.fromDDL(schema)
    depths = {pattern.strip("/").count("/") + 1 for pattern in patterns}
    if len(depths) != 1:
        raise ValueError(
            "Give at least one pattern, and only patterns of equally many folders."
        )
    (depth,), uris_by_header = depths, defaultdict(list)
    for uri, line in _read_headers(spark, root, patterns, target_schema.names[0]):
        header = tuple(name.strip().lower() for name in next(csv.reader([line or ""])))
        if missing_or_duplicated := [
            name for name in target_schema.names if header.count(name.lower()) != 1
        ]:
            raise DataCheckError(
                f"The header of {unquote(uri)} does not name {missing_or_duplicated[0]} exactly once."
            )
        uris_by_header[header].append(uri)
    if not uris_by_header:
        return MatchedFiles(
            create_small_table(spark, [], f"path string, {schema}"), [], 0
        )

    fs, root_path = resolve_hadoop_path(spark, root)
    uris = [uri for group in uris_by_header.values() for uri in group]
    prefix_length = len(uris[0]) - len(
        urlsplit(uris[0]).path.split("/", fs.makeQualified(root_path).depth() + 1)[-1]
    )
    relative_uri = substring_index(
        substr("_metadata.file_path", lit(prefix_length + 1)), "/", depth
    )
    path = url_decode(F.replace(relative_uri, lit("+"), lit("%2B"))).alias("path")

    def read_header_group(header: tuple[str, ...]) -> DataFrame:
        target_names = {name.lower(): name for name in target_schema.names}
        raw_schema = StructType(
            [
                StructField(target_names.get(name, f"__{index}"), StringType())
                for index, name in enumerate(header)
            ]
        )
        reader = spark.read.options(
            **_CSV_OPTIONS, mode="FAILFAST", recursiveFileLookup=True
        )
        raw_df = reader.csv(
            [literal_path(unquote(uri)) for uri in uris_by_header[header]], raw_schema
        )
        return raw_df.select(
            path, *[expr(_build_cast_expr(field)) for field in target_schema]
        )

    paths = {unquote("/".join(uri[prefix_length:].split("/")[:depth])) for uri in uris}
    return MatchedFiles(
        union_all(map_concurrently(spark, read_header_group, sorted(uris_by_header))),
        sorted(paths),
        len(uris_by_header),
    )


def _read_headers(
    spark: SparkSession, root: str, patterns: Sequence[str], required_column: str
) -> list[tuple[str, str | None]]:
    """Return each file's URI and first non-blank line. The line is ``None`` if it doesn't contain ``required_column``."""
    try:
        lines = spark.read.text(
            [f"{literal_path(root)}/{pattern}" for pattern in patterns],
            recursiveFileLookup=True,
        )
    except AnalysisException as error:
        if (
            error.getCondition() != "PATH_NOT_FOUND"
            or len(patterns) > 1
            or not exists(spark, root)
        ):
            raise
        return []
    # Lines without the required column can't be headers. Null them so they aggregate to one row per file before any sort.
    header_candidate = when(
        lower("value").contains(required_column.lower()), col("value")
    ).alias("line")
    first_block_lines = lines.filter(
        (col("_metadata.file_block_start") == 0) & (trim("value") != "")
    )
    indexed_lines = first_block_lines.select(
        "_metadata.file_path",
        header_candidate,
        monotonically_increasing_id().alias("position"),
    )
    first_occurrences = indexed_lines.groupBy("file_path", "line").agg(
        F.min("position").alias("position")
    )
    return (
        first_occurrences.groupBy("file_path").agg(min_by("line", "position")).collect()
    )


def read_predictions(
    spark: SparkSession, directory: str, schema: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read all files in ``directory``, or only those in ``names``, with :func:`read_matching_files`.

    The ``file_name`` column holds each row's source file.
    """
    if missing_files := [
        name for name in names or () if not exists(spark, f"{directory}/{name}")
    ]:
        raise FileNotFoundError(
            f"{directory} lacks the prediction files {missing_files}."
        )
    patterns = ["*"] if names is None else list(map(literal_path, dict.fromkeys(names)))
    return read_matching_files(
        spark, directory, patterns, schema
    ).lines.withColumnRenamed("path", "file_name")


def read_word_vectors(spark: SparkSession, path: str, dimensions: int) -> DataFrame:
    """Parse lines of ``token v1 ... vd`` into ``(token, vector)`` rows. Tokens may contain spaces.

    Blank lines and the size header that some tools write are skipped. Any other line fails the job if it has
    too few values, or if its token has multiple words and ends in a number, which suggests too many values.
    """
    line = rtrim("value")
    lines = spark.read.text(path).filter(
        ~line.rlike(rf"^(\d+ {dimensions})?$" if dimensions > 1 else "^$")
    )
    parts = split(line, " ")
    n_token_parts = array_size(parts) - dimensions
    is_valid = (n_token_parts == 1) | (
        (n_token_parts > 1) & get(parts, n_token_parts - 1).try_cast("float").isNull()
    )
    parse_error = raise_error(
        concat(lit(f"Not a token and {dimensions} values: "), left(line, lit(200)))
    )
    token_length = array_size("fields") - dimensions
    return lines.select(
        when(is_valid, parts).otherwise(parse_error).alias("fields")
    ).select(
        array_join(F.slice("fields", 1, token_length), " ").alias("token"),
        F.slice("fields", -dimensions, dimensions).cast("array<float>").alias("vector"),
    )
