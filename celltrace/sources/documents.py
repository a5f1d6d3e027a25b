"""Landed filing documents: parse, flag small files, number documents.

A landing table holds one row per file (`path`, `modified`, `length`,
`content`). Each file is parsed once as a VARIANT and read through a fixed
document schema; periods stay `map<string, variant>` so that repeating groups
are discovered per row, with no schema inference pass over the data.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from celltrace.functions.json_text import numbers_as_written
from celltrace.operators.numbering import number_by
from celltrace.session import SavedTables
from celltrace.spec import DEFAULT_SPEC, Spec

# The document as read: header, concepts, and periods as member maps.
DOCUMENT_SCHEMA = (
    "struct<RFC: string, Ejercicio: string, FechaActualizacion: string, "
    "Conceptos: array<struct<Id: string, Descripcion: string, Ejercicio: string, "
    "Periodos: array<map<string, variant>>>>>"
)


class NoDocumentsError(RuntimeError):
    """No landed file parses as a document."""


def read_document_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """The files below a folder as rows of a landing table, read at once (`spark.read`) or as they arrive (`spark.readStream`).

    `path` begins at the folder. Bytes that are not UTF-8 become replacement characters. Spark's file
    sources skip files without content; `empty_files` finds those.
    """
    files = (reader.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
             .option("recursiveFileLookup", "true").load(folder))
    jvm = files.sparkSession._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    files_of = root.getFileSystem(files.sparkSession._jsparkSession.sessionState().newHadoopConf())
    prefix = files_of.makeQualified(root).toString()
    return files.select(
        F.expr(f"substring(path, {len(prefix) + 1})").alias("path"), F.col("modificationTime").alias("modified"), "length",
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"))


def empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files without content below a folder, in the columns of `read_document_files`. Each folder is listed by one task."""
    from pyarrow.fs import FileSelector, FileSystem, FileType

    root = FileSystem.from_uri(folder)[1]

    def children(batches):
        files = FileSystem.from_uri(folder)[0]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = [f for f in files.get_file_info(FileSelector(path)) if f.type == FileType.Directory or f.size == 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path for f in found], pa.string()), pa.array([f.mtime for f in found], pa.timestamp("us", "UTC")),
                     pa.array([f.type == FileType.Directory for f in found], pa.bool_())], names=["path", "modified", "folder"])

    saved, parts = SavedTables(spark), []
    level = spark.createDataFrame([(root,)], "path string")
    while not level.isEmpty():
        listed = saved.save(level.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(
            children, "path string, modified timestamp, folder boolean"), f"level-{len(parts)}")
        parts.append(listed.where("not folder"))
        level = listed.where("folder").select("path")
    return reduce(DataFrame.union, parts).select(
        F.expr(f"substring(path, {len(root) + 1})").alias("path"), "modified", F.lit(0).cast("long").alias("length"), F.lit("").alias("content"))


def file_name_of(path) -> F.Column:
    """Last segment of a path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]*$", 0)


def parse_files(files: DataFrame) -> DataFrame:
    """All landed files with `doc` (the parsed document, null when unparseable).

    One leading byte-order mark is dropped. A file parses when its text is one
    JSON object; empty, truncated and non-object files get a null `doc`.
    """
    text = F.when(F.startswith("content", F.lit("\uFEFF")), F.expr("substring(content, 2)")).otherwise(F.col("content"))
    variant = F.try_parse_json(numbers_as_written(F.col("_text")))
    return (
        files.select("path", "modified", "length", text.alias("_text"))
        .withColumn("_v", variant)
        .select(
            "path",
            file_name_of("path").alias("file_name"),
            "modified",
            "length",
            F.when(
                F.col("_text").rlike(r"^\s*\{"),
                F.expr(f"try_variant_get(_v, '$', '{DOCUMENT_SCHEMA}')"),
            ).alias("doc"),
        )
    )


def parsed_documents(files: DataFrame) -> DataFrame:
    """Files that parse, with header columns pulled out of `doc`.

    The parse result feeds a generator rather than a filter: a filter on the
    parsed value would be pushed below the parse and evaluate it twice.
    """
    parsed = parse_files(files).select(
        "path", "file_name", "modified",
        F.explode(F.when(F.col("doc").isNotNull(), F.array(F.col("doc")))).alias("d"),
    )
    return parsed.select(
        "path",
        "file_name",
        "modified",
        F.col("d.RFC").alias("entity_id"),
        F.col("d.Ejercicio").alias("year"),
        F.col("d.FechaActualizacion").alias("updated_at"),
        F.col("d.Conceptos").alias("concept_list"),
    )


def scan_documents(files: DataFrame, check: bool = True) -> DataFrame:
    """One row per parseable file with its header and concept/period counts.

    Fails with NoDocumentsError when no file parses (one short-circuiting probe).
    """
    docs = parsed_documents(files)
    if check and docs.isEmpty():
        raise NoDocumentsError("no landed file parses as a document")
    periods = F.aggregate(
        F.col("concept_list"), F.lit(0), lambda acc, c: acc + F.coalesce(F.size(c["Periodos"]), F.lit(0))
    )
    return docs.select(
        "path",
        "file_name",
        "entity_id",
        "year",
        "updated_at",
        F.size("concept_list").cast("int").alias("concepts"),
        F.when(F.col("concept_list").isNotNull(), periods).cast("int").alias("periods"),
    )


def number_documents(files: DataFrame) -> DataFrame:
    """`(path, doc_no)`: rank of each parseable file's path, 1..n in binary order."""
    paths = parsed_documents(files).select("path")
    return number_by(paths, "path", "doc_no").select("path", "doc_no")


def undersized_files(files: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Files under the minimum size; they are reported but still processed."""
    return files.where(F.col("length") < spec.min_bytes).select(
        "path", file_name_of("path").alias("file_name"), "length"
    )


def spread(files: DataFrame) -> DataFrame:
    """Give a landing table at least one partition per core.

    A landing table of few large row groups would otherwise parse in a couple
    of tasks; a table that already has enough partitions is left as it is, so
    a large landing table is never shuffled for this.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= cores:
        return files
    return files.repartition(cores, "path")


# Reference SQL (DuckDB, tables as views).
UNDERSIZED_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length
FROM filing_files WHERE length < 200
"""

_PARSED_SQL = """
WITH f AS (
  SELECT path, CASE WHEN left(content, 1) = chr(65279) THEN substr(content, 2) ELSE content END AS t
  FROM filing_files
),
d AS (SELECT path, t::JSON AS j FROM f WHERE json_valid(t) AND json_type(t::JSON) = 'OBJECT')
"""

SCAN_DOCUMENTS_SQL = _PARSED_SQL + """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       json_extract_string(j, '$.RFC') AS entity_id,
       json_extract_string(j, '$.Ejercicio') AS year,
       json_extract_string(j, '$.FechaActualizacion') AS updated_at,
       CASE WHEN json_type(j, '$.Conceptos') = 'ARRAY'
            THEN json_array_length(j, '$.Conceptos') END::INTEGER AS concepts,
       CASE WHEN json_type(j, '$.Conceptos') = 'ARRAY' THEN COALESCE((
         SELECT sum(CASE WHEN json_type(c, '$.Periodos') = 'ARRAY' THEN json_array_length(c, '$.Periodos') ELSE 0 END)
         FROM (SELECT unnest(json_extract(j, '$.Conceptos[*]')) AS c)), 0) END::INTEGER AS periods
FROM d
"""

NUMBER_DOCUMENTS_SQL = _PARSED_SQL + """
SELECT path, (row_number() OVER (ORDER BY path))::INTEGER AS doc_no FROM d
"""
