"""Read CSV, JSON and XML exports into string-typed staging rows without altering any values.

Exports are stored under ``exports/<entity>/...``. Each delivered file is accepted or rejected as a
whole, so a truncated download is never partially loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    split_part,
    struct,
    substring_index,
    to_json,
    when,
)

from tenderscreen.functions.cleaning import is_blank
from tenderscreen.functions.columns import map_lookup
from tenderscreen.operators.common.skew import lookup_join
from tenderscreen.schemas import EXPORT_FIELDS, EXPORT_KEYS, STAGED_FIELDS
from tenderscreen.session import materialize, get_task_count
from tenderscreen.sources import records, registry
from tenderscreen.sources.flat_files import read_csv
from tenderscreen.sources.records import FILE, FORMATS, Shape, parse_json, text_schema

EXPORTS_FOLDER = "exports"
FLAT_SHAPE = Shape(text_fields=frozenset(STAGED_FIELDS))
PATH_SEGMENT = "$"

STRICT_CSV_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False}
STRICT_XML_OPTIONS = {
    "mode": "FAILFAST",
    "rowTag": "row",
    "ignoreSurroundingSpaces": False,
}

FieldMap = Mapping[str, str | Sequence[str]]


@dataclass(frozen=True)
class ExportLayout:
    """Mapping from export records to staging rows.

    ``fields`` maps each staging field to its sources; the first non-empty value is used. Dots
    address nested fields, and ``$2`` is the second segment of the file path. Without a mapping,
    fields are matched by name. ``entity`` defaults to the second path segment.
    """

    entity: str | None = None
    fields: FieldMap | None = None
    shape: Shape = FLAT_SHAPE

    def __post_init__(self) -> None:
        if self.entity not in (None, *EXPORT_KEYS):
            raise ValueError(
                f"Unknown entity {self.entity!r}; expected one of {[*EXPORT_KEYS]}"
            )
        if unknown := sorted(set(self.fields or ()) - set(STAGED_FIELDS)):
            raise ValueError(
                f"The field map names unknown fields: {', '.join(unknown)}"
            )
        if self.entity and not self.sources(EXPORT_KEYS[self.entity]):
            raise ValueError(f"The field map lacks the key {EXPORT_KEYS[self.entity]}")

    def sources(self, field: str) -> list[str]:
        """Return the candidate sources for a staging field, in priority order."""
        source_names = field if self.fields is None else self.fields.get(field, ())
        return [source_names] if isinstance(source_names, str) else list(source_names)

    def staged(self, df: DataFrame, fields: Sequence[str] = STAGED_FIELDS) -> DataFrame:
        """Add staging columns by parsing the JSON ``record`` with an explicit all-string schema."""
        sources = {source for field in fields for source in self.sources(field)}
        schema = text_schema(
            field_path
            for source in sorted(sources)
            for field_path in _candidate_field_paths(source)
        )
        parsed_df = df.withColumn("_parsed", parse_json("record", schema))
        return parsed_df.withColumns(
            {field: self._value(field) for field in fields}
        ).drop("_parsed")

    def _value(self, field: str) -> Column:
        candidates = []
        for source in self.sources(field):
            if source.startswith(PATH_SEGMENT):
                candidates.append(_path_segment(int(source.removeprefix(PATH_SEGMENT))))
            for field_path in _candidate_field_paths(source):
                value = reduce(Column.getField, field_path, col("_parsed"))
                candidates.append(when(value != "", value))
        return coalesce(*candidates, lit(None).cast("string"))


def _candidate_field_paths(source: str) -> list[tuple[str, ...]]:
    """Interpret a dotted name as both a nested path and, for CSV headers, a literal name."""
    if source.startswith(PATH_SEGMENT):
        return []
    return list(dict.fromkeys([tuple(source.split(".")), (source,)]))


def _path_segment(position: int) -> Column:
    return split_part("path", lit("/"), lit(position))


def _file_extension() -> Column:
    return lower(substring_index("path", ".", -1))


def has_known_format() -> Column:
    """Check whether ``path`` has a supported file extension (case-insensitive)."""
    return _file_extension().isin(*FORMATS)


def filter_export_files(files_df: DataFrame) -> DataFrame:
    """Filter to files in the exports directory that have a supported format."""
    return files_df.filter(
        col("path").startswith(f"{EXPORTS_FOLDER}/") & has_known_format()
    )


def get_latest_file_versions(
    files_df: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    """Return the latest version of each path, repartitioned evenly for parsing."""
    latest_ids_df = files_df.groupBy("path", *extra_group_cols).agg(
        F.max("file_id").alias("file_id")
    )
    repartitioned_df = files_df.repartition(
        get_task_count(files_df.sparkSession), "file_id"
    )
    return repartitioned_df.join(latest_ids_df, "file_id", "left_semi")


def validate_files(
    split_df: DataFrame, layout: ExportLayout = ExportLayout()
) -> DataFrame:
    """Return each split file's ``sha256``, ``entity`` and either ``row_count`` or ``problem``.

    A file is invalid if it is empty, is malformed for the expected shape, has an unknown entity,
    is an error response, or is a CSV missing the entity's key column.
    """
    entity = lit(layout.entity) if layout.entity else _path_segment(2)
    key_columns = {
        name: lit(layout.sources(key)).cast("array<string>")
        for name, key in EXPORT_KEYS.items()
    }
    header = parse_json("envelope", "header ARRAY<STRING>")["header"]
    malformed_message = concat(
        lit("not well-formed "), lit(layout.shape.file_format or _file_extension())
    )
    problem = coalesce(
        when(~entity.isin(*EXPORT_KEYS), "unknown entity"),
        registry.refusal(),
        when(col("problem") == records.UNKNOWN_SHAPE, malformed_message).otherwise(
            col("problem")
        ),
        when(~arrays_overlap(header, map_lookup(entity, key_columns)), "no key column"),
    )
    validated_df = records.file_summaries(split_df).withColumns(
        {"entity": entity, "problem": problem}
    )
    row_count = when(isnull("problem"), col("row_count")).alias("row_count")
    return validated_df.select(*FILE, "sha256", "entity", row_count, "problem")


@dataclass(frozen=True)
class ParsedExports:
    """Export files parsed once, exposing per-file metadata and the records of valid files."""

    split: DataFrame
    layout: ExportLayout

    @classmethod
    def read(
        cls, files_df: DataFrame, layout: ExportLayout = ExportLayout()
    ) -> ParsedExports:
        """Read files from the ``raw_files`` table or a directory listing."""
        sources = {name for field in STAGED_FIELDS for name in layout.sources(field)}
        nested_or_attribute_fields = sorted(
            name for name in sources if "." in name or "@" in name
        )
        shape = replace(layout.shape, xml_fields=tuple(nested_or_attribute_fields))
        return cls(materialize(records.split_files(files_df, shape)), layout)

    def files(self) -> DataFrame:
        """Return per-file validation results. See :func:`validate_files`."""
        return validate_files(self.split, self.layout)

    def with_status(self) -> DataFrame:
        """Return the files with a ``status``: ``failed`` if invalid, ``validated`` if every record
        has a key, and ``loaded`` otherwise.
        """
        key = map_lookup(
            "entity", {entity: col(key) for entity, key in EXPORT_KEYS.items()}
        )
        missing_key_df = self.staged([*EXPORT_KEYS.values()]).filter(is_blank(key))
        loaded_df = missing_key_df.select(
            *FILE, lit("loaded").alias("status")
        ).distinct()
        status = coalesce(
            when(isnotnull("problem"), "failed"), "status", lit("validated")
        )
        return lookup_join(self.files(), loaded_df, FILE, match_nulls=True).withColumn(
            "status", status
        )

    def staged(self, fields: Sequence[str] = STAGED_FIELDS) -> DataFrame:
        """Return a row per record: its file, ``row_no``, ``entity``, fields and ``raw_payload``."""
        valid_files_df = self.files().filter(isnull("problem")).select(*FILE, "entity")
        staged_df = self.layout.staged(
            records.records_of(self.split, valid_files_df), fields
        )
        return staged_df.withColumnRenamed("record", "raw_payload")


def stage_export(
    spark: SparkSession,
    path: str,
    entity: str,
    batch_id: int,
    column_map: Mapping[str, str] | None = None,
    file_format: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Stage a bulk export (a file or a directory of part files) using Spark's built-in readers.

    Unlike a delivered file, a bulk file can be split across tasks: with ``multi_line=False``, each
    CSV or JSON record occupies one line. ``column_map`` maps staging fields to source columns
    where the names differ. A malformed record, or a part file whose columns differ from the
    others, fails the whole export.
    """
    identity_map = {
        name: name for name in [*EXPORT_FIELDS.get(entity, ()), "source_document_id"]
    }
    layout = ExportLayout(entity, identity_map | dict(column_map or {}))
    file_format = file_format or path.rsplit(".", 1)[-1].lower()
    reader = spark.read.schema(text_schema((name,) for name in layout.fields.values()))
    if file_format == "csv":
        key_columns = layout.sources(EXPORT_KEYS[entity])
        raw_df = read_csv(
            spark, path, key_columns, multiLine=multi_line, **STRICT_CSV_OPTIONS
        )
    elif file_format == "json":
        raw_df = reader.json(path, multiLine=multi_line, mode="FAILFAST")
    elif file_format == "xml":
        raw_df = reader.options(**STRICT_XML_OPTIONS).xml(path)
    else:
        raise ValueError(f"Unknown format {file_format!r}; expected one of {FORMATS}")

    records_df = raw_df.select(
        monotonically_increasing_id().alias("row_id"),
        lit(batch_id).cast("long").alias("batch_id"),
        lit(entity).alias("entity"),
        lit(path).alias("source_query"),
        to_json(struct("*")).alias("record"),
    )
    # Row IDs depend on input partitioning, so materialize them before any downstream use.
    return materialize(
        layout.staged(records_df).withColumnRenamed("record", "raw_payload")
    )
