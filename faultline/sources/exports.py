"""Raw work-order and equipment exports: reading, dialect detection, typing.

Exports arrive as CSV text in one of two column dialects. They are read as
strings, renamed to the log's names, and typed with expression-level parsers,
so a bad value becomes null instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.parsing import empty_to_null, parse_cost, parse_level, parse_timestamp

# Newer export dialect -> log column names.
NEW_DIALECT = {
    "date_declaration": "declared_at",
    "date_fin": "ended_at",
    "date_creation": "created_at",
    "equipment_code": "component",
    "equipment_level": "level",
    "parent_code": "parent",
    "parent_level": "parent_level",
    "type_travail": "job_class",
    "cout_total": "cost",
    "system_equipment": "root",
    "equipment_description": "description",
    "action_entity": "action_entity",
    "source": "source",
}

# Older export dialect -> log column names.
OLD_DIALECT = {
    "WOWO_DECLARATION_DATE": "declared_at",
    "WOWO_END_DATE": "ended_at",
    "WOWO_CREATION_DATE": "created_at",
    "WOWO_EQUIPMENT": "component",
    "WOWO_EQUIPMENT_LEVEL": "level",
    "failure_parent_code": "parent",
    "failure_parent_level": "parent_level",
    "WOWO_JOB_CLASS": "job_class",
    "WOWO_TOTAL_COST": "cost",
    "WOWO_SYSTEM_EQUIPMENT": "root",
    "WOWO_EQUIPMENT_DESCRIPTION": "description",
    "WOWO_ACTION_ENTITY": "action_entity",
    "source": "source",
}

NEW_MARKERS = ("date_declaration", "equipment_code", "equipment_level", "parent_code")
OLD_MARKERS = ("WOWO_DECLARATION_DATE", "WOWO_EQUIPMENT", "WOWO_EQUIPMENT_LEVEL", "failure_parent_code")

# Log columns an export must provide, and the equipment tree's.
REQUIRED_ORDER_COLUMNS = ("declared_at", "ended_at", "component", "level", "parent", "parent_level")
REQUIRED_MERGE_COLUMNS = REQUIRED_ORDER_COLUMNS + ("root",)
REQUIRED_EQUIPMENT_COLUMNS = ("code", "level", "parent")

LOG_COLUMNS = (
    ("declared_at", "timestamp_ntz"), ("ended_at", "timestamp_ntz"), ("created_at", "timestamp_ntz"),
    ("component", "string"), ("level", "int"), ("parent", "string"), ("parent_level", "int"),
    ("root", "string"), ("job_class", "string"), ("cost", "double"), ("description", "string"),
    ("action_entity", "string"), ("source", "string"),
)

# Offset of ingest-assigned ids: batch lines rank after every existing log row.
BATCH_WO_ID_BASE = 1 << 62


def detect_dialect(columns) -> str:
    cols = set(columns)
    if all(c in cols for c in NEW_MARKERS):
        return "new"
    if all(c in cols for c in OLD_MARKERS):
        return "old"
    raise ValueError(f"unknown export dialect: columns {sorted(cols)} match neither column set")


def normalize_export(df: DataFrame) -> DataFrame:
    """Rename the dialect's columns to the log's names; values are untouched."""
    mapping = NEW_DIALECT if detect_dialect(df.columns) == "new" else OLD_DIALECT
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present)


def check_columns(df: DataFrame, required, what: str = "export") -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_checked_export(spark: SparkSession, path: str, required=None) -> DataFrame:
    """Read a CSV export whatever its separator (',' or ';') or byte-order mark.

    Only the header line is inspected on the driver to pick the separator;
    values are read as strings. Missing ``required`` columns raise an error
    naming them.
    """
    header = spark.read.text(path).first()
    if header is None:
        raise ValueError(f"{path} is empty")
    line = header[0].lstrip("\ufeff")
    sep = ";" if len(line.split(",")) == 1 and len(line.split(";")) > 1 else ","
    df = (spark.read.option("header", True).option("sep", sep).option("inferSchema", False)
          .option("escape", '"').option("multiLine", True).option("encoding", "UTF-8").csv(path))
    df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    if required:
        check_columns(df, required, path)
    return df


def type_lines(lines: DataFrame) -> DataFrame:
    """Typed log rows from normalized text lines: '' -> null, dates, levels and costs parsed."""
    text = {c: empty_to_null(F.col(c)) for c, _ in LOG_COLUMNS if c in lines.columns}
    typed = {}
    for c, t in LOG_COLUMNS:
        if c not in text:
            typed[c] = F.lit(None).cast(t)
        elif t == "timestamp_ntz":
            typed[c] = parse_timestamp(text[c])
        elif c in ("level", "parent_level"):
            typed[c] = parse_level(text[c])
        elif c == "cost":
            typed[c] = parse_cost(text[c])
        else:
            typed[c] = text[c]
    keep = [c for c in lines.columns if c not in typed]
    return lines.select(*keep, *[v.alias(k) for k, v in typed.items()])


def ingest_batches(raw: DataFrame) -> DataFrame:
    """Typed work orders from raw batch lines, one row per distinct (batch_id, line_no).

    A line delivered twice is identical, so duplicates are dropped by key (a
    partial aggregate). ``wo_id`` is derived from (batch_id, line_no): stable
    across re-runs, unique, and ranking after every existing log row.
    """
    lines = normalize_export(raw)
    check_columns(lines, REQUIRED_ORDER_COLUMNS, "order batch")
    lines = lines.dropDuplicates(["batch_id", "line_no"])
    typed = type_lines(lines)
    wo_id = (F.lit(BATCH_WO_ID_BASE) + F.col("batch_id").cast("bigint") * F.lit(1 << 31)
             + F.col("line_no").cast("bigint"))
    return typed.select("batch_id", "line_no", wo_id.alias("wo_id"), *[c for c, _ in LOG_COLUMNS])


def derive_equipment(typed: DataFrame) -> DataFrame:
    """Distinct (code, level, parent, parent_level, description) tuples of typed order lines."""
    return typed.select(
        F.col("component").alias("code"), "level", "parent", "parent_level", "description",
    ).distinct()


def derive_tree(typed: DataFrame) -> DataFrame:
    """The rows of ``derive_equipment``, each with the id of its first line as ``row_id``, so that a code's first line counts."""
    return typed.groupBy(F.col("component").alias("code"), "level", "parent", "parent_level", "description").agg(
        F.min("wo_id").alias("row_id"))
