"""Cast raw rows to their declared schema without failing on invalid values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from stageflow.functions.text import decode_list, encode_list
from stageflow.functions.times import utc_now
from stageflow.operators.joins import union_by_name
from stageflow.quality.values import misfits, typed, with_defaults
from stageflow.schema import LIST, LOAD_TIME, SPECS, Tables, TableSpec
from stageflow.sources.dataset import open_tables
from stageflow.sources.store import Store


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate rows and cast them to their declared types, listing the columns set to null in ``bad_columns``.

    Malformed or overlong values become null and are never truncated or guessed; all other values are preserved.
    """
    invalid_flags = {
        field.name: is_invalid for field, is_invalid in misfits(rows, spec).items()
    }
    columns = {name: typed(spec[name], dtype) for name, dtype in rows.dtypes}
    columns |= {
        name: when(~is_invalid, columns[name])
        for name, is_invalid in invalid_flags.items()
        if spec[name].type == "string"
    }
    bad_columns = array_compact(
        array(*(when(invalid_flags[name], name) for name in sorted(invalid_flags)))
    )
    return rows.distinct().withColumns(
        {**columns, "bad_columns": bad_columns.cast(LIST)}
    )


def find_bad_values(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw values that ``conform_to_schema`` sets to null, with their row key and column name."""
    value_structs = (
        struct(
            lit(field.name).alias("column_name"),
            when(is_invalid, col(field.name).cast("string")).alias("value"),
        )
        for field, is_invalid in misfits(rows, spec).items()
    )
    return (
        rows.select(*spec.key, inline(array(*value_structs)))
        .filter("value IS NOT NULL")
        .distinct()
    )


def decode_skill_lists(tables: Tables) -> DataFrame:
    """Parse each person's skill or expertise string into an array and re-encode it with consistent quoting."""

    def select_list_as_text(name: str, column: str) -> DataFrame:
        rows = tables[name].selectExpr(
            f"'{name}' AS table_name", "id", f"{column} AS text"
        )
        return (
            rows.withColumn("text", encode_list(col("text")))
            if dict(rows.dtypes)["text"] == LIST
            else rows
        )

    list_columns = [
        (name, field.name)
        for name, spec in SPECS.items()
        for field in spec.fields
        if field.type == LIST
    ]
    return (
        union_by_name(
            select_list_as_text(name, column) for name, column in list_columns
        )
        .distinct()
        .withColumn("skill_list", decode_list(col("text")))
        .select(
            "table_name",
            "id",
            "skill_list",
            encode_list(col("skill_list")).alias("encoded"),
            expr("text IS NOT NULL AND skill_list IS NULL AS malformed"),
        )
    )


def apply_column_defaults(
    tables: Tables, store: Store, load_time: datetime | None = None
) -> Store:
    """Apply schema defaults and publish the tables without validation. Omitted timestamps share one load time."""
    load_time = load_time or utc_now()
    return store.publish(
        {
            name: with_defaults(rows, SPECS[name], load_time)
            for name, rows in tables.items()
        }
    )


def default_usage(tables: Tables) -> DataFrame:
    """Count the default, null and other values in each column that has a constant default."""
    return union_by_name(
        rows.agg(
            lit(name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count_if(col(field.name) == field.default).alias("default_rows"),
            count_if(col(field.name).isNull()).alias("null_rows"),
            count_if(col(field.name) != field.default).alias("other_rows"),
        )
        for name, rows in tables.items()
        for field in SPECS[name].fields
        if field.default not in (None, LOAD_TIME)
    )


def run_conform_participants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Conform the participants in ``data_dir``, publish ``participant`` and ``bad_value``, and return the former."""
    raw_df = open_tables(spark, data_dir)["participant"]
    spec = SPECS["participant"]
    results = {
        "participant": conform_to_schema(raw_df, spec),
        "bad_value": find_bad_values(raw_df, spec),
    }
    return Store(spark, out_dir).publish(results)["participant"]


def run_decode_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and re-encode the skill lists of the tables in ``data_dir``."""
    return decode_skill_lists(open_tables(spark, data_dir))
