"""Violation reports, one per constraint type, listing the failing rows across all tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stageflow.functions.rows import row_digest
from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.quality.values import broken_rules, judge_values, row_key
from stageflow.schema import SPECS, Tables, TableSpec
from stageflow.session import map_concurrently
from stageflow.sources.dataset import open_tables
from stageflow.views import get_distinct_ids, get_capacity_limits, count_links


def not_null_violations(tables: Tables) -> DataFrame:
    """Find nulls in required columns. Empty strings are not null, and defaults do not replace nulls."""
    violations = _find_invalid_values(tables, SPECS.values(), "not_null")
    return _count_identical_rows(
        violations.selectExpr("table_name", "rule AS column_name", "row_key")
    )


def type_violations(tables: Tables) -> DataFrame:
    """Find values that are invalid for their column type: too long, not in the enum, malformed or overflowing."""
    specs_with_attributes = [
        spec for spec in SPECS.values() if len(spec.file_columns) > len(spec.key)
    ]
    violations = _find_invalid_values(tables, specs_with_attributes, "type")
    return _count_identical_rows(
        violations.selectExpr("table_name", "rule AS column_name", "row_key", "problem")
    )


def check_violations(tables: Tables) -> DataFrame:
    """Find rows that fail a check constraint. A check passes when a value it depends on is null."""
    violations = _find_invalid_values(
        tables, [spec for spec in SPECS.values() if spec.checks], "check"
    )
    return _count_identical_rows(
        violations.selectExpr(
            "table_name", "rule AS check_name", "try_cast(row_key AS bigint) AS row_id"
        )
    )


def primary_key_violations(tables: Tables) -> DataFrame:
    """Find primary keys that contain a null or are duplicated. ``versions`` is 1 when the key's rows are identical."""

    def select_keys(spec: TableSpec) -> DataFrame:
        rows = tables[spec.name]
        has_null = " OR ".join(f"{column} IS NULL" for column in spec.key)
        problem = expr(f"if({has_null}, 'null', 'repeated') AS problem")
        return rows.select(row_key(spec), problem, row_digest(rows).alias("digest"))

    return (
        _union_table_violations(tables, SPECS.values(), select_keys)
        .groupBy("table_name", "row_key", "problem")
        .agg(expr("count(*) AS row_count"), expr("count(DISTINCT digest) AS versions"))
        .filter("problem = 'null' OR row_count > 1")
    )


def unique_key_violations(tables: Tables) -> DataFrame:
    """Find the ids of rows that share a unique key, with the lowest id and size of each duplicate group."""

    def find_duplicates(spec: TableSpec) -> DataFrame:
        rows = tables[spec.name].selectExpr("id AS row_id", *spec.unique)
        groups = rows.groupBy(*spec.unique).agg(
            expr("min(row_id) AS first_id"),
            expr("count(*) AS group_rows"),
            expr("count(DISTINCT row_id) AS group_ids"),
        )
        return lookup_join(
            rows, groups.filter("group_rows > 1"), spec.unique, "inner"
        ).drop(*spec.unique)

    return _union_table_violations(
        tables, [spec for spec in SPECS.values() if spec.unique], find_duplicates
    ).distinct()


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Find rows that reference a missing parent. An invalid parent row still satisfies the foreign key."""

    def find_orphans(spec: TableSpec, column: str, parent: str) -> DataFrame:
        child_rows = tables[spec.name].filter(f"{column} IS NOT NULL")
        return lookup_join(
            child_rows, get_distinct_ids(tables, parent), column, "anti"
        ).select(
            expr(f"'{column}' AS column_name"),
            row_key(spec),
            expr(f"{column} AS missing_id"),
        )

    def find_all_orphans(spec: TableSpec) -> DataFrame:
        return union_by_name(
            find_orphans(spec, field.name, field.parent) for field in spec.foreign_keys
        )

    return _count_identical_rows(
        _union_table_violations(
            tables,
            [spec for spec in SPECS.values() if spec.foreign_keys],
            find_all_orphans,
        )
    )


def find_over_capacity_owners(tables: Tables, spec: TableSpec) -> DataFrame:
    """Find owners in a link table whose distinct link count (``used``) exceeds their limit (``allowed``)."""
    owner_column = spec.capacity.owner_id
    link_counts = count_links(tables, spec.name, owner_column, "used")
    return link_counts.join(
        get_capacity_limits(tables, spec.capacity), owner_column
    ).filter("used > allowed")


def capacity_violations(tables: Tables) -> DataFrame:
    """Find teams with more members, and mentors with more teams, than their stored limit."""
    return union_by_name(
        find_over_capacity_owners(tables, spec).selectExpr(
            f"'{spec.capacity.owner}' AS kind",
            f"{spec.capacity.owner_id} AS owner_id",
            "used",
            "allowed",
            "used - allowed AS excess",
        )
        for spec in SPECS.values()
        if spec.capacity
    )


def _union_table_violations(
    tables: Tables,
    specs: Iterable[TableSpec],
    find_violations: Callable[[TableSpec], DataFrame | None],
) -> DataFrame:
    names = [spec.name for spec in specs]
    violations = map_concurrently(
        tables[names[0]].sparkSession, names, lambda name: find_violations(SPECS[name])
    )
    return union_by_name(
        rows.selectExpr(f"'{name}' AS table_name", "*")
        for name, rows in violations.items()
        if rows is not None
    )


def _find_invalid_values(
    tables: Tables, specs: Iterable[TableSpec], kind: str
) -> DataFrame:
    def find_violations(spec: TableSpec) -> DataFrame | None:
        flagged_rows, rules = judge_values(tables[spec.name], spec)
        rules = [rule for rule in rules if rule.kind == kind]
        return broken_rules(flagged_rows, spec, rules) if rules else None

    return _union_table_violations(tables, specs, find_violations)


def _count_identical_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(expr("count(*) AS row_count"))


def run_not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required columns for the tables in ``data_dir``."""
    return not_null_violations(open_tables(spark, data_dir))


def run_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that do not match their declared type for the tables in ``data_dir``."""
    return type_violations(open_tables(spark, data_dir))


def run_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find check constraint violations for the tables in ``data_dir``."""
    return check_violations(open_tables(spark, data_dir))


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys for the tables in ``data_dir``."""
    return primary_key_violations(open_tables(spark, data_dir))


def run_unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique constraint violations for the tables in ``data_dir``."""
    return unique_key_violations(open_tables(spark, data_dir))


def run_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows for the tables in ``data_dir``."""
    return foreign_key_violations(open_tables(spark, data_dir))


def run_capacity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over-capacity teams and mentors for the tables in ``data_dir``."""
    return capacity_violations(open_tables(spark, data_dir))
