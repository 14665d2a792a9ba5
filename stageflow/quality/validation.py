"""Validate a dataset against all declared constraints to decide whether it can be loaded.

Primary key, unique and foreign key constraints are all checked in one shuffle of narrow key records
(``claims``). Each row emits its own primary and unique keys (``holds`` is true) and the parent keys it
references. Counting the rows that own each key (``holders``) reveals duplicate keys and missing parents;
only those keys are joined back to the rows. Each row also emits a constant per-table key, whose count is
the table's row count.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from stageflow.operators.joins import lookup_join, union_by_name
from stageflow.quality.values import Rule, judge_values
from stageflow.quality.violations import find_over_capacity_owners
from stageflow.schema import SPECS, Tables, TableSpec
from stageflow.session import map_concurrently
from stageflow.sources.dataset import open_tables, create_summary_df
from stageflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from stageflow.sources.store import Store

RULE_KINDS = (
    "not_null",
    "primary_key",
    "unique",
    "foreign_key",
    "check",
    "type",
    "capacity",
)

# Columns that identify a key: its domain (an index into _DOMAINS), up to two ids and a string.
_VALUE_COLUMNS = ["domain", "first", "second", "text"]
_DOMAINS = [
    (name, kind)
    for name in SPECS
    for kind in ("primary_key", "unique", "capacity", "rows")
]
_ROW_DOMAINS = {name: _DOMAINS.index((name, "rows")) for name in SPECS}
_VIOLATED_DOMAINS_SQL = "nvl(bit_or(shiftleft(1L, domain)), 0L)"


@dataclass(frozen=True)
class ValidationResult:
    """Total and invalid row counts per table, ``bad_rows`` per (table, rule kind), and the ``violations``:
    ``table_name``, ``rule``, ``kind`` and ``row_key`` for each rule that each row violates.
    """

    row_counts: Counter
    faulty_rows: Counter
    bad_rows: Counter
    violations: DataFrame

    @property
    def passed(self) -> bool:
        return not self.faulty_rows


def validate_dataset(
    spark: SparkSession, tables: Tables, read_once: bool = False
) -> ValidationResult:
    """Validate tables as stored. An invalid parent still satisfies a foreign key; all rows with a duplicate key fail.

    Use ``read_once`` for tables that are expensive to compute: it materializes their keys and rule flags in one pass.
    """
    table_rules = map_concurrently(
        spark, SPECS, lambda name: _TableRules(SPECS[name], tables[name], read_once)
    )
    row_count_exprs = {
        name: expr(f"sum(if(domain = {domain}, holders, 0))")
        for name, domain in _ROW_DOMAINS.items()
    }
    violating_keys, metrics = materialize_with_metrics(
        _find_cross_row_violations(table_rules),
        domains=expr(_VIOLATED_DOMAINS_SQL),
        **row_count_exprs,
    )
    candidates = union_by_name(
        table.suspects(table_no, metrics["domains"])
        for table_no, table in enumerate(table_rules.values())
    )
    row_counts = Counter({name: metrics[name] or 0 for name in SPECS})
    rule_lookup = create_summary_df(
        spark,
        (
            (table_no, rule_no, name, rule.name, rule.kind, len(table.spec.key))
            for table_no, (name, table) in enumerate(table_rules.items())
            for rule_no, rule in enumerate(table.rules)
        ),
        "table_no int, rule_no int, table_name string, rule string, kind string, key_size int",
    )
    row_key = "array_join(slice(array(string(key_1), string(key_2)), 1, key_size), '/', '') AS row_key"
    failed_checks = lookup_join(candidates, violating_keys, _VALUE_COLUMNS).filter(
        "domain IS NULL OR holds = (holders > 0)"
    )
    violations = materialize(
        failed_checks.join(rule_lookup, ["table_no", "rule_no"]).selectExpr(
            "table_name", "rule", "kind", row_key, "row"
        )
    )
    counts = (
        violations.rollup("table_name", "kind")
        .agg(expr("count(DISTINCT row)"))
        .collect()
    )
    faulty_rows = Counter(
        {name: row_count for name, kind, row_count in counts if name and not kind}
    )
    bad_rows = Counter(
        {(name, kind): row_count for name, kind, row_count in counts if kind}
    )
    return ValidationResult(row_counts, faulty_rows, bad_rows, violations.drop("row"))


class _TableRules:
    """One table's rules as SQL: row-level predicates (``faults``) and key records for cross-row checks (``claims``)."""

    def __init__(self, spec: TableSpec, rows: DataFrame, read_once: bool):
        self.spec = spec
        self.rows, row_rules = judge_values(rows, spec)
        if read_once:
            key_columns = [
                field.name
                for field in spec.fields
                if field.type in ("bigint", "int") or field.name in spec.unique
            ]
            self.rows = materialize(
                self.rows.select(*key_columns, *(rule.flag for rule in row_rules))
            )
        key_rule = Rule("primary_key", ", ".join(spec.key))
        self.faults = {rule: rule.flag for rule in row_rules}
        self.faults[key_rule] = " OR ".join(f"{column} IS NULL" for column in spec.key)
        targets = {key_rule: (spec.name, "primary_key", spec.key)}
        for field in spec.foreign_keys:
            targets[Rule("foreign_key", field.name)] = (
                field.parent,
                "primary_key",
                [field.name],
            )
        if spec.unique:
            targets[Rule("unique", ", ".join(spec.unique))] = (
                spec.name,
                "unique",
                spec.unique,
            )
        if spec.capacity:
            owner_column = spec.capacity.owner_id
            targets[Rule("capacity", owner_column)] = (
                spec.name,
                "capacity",
                [owner_column],
            )
        self.claims = {rule: self._claim(*target) for rule, target in targets.items()}
        self.domains = {
            rule: _DOMAINS.index(target[:2]) for rule, target in targets.items()
        }
        self.rules = list(self.claims | self.faults)
        self.presence = self._claim(spec.name, "rows", [])

    def _claim(self, table: str, kind: str, columns: Sequence[str]) -> str:
        first, second, *_ = [
            *(column for column in columns if self.spec[column].type == "bigint"),
            "0L",
            "0L",
        ]
        text, *_ = [
            *(column for column in columns if self.spec[column].type == "string"),
            "''",
        ]
        return f"""{table == self.spec.name} AS holds, {_DOMAINS.index((table, kind))} AS domain,
                   {first} AS first, {second} AS second, {text} AS text"""

    def suspects(self, table_no: int, violated_domains: int) -> DataFrame:
        """Return candidate violations: each ``row``'s key records and, with a null ``domain``, its row-level failures.

        Rules are identified by index to keep the rows narrow. ``violated_domains`` is a bitmask of the domains
        with violations. Key records in any other domain cannot fail and are skipped.
        """

        def build_struct_sql(rule: Rule, key_sql: str) -> str:
            return f"struct({self.rules.index(rule)} AS rule_no, {key_sql})"

        dtypes = ("boolean", "int", "bigint", "bigint", "string")
        null_key_sql = ", ".join(
            f"{dtype}(NULL) AS {column}"
            for column, dtype in zip(["holds", *_VALUE_COLUMNS], dtypes)
        )
        key_checks = [
            build_struct_sql(rule, key_sql)
            for rule, key_sql in self.claims.items()
            if violated_domains >> self.domains[rule] & 1
        ]
        row_checks = [
            f"if({predicate}, {build_struct_sql(rule, null_key_sql)}, NULL)"
            for rule, predicate in self.faults.items()
        ]
        if_invalid, if_valid = (
            f"array({', '.join(checks)})" if checks else "NULL"
            for checks in (key_checks + row_checks, key_checks)
        )
        checks_sql = (
            f"inline(if({' OR '.join(self.faults.values())}, {if_invalid}, {if_valid}))"
        )
        key_exprs = (f"{self.spec.key[0]} AS key_1", f"{self.spec.key[-1]} AS key_2")
        with_row_id = self.rows.withColumn("row", monotonically_increasing_id())
        return with_row_id.selectExpr(
            f"{table_no} AS table_no", "row", *key_exprs, checks_sql
        ).filter("rule_no IS NOT NULL")


def _find_cross_row_violations(table_rules: Mapping[str, _TableRules]) -> DataFrame:
    """Return duplicate or missing keys (``holders`` != 1), over-capacity owners and per-table row counts."""
    parsed_tables = {name: table.rows for name, table in table_rules.items()}
    key_records, over_capacity = [], []
    for table in table_rules.values():
        key_structs = ", ".join(
            f"struct({key_sql})"
            for rule, key_sql in table.claims.items()
            if rule.kind != "capacity"
        )
        key_records.append(
            table.rows.selectExpr(
                f"inline(array({key_structs}, struct({table.presence})))"
            )
        )
        for key_sql in (
            key_sql for rule, key_sql in table.claims.items() if rule.kind == "capacity"
        ):
            owners = find_over_capacity_owners(parsed_tables, table.spec).selectExpr(
                f"inline(array(struct({key_sql})))"
            )
            over_capacity.append(
                owners.selectExpr(*_VALUE_COLUMNS, "1L AS holders").distinct()
            )
    key_counts = (
        union_by_name(key_records)
        .dropna()
        .groupBy(*_VALUE_COLUMNS)
        .agg(expr("count_if(holds) AS holders"))
    )
    return union_by_name(
        [
            key_counts.filter(
                (col("holders") != 1) | col("domain").isin(*_ROW_DOMAINS.values())
            ),
            *over_capacity,
        ]
    )


def run_validate_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the tables in ``data_dir`` and return invalid row counts per table and rule kind.

    Publishes the ``violation`` table and the single-row ``verdict``, which passes only if there are no violations.
    """
    store = Store(spark, out_dir)
    with scratch_scope(spark):
        validation = validate_dataset(spark, open_tables(spark, data_dir))
        verdict = create_summary_df(spark, [(validation.passed,)], "passed boolean")
        store.publish({"violation": validation.violations, "verdict": verdict})
    row_counts = validation.row_counts
    bad_rows = validation.bad_rows
    summary_rows = (
        (name, kind, row_counts[name], bad_rows[name, kind])
        for name in SPECS
        for kind in RULE_KINDS
    )
    return create_summary_df(
        spark,
        summary_rows,
        "table_name string, kind string, row_count bigint, bad_rows bigint",
    )
