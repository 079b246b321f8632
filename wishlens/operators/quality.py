"""Data quality checks. Each ``check_`` function returns its violations; the report counts failures per check."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.expressions import literal_table, nested_literal
from wishlens.functions.text import fingerprint


@dataclass(frozen=True)
class Domain:
    """The accepted values of a column, as strings. They must be uppercase when ``ignore_case`` is set."""

    values: Sequence[str]
    ignore_case: bool = False

    def excludes(self, column: str) -> Column:
        """Return whether the column's value is outside the domain, or null if the value is null."""
        string_value = F.expr(f"string(`{column}`)")
        accepted = nested_literal(list(self.values), "array<string>")
        return ~F.array_contains(
            accepted, F.upper(string_value) if self.ignore_case else string_value
        )


@dataclass(frozen=True)
class Check:
    """The definition of a data quality check on one column.

    ``name`` is ``not_null``, ``unique``, ``accepted_values`` (requires a ``domain``) or ``relationships`` (requires
    the ``parent`` relation and column).
    """

    relation: str
    column: str
    name: str
    domain: Domain | None = None
    parent: tuple[str, str] | None = None


@dataclass(frozen=True)
class Superset:
    """A relation that is exactly the base relation ``of`` plus extra rows, selected by the SQL filter ``own_rows``."""

    of: str
    own_rows: str


# The documented domains of the raw review columns that staging would otherwise reinterpret silently.
RAW_REVIEW_DOMAINS = {
    "rating": Domain(("1", "2", "3", "4", "5")),
    "skin_type": Domain(("oily", "dry", "combination", "normal", "sensitive")),
    "is_recommended": Domain(("TRUE", "FALSE", "1", "0"), ignore_case=True),
}

# Failure count per distinct value. `holders` counts the checked rows with that value; `others` counts the matching
# parent rows or a superset's extra rows.
_FAILURES_PER_VALUE = """
    CASE check_name
        WHEN 'not_null' THEN holders
        WHEN 'unique' THEN IF(holders > 1, 1, 0)
        WHEN 'accepted_values' THEN IF(holders > 0, 1, 0)
        WHEN 'relationships' THEN IF(others = 0, holders, 0)
    END
"""


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows with a null in any of ``columns``, listing the null columns in ``missing_columns``."""
    missing_columns = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in columns)
    )
    any_null = " OR ".join(f"`{name}` IS NULL" for name in columns)
    return df.filter(any_null).withColumn("missing_columns", missing_columns)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values, with their row counts in ``n_records``."""
    return _value_counts(df, column).filter("n_records > 1")


def check_accepted_values(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Return the non-null values outside their column's domain as (column_name, bad_value, n_records)."""
    invalid_values = df.select(
        *(
            F.when(domain.excludes(name), F.col(name).cast("string")).alias(name)
            for name, domain in domains.items()
        )
    )
    return (
        invalid_values.unpivot([], list(domains), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(F.count("*").alias("n_records"))
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the non-null foreign keys missing from the parent as (orphan_key, n_records)."""
    child_keys = _value_counts(child, column).withColumnRenamed(column, "orphan_key")
    parent_keys = parent.select(F.col(parent_column).alias("orphan_key")).distinct()
    return child_keys.join(parent_keys, "orphan_key", "left_anti")


def quality_report(
    relations: Mapping[str, DataFrame],
    checks: Sequence[Check],
    supersets: Mapping[str, Superset] | None = None,
) -> DataFrame:
    """Return one row per check with its failure count. A failing check does not stop the others.

    Each relation is scanned once, regardless of how many checks it has. The scan emits the input values for each
    check, and a single aggregation evaluates them all. If one of the ``supersets`` has the same check as its
    base relation, the shared rows are read and counted once for both.
    """
    spark = next(iter(relations.values())).sparkSession
    supersets = supersets or {}
    base_check_ids = _match_superset_checks(checks, supersets)
    check_metadata = literal_table(
        spark,
        (
            {
                "check_no": check_id,
                "probe_no": base_check_ids.get(check_id, check_id),
                "relation": check.relation,
                "column_name": check.column,
                "check_name": check.name,
            }
            for check_id, check in enumerate(checks)
        ),
        "check_no int, probe_no int, relation string, column_name string, check_name string",
    )
    scans = (
        relations[name]
        .filter(supersets[name].own_rows if extra_rows_only else "true")
        .select(F.inline(F.array(*input_structs)))
        for (name, extra_rows_only), input_structs in _build_check_inputs(
            checks, base_check_ids
        ).items()
    )
    failures = (
        functools.reduce(DataFrame.unionByName, scans)
        .filter("value IS NOT NULL")
        .groupBy("probe_no", "value")
        .agg(
            F.expr("count_if(NOT is_other) AS holders"),
            F.expr("count_if(is_other) AS others"),
        )
        .join(check_metadata, "probe_no")
        .withColumn(
            "holders", F.expr("IF(check_no = probe_no, holders, holders + others)")
        )
        .groupBy("check_no")
        .agg(F.expr(f"sum({_FAILURES_PER_VALUE}) AS failures"))
    )
    return (
        check_metadata.join(failures, "check_no", "left")
        .select(
            "relation",
            "column_name",
            "check_name",
            F.zeroifnull("failures").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )


def profile_columns(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts, scanning each relation once."""
    columns = [
        {"relation": relation, "column_name": name, "data_type": data_type}
        for relation, df in relations.items()
        for name, data_type in df.dtypes
    ]
    structs_by_relation: dict[str, list[Column]] = {}
    for column_no, column in enumerate(columns):
        column["column_no"] = column_no
        value = _to_comparison_key(column["column_name"], column["data_type"]).alias(
            "value"
        )
        structs_by_relation.setdefault(column["relation"], []).append(
            F.struct(F.lit(column_no).alias("column_no"), value)
        )
    scans = (
        relations[name].select(F.inline(F.array(*structs)))
        for name, structs in structs_by_relation.items()
    )
    counts = (
        functools.reduce(DataFrame.union, scans)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    schema = "column_no int, relation string, column_name string, data_type string"
    column_metadata = literal_table(counts.sparkSession, columns, schema)
    return column_metadata.join(counts, "column_no", "left").drop("column_no").fillna(0)


def _to_comparison_key(column: str, data_type: str) -> Column:
    """Encode a value as a key of at most 32 bytes. Adding zero normalizes -0.0 to 0.0."""
    string_value = (
        F.col(column) + 0.0 if data_type == "double" else F.col(column)
    ).cast("string")
    return F.when(
        F.octet_length(string_value) < 32, string_value.cast("binary")
    ).otherwise(fingerprint(string_value))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )


def _match_superset_checks(
    checks: Sequence[Check], supersets: Mapping[str, Superset]
) -> dict[int, int]:
    """Map superset checks one-to-one, by index, to the equivalent checks on their base relations."""
    base_check_ids: dict[int, int] = {}
    for check_id, check in enumerate(checks):
        if check.relation in supersets and check.name != "relationships":
            base_check = replace(check, relation=supersets[check.relation].of)
            if (
                base_check.relation not in supersets
                and base_check in checks
                and checks.index(base_check) not in base_check_ids.values()
            ):
                base_check_ids[check_id] = checks.index(base_check)
    return base_check_ids


def _build_check_inputs(
    checks: Sequence[Check], base_check_ids: Mapping[int, int]
) -> dict[tuple[str, bool], list[Column]]:
    """Build the checks' input structs, keyed by (relation, extra_rows_only). Irrelevant rows yield a null value.

    A superset check with a matching base check reads only the extra rows and emits them under the base check's ID.
    """
    check_inputs: dict[tuple[str, bool], list[Column]] = {}

    def add_input(
        relation: str, check_id: int, value: Column, is_parent: bool = False
    ) -> None:
        extra_rows_only = check_id in base_check_ids
        probe_no = F.expr(f"{base_check_ids.get(check_id, check_id)} AS probe_no")
        input_struct = F.struct(
            probe_no,
            value.alias("value"),
            F.expr(f"{is_parent or extra_rows_only} AS is_other"),
        )
        check_inputs.setdefault((relation, extra_rows_only), []).append(input_struct)

    for check_id, check in enumerate(checks):
        string_value = F.expr(f"string(`{check.column}`)")
        match check:
            case Check(name="not_null"):
                add_input(
                    check.relation,
                    check_id,
                    F.expr(f"IF(`{check.column}` IS NULL, '', NULL)"),
                )
            case Check(name="unique"):
                add_input(check.relation, check_id, string_value)
            case Check(name="accepted_values", domain=Domain() as domain):
                add_input(
                    check.relation,
                    check_id,
                    F.when(domain.excludes(check.column), string_value),
                )
            case Check(name="relationships", parent=(parent, parent_column)):
                add_input(check.relation, check_id, string_value)
                add_input(
                    parent,
                    check_id,
                    F.expr(f"string(`{parent_column}`)"),
                    is_parent=True,
                )
            case _:
                raise ValueError(f"Unknown or incomplete check: {check}")
    return check_inputs
