"""Propagate restated financials to the derived series, regardless of the period's age."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType, StructField

from panelhouse.functions.sql import literal, join_column_names, quoted
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.plans.derived import SERIES_INPUTS, Derivations
from panelhouse.plans.store import DERIVED_TABLES, ResearchStore
from panelhouse.runtime import materialize, run_concurrently, union_all
from panelhouse.sources.tables import column_types, validate_schema

# Fractional values are reported as changed only if they differ when rounded to this many places.
_DECIMALS = 10


def propagate_restatements(
    store: ResearchStore, derivations: Derivations | None = None
) -> DataFrame:
    """Recompute ``quarterly_prep`` and ``annual_prep`` where repairs have changed the panels.

    Updates rewrite only the periods that are due, so a restated old quarter would never update
    its trailing sums, nor would restated equity update the next year's ROE. The panels' change
    logs identify the symbols to recompute; a derivation that is not ``per_symbol`` runs on all
    symbols.

    Returns the changed values and writes them to the ``derived_changes`` reports. Each table
    records the repairs applied to it, so a rerun is a no-op, and a restart after an interruption
    of this job or the repair processes only the remaining work.
    """
    store.require_loaded()
    derivations = derivations or Derivations()
    jobs = [
        partial(_propagate_restatements, store, derivations, name)
        for name in SERIES_INPUTS
    ]
    return union_all(run_concurrently(store.spark, jobs))


def _propagate_restatements(
    store: ResearchStore, derivations: Derivations, name: str
) -> DataFrame:
    table = store[name]
    key_columns = ["sym_cd", DERIVED_TABLES[name]]
    panels = [feed.table for feed in SERIES_INPUTS[name].values()]
    latest_repairs = {panel: store[panel].marks.get("repairs", 0) for panel in panels}
    applied_repairs = {
        panel: table.marks.get(f"repairs of {panel}", 0) for panel in panels
    }
    restated_dfs = [
        store.change_log(panel).read(
            "sym_cd", f"repair_no BETWEEN {applied_repairs[panel] + 1} AND {repair_no}"
        )
        for panel, repair_no in latest_repairs.items()
        if repair_no > applied_repairs[panel]
    ]
    dfs = [store[source].read() for source in (name, *panels)]
    if not restated_dfs or derivations.hook(name).is_per_symbol:
        dfs = list(
            map(
                SymbolSet.of(union_all(restated_dfs) if restated_dfs else []).among, dfs
            )
        )
    stored_df = dfs[0]
    recomputed_df = derivations.series(name, *dfs[1:])
    validate_schema(
        name, column_types(stored_df.schema), column_types(recomputed_df.schema)
    )

    value_fields = [
        field for field in stored_df.schema if field.name not in key_columns
    ]
    struct_expr = f"struct({join_column_names(field.name for field in value_fields)})"
    old_df = stored_df.selectExpr(*key_columns, f"{struct_expr} old")
    new_df = recomputed_df.selectExpr(*key_columns, f"{struct_expr} new")
    changes_df = materialize(
        old_df.join(new_df, key_columns, "full").filter("NOT old <=> new")
    )
    change_log_df = _diff_values(name, changes_df, value_fields)
    if restated_dfs:
        # Overwrite any entries left by a run that was interrupted before updating the table.
        store.report(f"derived_changes/{name}").replace(
            f"repair_no > {sum(applied_repairs.values())}",
            change_log_df.selectExpr(
                f"{sum(latest_repairs.values())} AS repair_no", "*"
            ),
        )
        table.merge(
            changes_df.filter("new IS NOT NULL").selectExpr(*key_columns, "new.*"),
            key_columns,
            delete=changes_df.filter("new IS NULL"),
            marks={
                f"repairs of {panel}": repair_no
                for panel, repair_no in latest_repairs.items()
            },
        )
    return change_log_df


def _diff_values(
    name: str, changes_df: DataFrame, value_fields: list[StructField]
) -> DataFrame:
    """Return one row per value that differs between ``old`` and ``new``.

    Non-numeric changes are reported with a null ``old_value`` and ``new_value``.
    """

    def build_stack_args(field: StructField) -> str:
        operands = [f"{side}.{quoted(field.name)}" for side in ("old", "new")]
        output_exprs = (
            operands if isinstance(field.dataType, NumericType) else ["NULL", "NULL"]
        )
        if isinstance(field.dataType, FractionalType):
            operands = [f"round({operand}, {_DECIMALS})" for operand in operands]
        values_sql = ", ".join(f"double({expr})" for expr in output_exprs)
        return f"{literal(field.name)}, {' <=> '.join(operands)}, {values_sql}"

    has_basis = any(field.name == "basis" for field in value_fields)
    stack_expr = (
        f"stack({len(value_fields)}, {', '.join(map(build_stack_args, value_fields))})"
    )
    return (
        changes_df.selectExpr(
            f"{literal(name)} AS table_name",
            "sym_cd",
            f"{DERIVED_TABLES[name]} AS period",
            f"{stack_expr} AS (column_name, is_same, old_value, new_value)",
            f"string({'old.basis' if has_basis else 'NULL'}) AS old_basis",
            f"string({'new.basis' if has_basis else 'NULL'}) AS new_basis",
        )
        .filter("NOT is_same")
        .drop("is_same")
    )
