"""Greedy drill-down for the decomposition tree: each step selects the field value with the most stars."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, get, lit

from repomart.operators.joins import join_salted
from repomart.operators.ranking import first_per_group
from repomart.sources.storage import materialize

FIELDS = ("primary_language", "license", "owner_type", "size_tier", "created_year")


def best_path(repos: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the field and value selected at each step per domain, with the remaining repository and star counts.

    Ties are broken by field order, then by value. Repositories are pre-aggregated once per combination
    of values; each step then processes all domains together on those aggregates.
    """
    values_sql = ", ".join(f"string({field})" for field in fields)
    aggregates = materialize(
        repos.groupBy("domain", *fields)
        .agg(count("*").alias("nb_repos"), F.sum("stars").alias("total_stars"))
        .selectExpr(
            "domain", f"array({values_sql}) AS open_values", "nb_repos", "total_stars"
        )
    )
    selections = [_top_value_per_domain(aggregates)]
    for _ in fields[1:]:
        aggregates = _drill_down(aggregates, selections[-1])
        selections.append(_top_value_per_domain(aggregates))

    steps = reduce(
        DataFrame.union,
        (
            selection.withColumn("step", lit(step))
            for step, selection in enumerate(selections, 1)
        ),
    )
    field = get(lit(list(fields)), "field_no").alias("field")
    return steps.select("domain", "step", field, "value", "nb_repos", "total_stars")


def _top_value_per_domain(aggregates: DataFrame) -> DataFrame:
    """Return the candidate value with the most stars for each domain that has candidates left."""
    candidates = (
        aggregates.selectExpr("*", "posexplode(open_values) AS (field_no, value)")
        .filter("value IS NOT NULL")
        .groupBy("domain", "field_no", "value")
        .agg(
            F.sum("nb_repos").alias("nb_repos"),
            F.sum("total_stars").alias("total_stars"),
        )
    )
    return materialize(
        first_per_group(
            candidates, ["domain"], [desc("total_stars"), "field_no", "value"]
        )
    )


def _drill_down(aggregates: DataFrame, selection: DataFrame) -> DataFrame:
    """Filter to rows matching their domain's selected value, then null it out so it cannot be selected again."""
    selected_values = selection.selectExpr(
        "domain", "field_no AS chosen_no", "value AS chosen"
    )
    return (
        join_salted(aggregates, selected_values, ["domain"], salt_by=["open_values"])
        .filter("open_values[chosen_no] = chosen")
        .withColumn(
            "open_values",
            expr(
                "transform(open_values, (value, no) -> IF(no = chosen_no, NULL, value))"
            ),
        )
        .drop("chosen_no", "chosen")
    )
