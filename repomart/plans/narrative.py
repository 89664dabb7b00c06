"""Generate the dashboard's text summary from KPIs and insights."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_number,
    lit,
    posexplode,
    struct,
)

# Templates keyed by subject. Each placeholder names a column and, if numeric, the decimal places to show.
SENTENCE_TEMPLATES = {
    "size": "The catalogue holds {total_repos:0} repositories in {unique_domains:0} domains"
    " and {unique_languages:0} languages.",
    "totals": "Together they have {total_stars:0} stars, {total_forks:0} forks and {total_open_issues:0} open issues.",
    "stars": "The median repository has {median_stars:0} stars and the mean is {avg_stars:0}, so {spread}.",
    "top_repo": "{top_repo} leads with {top_repo_stars:0} stars, {leader_pct:1}% of the total.",
    "top_domain": "{top_domain} is the domain with the most stars.",
    "top_language": "{top_language} is the most common language.",
    "activity": "{liveliness} of the repositories are active: {pct_active:1}% were pushed to within 90 days,"
    " while {pct_stale:1}% have had no push for over a year.",
    "ownership": "Organizations own {pct_org:1}% of them, and {pct_with_license:1}% carry a license.",
    "age": "They are {avg_age_years:1} years old on average.",
    "engagement": "There are {forks_per_100:1} forks for every 100 stars.",
    "score": "The mean popularity score is {avg_popularity_score:1} out of 100.",
}

_DERIVED_FIELDS = {
    "spread": "CASE WHEN avg_stars > 1.5 * median_stars THEN 'a few large repositories pull the mean up'"
    " WHEN avg_stars IS NOT NULL THEN 'the largest repositories do not dominate' END",
    "liveliness": "CASE WHEN pct_active > 50 THEN 'More than half' WHEN pct_active = 50 THEN 'Half'"
    " WHEN pct_active > 0 THEN 'Fewer than half' WHEN pct_active = 0 THEN 'None' END",
    "leader_pct": "try_divide(top_repo_stars, total_stars) * 100",
    # Use the ratio of totals: repositories with very few stars would inflate a mean of per-repository ratios.
    "forks_per_100": "try_divide(total_forks, total_stars) * 100",
}


def narrative(kpis: DataFrame, insights: DataFrame) -> DataFrame:
    """Render the summary as one numbered sentence per row, omitting sentences that reference a null value."""
    insights_struct = struct(
        *(name for name in insights.columns if name not in kpis.columns)
    )
    metrics = (
        kpis.withColumn("insights", insights.select(insights_struct).scalar())
        .select(*kpis.columns, "insights.*")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in _DERIVED_FIELDS.items()))
    )
    sentences = [
        struct(
            lit(subject).alias("subject"), _render_template(template).alias("sentence")
        )
        for subject, template in SENTENCE_TEMPLATES.items()
    ]
    non_null_sentences = F.filter(
        array(*sentences), lambda entry: entry.sentence.isNotNull()
    )
    return metrics.select(posexplode(non_null_sentences)).selectExpr(
        "pos + 1 AS position", "col.subject", "col.sentence"
    )


def _render_template(template: str) -> Column:
    parts = []
    for text, field_name, decimals, _ in Formatter().parse(template):
        parts.append(lit(text))
        if field_name:
            parts.append(
                format_number(field_name, int(decimals))
                if decimals
                else col(field_name)
            )
    return concat(*parts)
