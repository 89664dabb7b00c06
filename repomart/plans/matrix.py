"""Pivot table of total stars by domain (rows) and language (columns), used for the heatmaps."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode

from repomart.plans.cleaning import UNKNOWN_LANGUAGE
from repomart.plans.marts import SEGMENT_KEYS, most_common
from repomart.plans.measures import summarize
from repomart.sources.storage import materialize


@dataclass(frozen=True)
class StarMatrix:
    """Star totals for each observed domain-language pair, and the languages to pivot into columns."""

    totals: DataFrame
    languages: list[str]

    @classmethod
    def of_all_languages(cls, repos: DataFrame) -> "StarMatrix":
        """Build a matrix of all languages. Raise ``ValueError`` if their count exceeds ``spark.sql.pivotMaxValues``."""
        totals = _materialize_totals(repos)
        limit = int(repos.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        languages = _sorted_languages(
            totals.select("primary_language").distinct().limit(limit + 1)
        )
        if len(languages) > limit:
            raise ValueError(
                f"The matrix needs more than {limit} columns; raise spark.sql.pivotMaxValues."
            )
        return cls(totals, languages)

    @classmethod
    def of_common_languages(cls, repos: DataFrame, n: int) -> "StarMatrix":
        """Build a matrix from only the repositories in the ``n`` most common known languages."""
        totals = _materialize_totals(
            repos.filter(col("primary_language") != UNKNOWN_LANGUAGE)
        )
        language_counts = totals.groupBy("primary_language").agg(
            F.sum("nb_repos").alias("nb_repos")
        )
        languages = _sorted_languages(
            most_common(language_counts, "primary_language", n)
        )
        return cls(totals.filter(col("primary_language").isin(languages)), languages)

    def wide(self) -> DataFrame:
        """Pivot to wide format: ``domain``, then a column named after each language, in code-point order."""
        pivoted = (
            self.totals.groupBy("domain")
            .pivot("primary_language", self.languages)
            .sum("total_stars")
        )
        return (
            self._numbered(pivoted)
            .fillna(0)
            .toDF(*_unique_column_names(["domain", *self.languages]))
        )

    def cells(self, wide: DataFrame | None = None) -> DataFrame:
        """Unpivot the wide table, or a stored copy of it, to one row per cell so that the schema is fixed."""
        numbered = self._numbered(self.wide() if wide is None else wide)
        row_values = expr(
            f"cast(array({', '.join(numbered.columns[1:])}) AS array<bigint>)"
        )
        return numbered.select(
            "domain", posexplode(row_values).alias("position", "total_stars")
        ).select(
            "domain",
            get(lit(self.languages).cast("array<string>"), "position").alias(
                "primary_language"
            ),
            expr("position + 1 AS column_no"),
            "total_stars",
        )

    def _numbered(self, wide: DataFrame) -> DataFrame:
        """Rename the language columns by position, since language names can contain dots and backticks."""
        return wide.toDF(
            "domain", *(f"column_{index}" for index in range(len(self.languages)))
        )


def _materialize_totals(repos: DataFrame) -> DataFrame:
    return materialize(summarize(repos, SEGMENT_KEYS, ["nb_repos", "total_stars"]))


def _sorted_languages(limited_languages: DataFrame) -> list[str]:
    return sorted(row.primary_language for row in limited_languages.collect())


def _unique_column_names(labels: list[str]) -> list[str]:
    """Convert labels to unique column names. Spark treats ``Go`` and ``go`` as equal, so collisions get a suffix."""
    names: dict[str, str] = {}
    for label in labels:
        name = label = label or "(blank)"
        suffixes = count(2)
        while name.lower() in names:
            name = f"{label} ({next(suffixes)})"
        names[name.lower()] = name
    return list(names.values())
