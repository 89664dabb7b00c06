"""Topic frequencies and clustering by co-occurrence."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from repomart.operators.components import connected_components
from repomart.operators.joins import join_lookup
from repomart.operators.ranking import top_n, top_n_per_group
from repomart.operators.similarity import (
    frequent_entries,
    frequent_items,
    similar_items,
)
from repomart.sources.storage import materialize


def top_topics(repos: DataFrame, n: int = 100) -> DataFrame:
    """Rank the ``n`` most frequent topics, counting every occurrence, including duplicates within a repository."""
    return top_n(_topic_counts(repos, []), _most_frequent_first(), n).select(
        "topic", "frequency", "rank"
    )


def top_topics_per_domain(repos: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent topics in each domain, with their repository counts."""
    ranked = top_n_per_group(
        _topic_counts(repos, ["domain"]), ["domain"], _most_frequent_first(), n
    )
    return ranked.select("domain", "topic", "frequency", "nb_repos", "rank")


def topic_families(
    repos: DataFrame, min_shared: int = 3, min_overlap: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Cluster co-occurring topics into families, returning one row per linked topic.

    Two topics are linked if they co-occur in at least ``min_shared`` repositories and their Jaccard
    similarity is at least ``min_overlap``. Each family is a connected component, named after its
    lexicographically first topic.
    """
    baskets = materialize(
        repos.selectExpr("row_id AS basket", "array_distinct(topics_list) AS items")
    )
    topics = frequent_items(baskets, min_shared)
    entries = frequent_entries(baskets, topics)
    components = connected_components(similar_items(entries, min_shared, min_overlap))
    members = materialize(topics.join(components.withColumnRenamed("node", "id"), "id"))

    entries_by_component = join_lookup(
        entries.drop("size"), members.drop("item"), ["id"], frequency="size"
    ).groupBy("component")
    families = (
        members.groupBy("component")
        .agg(F.min("item").alias("family"), count("*").alias("family_size"))
        .join(
            entries_by_component.agg(count_distinct("basket").alias("family_repos")),
            "component",
        )
    )
    return join_lookup(
        members, materialize(families), ["component"], frequency="family_size"
    ).selectExpr(
        "item AS topic", "size AS nb_repos", "family", "family_size", "family_repos"
    )


def _most_frequent_first() -> list[Column | str]:
    """Return sort keys for descending frequency, breaking ties by first occurrence in source order."""
    return [desc("frequency"), "first_row_id", "first_place"]


def _topic_counts(repos: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each topic's frequency, repository count and first occurrence in one hash aggregate over numeric values.

    An array's distinct elements give the repository count and first occurrence. In the rare case of duplicates,
    the full array is appended to them and used for the frequency, which avoids an expensive distinct count.
    """
    topic_arrays = repos.selectExpr(
        *keys, "row_id", "topics_list", "array_distinct(topics_list) AS once"
    )
    exploded = topic_arrays.selectExpr(
        *keys,
        "row_id",
        "size(once) AS nb_distinct",
        "size(once) < size(topics_list) AS has_repeats",
        "posexplode(IF(size(once) < size(topics_list), concat(once, topics_list), once)) AS (place, topic)",
    )
    distinct_row_id = "IF(place < nb_distinct, row_id, NULL)"
    return exploded.groupBy(*keys, "topic").agg(
        expr("count_if(NOT has_repeats OR place >= nb_distinct) AS frequency"),
        expr(f"count({distinct_row_id}) AS nb_repos"),
        expr(f"min({distinct_row_id}) AS first_row_id"),
        expr(f"min_by(place, {distinct_row_id}) AS first_place"),
    )
