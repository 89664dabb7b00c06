"""Single-pass estimates from fixed-size sketches, for catalogues where exact aggregation is too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, hll_sketch_agg, lit

from repomart.functions.text import split_entries, strip
from repomart.operators.fan_in import coalesce_for_fan_in
from repomart.operators.ranking import top_n

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1 %.
_HLL_BITS = 14

# Tracking this many topics takes 2 ** 17 slots. A topic omitted by the sketch then accounts for at most
# 7 / 2 ** 17 of all entries, and the error in a reported topic's count is at most half of that.
_TRACKED_TOPICS = 98_000
_SKETCHES_PER_MERGE = 256
_MAX_VOCABULARY_SIZE = 2**40


def distinct_counts(listings: DataFrame) -> DataFrame:
    """Estimate distinct repositories, owners and topics in raw listings, per domain and overall (null domain).

    The overall row merges the per-domain sketches, so each listing is sketched only once.
    """
    normalized = coalesce_for_fan_in(listings, 2**_HLL_BITS).withColumn(
        "domain", strip("domain")
    )
    topics = normalized.select(
        "domain", explode(split_entries(col("topics"))).alias("topic")
    )
    sketches = (
        normalized.groupBy("domain")
        .agg(
            count("*").alias("nb_listings"),
            hll_sketch_agg("full_name", _HLL_BITS).alias("distinct_repos"),
            hll_sketch_agg("owner_login", _HLL_BITS).alias("distinct_owners"),
        )
        .unionByName(
            topics.groupBy("domain").agg(
                hll_sketch_agg("topic", _HLL_BITS).alias("distinct_topics")
            ),
            allowMissingColumns=True,
        )
    )
    sketch_columns = ("distinct_repos", "distinct_owners", "distinct_topics")
    merged = sketches.rollup("domain").agg(
        expr("grouping(domain) = 1 AS is_overall"),
        expr("sum(nb_listings) AS nb_listings"),
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in sketch_columns
        ),
    )
    return merged.filter("is_overall OR domain IS NOT NULL").drop("is_overall")


def language_medians(repos: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate median stars per language and overall (null language), with relative rank error <= ``1 / accuracy``."""
    return (
        coalesce_for_fan_in(repos, accuracy)
        .rollup("primary_language")
        .agg(
            count("*").alias("nb_repos"),
            F.sum("stars").alias("total_stars"),
            expr(f"double(percentile_approx(stars, 0.5, {accuracy})) AS median_stars"),
        )
    )


def top_topics(
    repos: DataFrame, n: int = 100, max_tracked: int = _TRACKED_TOPICS
) -> DataFrame:
    """Estimate the top ``n`` topics with frequent-items sketches, in one pass and without shuffling the vocabulary.

    A sketch only reports topics whose frequency exceeds its error bound, and in a large, uniform vocabulary none does.
    Additional sketches therefore cover progressively smaller hash-based samples of the vocabulary. One sample has few
    enough topics to count them all exactly, but still more than ``n``.
    """
    max_tracked = max(max_tracked, 16 * n)
    downsample_factor = max_tracked // (4 * n)
    sample_filters = {
        f"sketch_{level}": f"xxhash64(topic) % {downsample_factor**level} = 0"
        for level in range(
            math.ceil(math.log(_MAX_VOCABULARY_SIZE / max_tracked, downsample_factor))
            + 1
        )
    }
    topics = coalesce_for_fan_in(repos, max_tracked).selectExpr(
        "explode(topics_list) AS topic"
    )
    # Sketches are large, so merge the per-task sketches in batches before the final merge.
    sketches = topics.groupBy(
        expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}")
    ).agg(
        expr("count(*) AS entries"),
        *(
            expr(
                f"approx_top_k_accumulate(topic, {max_tracked}) FILTER (WHERE {predicate}) AS {name}"
            )
            for name, predicate in sample_filters.items()
        ),
    )
    estimates_sql = ", ".join(
        f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {n})"
        for name in sample_filters
    )
    # Combining zero sketches fails, so group by a constant to make empty input return no rows.
    candidates = (
        sketches.groupBy(lit("all").alias("scope"))
        .agg(
            expr(f"concat({estimates_sql}) AS found"),
            expr("sum(entries) AS total_entries"),
        )
        .selectExpr("inline(found) AS (topic, count)", "total_entries")
        .groupBy("topic", "total_entries")
        .agg(F.min("count").alias("est_frequency"))
    )
    ranked = top_n(candidates, [desc("est_frequency"), "topic"], n)
    return ranked.select("rank", "topic", "est_frequency", "total_entries")
