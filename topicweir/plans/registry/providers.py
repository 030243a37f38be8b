"""Alternative topic providers that can replace the registry in topic discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnull, lit, nullif

from topicweir.functions.time import coalesce_max_time
from topicweir.operators.discovery import (
    TopicProvider,
    make_catalog_resolver,
    get_current_entries,
    get_listing_intervals,
)
from topicweir.operators.graphs import find_nearest_roots, propagate_intervals
from topicweir.operators.matching import match_globs
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import LINKS, REGISTRY, RULES


def match_feed_topics(rules: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return each feed's matching catalog topics, with the lowest ``rule_id`` that includes them.

    A topic belongs to a feed if it matches at least one ``include`` pattern and no ``exclude``
    pattern. Incomplete rules, and rules with any other effect, are ignored.
    """
    effect = col("effect")
    patterns = (
        rules.dropna(subset=["feed_name", "name_pattern"])
        .filter(effect.isin("include", "exclude"))
        .groupBy("feed_name", "name_pattern", "effect")
        .agg(F.min("rule_id").alias("rule_id"))
    )
    return (
        match_globs(
            partitions.select("topic").distinct(), "topic", patterns, "name_pattern"
        )
        .groupBy("feed_name", "topic")
        .agg(
            F.min("rule_id").alias("rule_id"),
            bool_and(effect == "include").alias("is_taken"),
        )
        .filter("is_taken")
        .drop("is_taken")
    )


def find_linked_topics(registry: DataFrame, links: DataFrame) -> DataFrame:
    """Return listed and transitively linked topics, with the hops from the nearest listed topic."""
    roots = get_current_entries(registry).select("topic_name").dropna()
    return find_nearest_roots(roots, links.select("from_topic", "to_topic")).select(
        col("node").alias("topic"),
        col("n_hops").cast("int"),
        col("root").alias("root_topic"),
    )


def make_feed_provider(
    feed_name: str,
    rules: Callable[[], DataFrame],
    load_catalog: Callable[[], DataFrame],
) -> TopicProvider:
    """Create a provider of the topics that match a feed's name patterns."""

    def get_topics() -> DataFrame:
        feed_rules = rules().filter(col("feed_name") == feed_name)
        return match_feed_topics(feed_rules, load_catalog()).select(
            col("topic").alias("topic_name")
        )

    return get_topics


def make_linked_provider(
    provider: TopicProvider, load_links: Callable[[], DataFrame]
) -> TopicProvider:
    """Wrap ``provider`` to add the retry, dead-letter and derived topics linked from its topics.

    A linked topic stays listed for as long as it is reachable from a listed topic.
    """

    def get_topics() -> DataFrame:
        entries = REGISTRY.conform(provider())
        listing_intervals = get_listing_intervals(entries).select(
            "topic", "added_at", "listed_until"
        )
        reachable = propagate_intervals(
            listing_intervals.toDF("node", "start", "stop"), LINKS.conform(load_links())
        )
        linked_entries = reachable.select(
            col("node").alias("topic_name"),
            col("start").alias("added_at"),
            nullif("stop", coalesce_max_time(lit(None))).alias("removed_at"),
        )
        # Pass through rows with a null topic name so the job can handle them.
        return entries.filter(isnull("topic_name")).unionByName(
            linked_entries, allowMissingColumns=True
        )

    return get_topics


def custom_topic_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each feed's topics by name pattern and expand them to partitions."""
    archive = Archive(spark, data_dir)
    partitions = archive.partitions()
    topics = match_feed_topics(archive.read(RULES), partitions)
    sources = topics.transform(make_catalog_resolver(lambda: partitions))
    return sources.select("feed_name", "topic", "partition_no", "rule_id")


def linked_topic_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every retry, dead-letter or derived topic reachable from the registered ones."""
    archive = Archive(spark, data_dir)
    return find_linked_topics(archive.registry(), archive.read(LINKS))
