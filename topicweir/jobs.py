"""Registry of all jobs that run on an archive directory, keyed by job name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from topicweir.plans.audit.consumers import consumer_lag, consumer_lag_history
from topicweir.plans.audit.coverage import (
    discovery_race_loss,
    ingest_reconciliation,
    removed_topic_traffic,
    unregistered_topic_traffic,
)
from topicweir.plans.audit.ownership import owner_usage
from topicweir.plans.audit.transactions import (
    open_transaction_blockage,
    torn_transactions,
    transaction_topic_components,
)
from topicweir.plans.counting.loads import window_counts_upsert
from topicweir.plans.counting.rollups import fixed_windows, group_count
from topicweir.plans.counting.source_counts import (
    backfill_skipped_history,
    group_records,
    log_lines,
    windowed_source_counts,
)
from topicweir.plans.discovery.descriptors import (
    default_partition_descriptors,
    descriptor_extract,
    source_descriptors,
    topic_partition_expand,
)
from topicweir.plans.discovery.polling import discovery_growth, discovery_poll
from topicweir.plans.discovery.starts import resume_from_group_offsets, start_at_latest
from topicweir.plans.lateness.delays import (
    approx_delay_quantiles,
    learned_watermark_delay,
    producer_clock_skew,
    source_disorder,
)
from topicweir.plans.lateness.progress import (
    source_watermark,
    watermark_delay_sweep,
    watermark_timeline,
)
from topicweir.plans.reading.inspection import (
    payload_field_profile,
    source_record_sample,
)
from topicweir.plans.reading.views import (
    create_time,
    decode_records,
    key_by_source,
    read_committed,
)
from topicweir.plans.registry.hygiene import (
    registry_name_suggestions,
    registry_validation,
)
from topicweir.plans.registry.listing import (
    registry_change_feed,
    registry_limit,
    registry_scan,
)
from topicweir.plans.registry.providers import (
    custom_topic_provider,
    linked_topic_closure,
)
from topicweir.plans.replay.ranges import (
    backfill_range_plan,
    offset_gaps,
    partition_catalog,
)
from topicweir.plans.replay.requests import (
    bounded_replay,
    custom_partition_resolver,
    replay_range_merge,
)
from topicweir.plans.replay.retention import archive_retention
from topicweir.plans.traffic.balance import partition_skew, top_sources_per_minute
from topicweir.plans.traffic.clusters import source_traffic_clusters
from topicweir.plans.traffic.keys import (
    approx_distinct_keys,
    approx_hot_keys,
    partition_key_moves,
)
from topicweir.plans.traffic.rates import (
    dense_topic_rates,
    topic_rate_anomalies,
    topic_rate_forecast,
)
from topicweir.streaming.activity import stream_sliding_rates, stream_source_sessions
from topicweir.streaming.discovery_log import stream_discovery_log
from topicweir.streaming.first_seen import stream_discovery, stream_message_dedup
from topicweir.streaming.intake import dynamic_read
from topicweir.streaming.payload_load import stream_payload_load
from topicweir.streaming.readers import stream_descriptor_counts
from topicweir.streaming.routing import stream_feed_routing
from topicweir.streaming.slowest_source import slowest_source_windows
from topicweir.streaming.source_counts import (
    restart_source_counts,
    stream_source_counts,
)
from topicweir.streaming.source_groups import (
    stream_group_records,
    stream_provider_groups,
)
from topicweir.streaming.upserts import source_table_upsert, stream_latest_value
from topicweir.streaming.window_counts import final_windows, log_sink

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        windowed_source_counts,
        log_lines,
        group_records,
        backfill_skipped_history,
        window_counts_upsert,
        fixed_windows,
        group_count,
        stream_source_counts,
        restart_source_counts,
        stream_group_records,
        stream_provider_groups,
        stream_descriptor_counts,
        stream_discovery_log,
        stream_feed_routing,
        stream_payload_load,
        stream_sliding_rates,
        stream_source_sessions,
        stream_discovery,
        stream_message_dedup,
        dynamic_read,
        slowest_source_windows,
        source_table_upsert,
        stream_latest_value,
        log_sink,
        final_windows,
        registry_validation,
        registry_name_suggestions,
        registry_scan,
        registry_limit,
        registry_change_feed,
        custom_topic_provider,
        linked_topic_closure,
        topic_partition_expand,
        source_descriptors,
        default_partition_descriptors,
        descriptor_extract,
        discovery_poll,
        discovery_growth,
        start_at_latest,
        resume_from_group_offsets,
        source_record_sample,
        payload_field_profile,
        read_committed,
        decode_records,
        create_time,
        key_by_source,
        partition_catalog,
        offset_gaps,
        backfill_range_plan,
        custom_partition_resolver,
        bounded_replay,
        replay_range_merge,
        archive_retention,
        source_disorder,
        producer_clock_skew,
        approx_delay_quantiles,
        learned_watermark_delay,
        source_watermark,
        watermark_timeline,
        watermark_delay_sweep,
        consumer_lag,
        consumer_lag_history,
        ingest_reconciliation,
        discovery_race_loss,
        unregistered_topic_traffic,
        removed_topic_traffic,
        owner_usage,
        open_transaction_blockage,
        torn_transactions,
        transaction_topic_components,
        partition_skew,
        top_sources_per_minute,
        source_traffic_clusters,
        approx_distinct_keys,
        approx_hot_keys,
        partition_key_moves,
        dense_topic_rates,
        topic_rate_forecast,
        topic_rate_anomalies,
    )
}
