"""Registry of the batch jobs, streams, reports and queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewlake.analytics import (
    estimates,
    journeys,
    playback,
    sessions,
    titles,
    viewers,
    volume,
)
from viewlake.events import normalize, redelivery, sampling, shape
from viewlake.exports import dashboards, masking, records, warehouse
from viewlake.models import churn, completion, forecast, recommend, segments
from viewlake.plans import (
    curate,
    end_to_end,
    incremental,
    maintenance,
    process,
    raw_upkeep,
    schema_drift,
    sql_file,
)
from viewlake.quality import (
    checks,
    dead_letters,
    delivery,
    gate,
    monitoring,
    profile,
    verification,
)
from viewlake.sources import crawler, csv_batches, json_lines, synthetic
from viewlake.streaming import counts, dedupe, ingest, landing, resume, search_to_play
from viewlake.streaming.sessions import start_sessions
from viewlake.tables import catalog

BATCH_JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "write_sample_tables": synthetic.write_sample_tables,
    "crawl_raw_table": crawler.crawl_raw_table,
    "load_json_events": json_lines.read_json_events,
    "load_csv_events": csv_batches.load_csv_events,
    "infer_csv_types": csv_batches.infer_column_types,
    "raw_to_processed": process.raw_to_processed,
    "incremental_raw_to_processed": incremental.process_new_files,
    "enrich_events": process.enrich_events,
    "incremental_enrich_events": incremental.enrich_new_files,
    "unify_raw_tables": process.unify_raw_tables,
    "write_by_date_and_type": process.partition_by_type,
    "checked_copy": incremental.checked_copy,
    "copy_landed_lines": landing.copy_landed_lines,
    "evolve_table_schema": schema_drift.append_evolving,
    "log_schema_drift": schema_drift.load_fixed_schema,
    "lake_end_to_end": end_to_end.log_to_report,
    "daily_user_title": curate.daily_user_title,
    "upsert_daily_user_title": curate.merge_ingest_dates,
    "incremental_daily_user_title": incremental.aggregate_new_files,
    "curated_daily_metrics": curate.daily_metrics,
    "store_audience_sketches": estimates.store_audience_sketches,
    "catalog_inventory": catalog.inventory,
    "repair_partitions": maintenance.repair_partitions,
    "repair_default_partition": maintenance.repair_default_partition,
    "backfill_dates": maintenance.backfill,
    "compact_partitions": maintenance.compact,
    "retention_purge": maintenance.purge_expired,
    "reprocess_from_payload": maintenance.reprocess_from_payload,
    "maintain_streamed_lake": maintenance.purge_and_compact,
    "maintain_raw_zone": raw_upkeep.maintain_raw_zone,
    "dq_summary": checks.check_quality,
    "dq_row_outcomes": checks.mark_rows,
    "dq_gated_publish": gate.gated_publish,
    "dead_letter_split": dead_letters.split_log,
    "dead_letter_replay": dead_letters.replay,
    "null_date_audit": monitoring.audit_null_dates,
    "health_check": monitoring.require_health,
    "verify_processed": verification.verify_processed,
    "run_sql_file": sql_file.run_sql_file,
    "export_json_lines": records.export_json_lines,
    "publish_keyed_records": records.publish_keyed_records,
    "export_title_metrics_csv": dashboards.export_title_metrics,
    "masked_events_view": masking.create_masked_view,
    "load_warehouse": warehouse.load_warehouse,
}

STREAMS: dict[str, Callable[..., StreamingQuery]] = {
    "land_raw": landing.start_landing,
    "ingest": ingest.start_ingest,
    "normalize": ingest.start_normalizing,
    "dedupe": dedupe.start_dedupe,
    "recent_dedupe": dedupe.start_recent_dedupe,
    "daily_volume": counts.start_daily_volume,
    "genre_plays": counts.start_genre_plays,
    "trending_titles": counts.start_title_trends,
    "quality_alerts": counts.start_quality_alerts,
    "shard_throughput": counts.start_shard_throughput,
    "sessions": start_sessions,
    "resume_positions": resume.start_resume_positions,
    "search_to_play": search_to_play.start_search_to_play,
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "total_events": volume.total_events,
    "distribution": volume.distribution,
    "daily_volume": volume.daily_volume,
    "daily_plays": volume.daily_plays,
    "device_usage": volume.device_usage,
    "usage_cube": volume.usage_cube,
    "top_titles": titles.top_titles,
    "completion_rate": titles.completion_rate,
    "top_titles_by_country_day": titles.country_charts,
    "title_coviewing": titles.coviewing,
    "title_rank": titles.title_rank,
    "watch_progress": playback.watch_progress,
    "title_watch_time": playback.watch_time,
    "audience_dropoff": playback.audience_dropoff,
    "peak_concurrent_streams": playback.peak_concurrency,
    "playback_quality": playback.playback_quality,
    "viewing_sessions": sessions.viewing_sessions,
    "assign_session_ids": sessions.assign_session_ids,
    "rolling_active_users": viewers.rolling_active_users,
    "cohort_retention": viewers.cohort_retention,
    "household_groups": viewers.households,
    "top_search_queries": journeys.top_searches,
    "search_play_complete_funnel": journeys.search_funnel,
    "event_transitions": journeys.event_transitions,
    "approx_daily_viewers": estimates.daily_viewers,
    "approx_title_reach": estimates.title_reach,
    "approx_stop_quantiles": estimates.stop_quantiles,
    "approx_frequent_searches": estimates.frequent_searches,
    "normalize_events": normalize.normalize_records,
    "dedupe_events": redelivery.first_copy_by_id,
    "enforce_event_shape": shape.enforce_shape,
    "preview": sampling.preview,
    "sample_users": sampling.sample_users,
    "column_profile": profile.profile_columns,
    "dq_shape_failures": shape.shape_failures,
    "dq_failures_by_rule": checks.daily_rule_failures,
    "daily_volume_anomalies": monitoring.volume_anomalies,
    "late_arrivals": monitoring.late_arrivals,
    "reconcile_stream_to_raw": delivery.reconcile,
    "delivery_lag_by_shard": delivery.lag_by_shard,
    "recommend_titles": recommend.recommend_titles,
    "predict_completion": completion.predict_completion,
    "predict_churn": churn.predict_churn,
    "segment_viewers": segments.segment_viewers,
    "forecast_hourly_volume": forecast.forecast_hourly_volume,
}

_QUERY_MODULES = [
    import_module(f"viewlake.{package}.queries")
    for package in (
        "analytics",
        "events",
        "plans",
        "quality",
        "streaming",
        "exports",
        "models",
    )
]

# Every public function in a ``queries`` module takes a SparkSession and a folder of raw tables.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
