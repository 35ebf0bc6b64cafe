"""Names of the runnable queries and jobs, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadshape.plans import cluster_queries as cq
from loadshape.plans import forecast_queries as fq
from loadshape.plans import forest_queries as tq
from loadshape.plans import ingest_queries as iq
from loadshape.plans import model_queries as mq
from loadshape.plans import outlook_queries as oq
from loadshape.plans import profile_queries as pq
from loadshape.plans import stream_queries as sq

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # deliveries, valid days and labels
    "current_profiles": pq.current_profiles,
    "current_profiles_job": pq.current_profiles_job,
    "profile_counts_by_sensor": pq.profile_counts_by_sensor,
    "late_delivery_report": pq.late_delivery_report,
    "duplicate_delivery_audit": pq.duplicate_delivery_audit,
    "profile_quality_flags": pq.profile_quality_flags,
    "approx_distinct_sensors_per_day": pq.approx_distinct_sensors_per_day,
    "daily_mean": pq.daily_mean,
    "daily_stats": pq.daily_stats,
    "sensor_substring_filter": pq.sensor_substring_filter,
    "sensor_exact_filter": pq.sensor_exact_filter,
    "sensor_day_index": pq.sensor_day_index,
    "first_profile_rows": pq.first_profile_rows,
    "peak_slot_per_day": pq.peak_slot_per_day,
    "hourly_profile_rollup": pq.hourly_profile_rollup,
    "daily_load_factor": pq.daily_load_factor,
    "monthly_consumption": pq.monthly_consumption,
    "weekday_profile_means": pq.weekday_profile_means,
    "missing_days_report": pq.missing_days_report,
    "outage_runs": pq.outage_runs,
    "meter_handovers": pq.meter_handovers,
    "approx_slot_percentiles": pq.approx_slot_percentiles,
    "nearest_profile_days": pq.nearest_profile_days,
    "next_day_labels": pq.next_day_labels,
    "next_day_labels_calendar": pq.next_day_labels_calendar,
    "label_scale": pq.label_scale,
    "label_quartile_strata": pq.label_quartile_strata,
    "stratified_split": pq.stratified_split,
    "stratified_split_job": pq.stratified_split_job,
    "repeated_cv_folds": pq.repeated_cv_folds,
    "late_data_label_changes": pq.late_data_label_changes,
    # forecasts
    "attach_actuals": fq.attach_actuals,
    "regression_metrics": fq.regression_metrics,
    "model_metrics_by_sensor": fq.model_metrics_by_sensor,
    "model_leaderboard": fq.model_leaderboard,
    "persistence_baseline_metrics": fq.persistence_baseline_metrics,
    "actual_vs_predicted": fq.actual_vs_predicted,
    "forecast_coverage": fq.forecast_coverage,
    "forecast_skill": fq.forecast_skill,
    "forecast_reissue_audit": fq.forecast_reissue_audit,
    "stale_forecasts": fq.stale_forecasts,
    "residual_quantiles": fq.residual_quantiles,
    "model_comparison": fq.model_comparison,
    "model_comparison_job": fq.model_comparison_job,
    # clusters
    "assign_clusters": cq.assign_clusters,
    "clustering_cost": cq.clustering_cost,
    "cluster_silhouette": cq.cluster_silhouette,
    "centroid_levels": cq.centroid_levels,
    "cluster_distance_bands": cq.cluster_distance_bands,
    "cluster_overview": cq.cluster_overview,
    "cluster_timeline": cq.cluster_timeline,
    "cluster_load_curves": cq.cluster_load_curves,
    "cluster_share_by_sensor": cq.cluster_share_by_sensor,
    "cluster_transitions": cq.cluster_transitions,
    "cluster_counts_by_month": cq.cluster_counts_by_month,
    "profile_outlier_days": cq.profile_outlier_days,
    "export_cluster_report_csv": cq.export_cluster_report_csv,
    "kmeans_centroids": cq.kmeans_centroids,
    "kmeans_k_sweep": cq.kmeans_k_sweep,
    "profile_clustering_job": cq.profile_clustering_job,
    # forests and networks
    "forest_tree_export": tq.forest_tree_export_job,
    "forest_index": tq.forest_index,
    "forest_feature_usage": tq.forest_feature_usage,
    "forest_predict": tq.forest_predict,
    "forest_fit_predict": tq.forest_fit_predict,
    "forest_node_walk": tq.forest_node_walk,
    "next_day_forecast_job": tq.next_day_forecast_job,
    "rolling_backtest_job": tq.rolling_backtest_job,
    "sensor_forest_job": oq.sensor_forest_job,
    "day_ahead_curve_job": oq.day_ahead_curve_job,
    "forecast_range_job": oq.forecast_range_job,
    "forest_compare_job": mq.forest_compare_job,
    "mlp_predict": mq.mlp_predict,
    "mlp_fit_predict": mq.mlp_fit_predict,
    "mlp_tuning": mq.mlp_tuning,
    "mlp_tuning_job": mq.mlp_tuning_job,
    "model_bakeoff_job": mq.model_bakeoff_job,
    # uploads and hand-off files
    "ingest_profile_lines": iq.ingest_profile_lines_job,
    "bad_line_quarantine": iq.bad_line_quarantine_job,
    "next_day_dataset_job": iq.next_day_dataset_job,
    "export_supervised_csv": iq.export_supervised_csv_job,
    "import_supervised_csv": iq.import_supervised_csv,
    "load_upload_folder": iq.load_upload_folder,
    # streams
    "incremental_profile_merge": sq.incremental_profile_merge,
    "streaming_next_day_labels": sq.streaming_next_day_labels,
    "streaming_cluster_assignment": sq.streaming_cluster_assignment,
    "streaming_model_metrics": sq.streaming_model_metrics,
}
