"""All batch reports of the library by name (used by the command line)."""

from __future__ import annotations

from dropzone.plans import export_reports, feed_reports, map_reports, model_reports, pattern_reports, player_reports, stats_reports

REPORTS = {
    "risk_area_counts": export_reports.risk_area_counts,
    "vantage_angle_counts": export_reports.vantage_angle_counts,
    "risk_area_grid": export_reports.risk_area_grid,
    "death_export_fields": export_reports.death_export_fields,
    "death_export_quarantine": export_reports.death_export_quarantine,
    "export_weapon_category_counts": export_reports.export_weapon_category_counts,
    "vehicle_spawn_factor_export": stats_reports.vehicle_spawn_factor_export,
    "vsf_by_name": stats_reports.vsf_by_name,
    "vsf_histogram": stats_reports.vsf_histogram,
    "stats_typed_union": stats_reports.stats_typed_union,
    "stats_clean_table": stats_reports.stats_clean_table,
    "stats_quality_report": stats_reports.stats_quality_report,
    "vsf_by_mode": stats_reports.vsf_by_mode,
    "vsf_by_placement_tier": stats_reports.vsf_by_placement_tier,
    "player_efficiency": stats_reports.player_efficiency,
    "team_outcomes": stats_reports.team_outcomes,
    "placement_consistency_check": stats_reports.placement_consistency_check,
    "survival_curve_by_mode": stats_reports.survival_curve_by_mode,
    "approx_survival_quantiles": stats_reports.approx_survival_quantiles,
    "approx_vsf_quantiles": stats_reports.approx_vsf_quantiles,
    "match_mode_index": stats_reports.match_mode_index,
    "categorical_feature_index": stats_reports.categorical_feature_index,
    "activity_cube": feed_reports.activity_cube,
    "death_clusters": map_reports.death_clusters,
    "weapon_progressions": pattern_reports.weapon_progressions,
    "trade_kills": player_reports.trade_kills,
    "similar_players": player_reports.similar_players,
    "player_retention": player_reports.player_retention,
    "players_any_period": player_reports.players_any_period,
    "survival_drivers": model_reports.survival_drivers,
    "win_forecast": model_reports.win_forecast,
    "placement_model_selection": model_reports.placement_model_selection,
    "kill_log_ingest": feed_reports.kill_log_ingest,
    "kill_log_redelivery_report": feed_reports.kill_log_redelivery_report,
    "kill_log_late_arrivals": feed_reports.kill_log_late_arrivals,
    "weapon_efficiency": feed_reports.weapon_efficiency,
    "weapon_category_share_by_map": feed_reports.weapon_category_share_by_map,
    "weapon_range_profile": feed_reports.weapon_range_profile,
    "environment_death_share": feed_reports.environment_death_share,
    "top_killers": feed_reports.top_killers,
    "feed_kill_death_ratio": feed_reports.feed_kill_death_ratio,
    "killer_victim_placement_bands": feed_reports.killer_victim_placement_bands,
    "kill_streaks": feed_reports.kill_streaks,
    "weapon_share_by_week": feed_reports.weapon_share_by_week,
    "match_cause_rules": pattern_reports.match_cause_rules,
    "uncatalogued_causes": feed_reports.uncatalogued_causes,
    "approx_players_per_day": feed_reports.approx_players_per_day,
    "frequent_killers_approx": feed_reports.frequent_killers_approx,
    "match_summary": feed_reports.match_summary,
    "daily_activity": feed_reports.daily_activity,
    "match_kill_reconciliation": feed_reports.match_kill_reconciliation,
    "orphan_matches": feed_reports.orphan_matches,
    "player_name_variants": feed_reports.player_name_variants,
    "risk_areas_from_positions": map_reports.risk_areas_from_positions,
    "risk_grid_by_map": map_reports.risk_grid_by_map,
    "risk_grid_by_phase": map_reports.risk_grid_by_phase,
    "kill_angle_histogram": map_reports.kill_angle_histogram,
    "kill_angle_by_weapon_category": map_reports.kill_angle_by_weapon_category,
    "kill_distance_histogram": map_reports.kill_distance_histogram,
    "early_game_hot_zones": map_reports.early_game_hot_zones,
    "risk_areas_by_phase": map_reports.risk_areas_by_phase,
    "position_anomaly_report": map_reports.position_anomaly_report,
    "area_weapon_mix": map_reports.area_weapon_mix,
    "long_range_kill_spots": map_reports.long_range_kill_spots,
    "area_share_comparison": map_reports.area_share_comparison,
    "placement_tiers": model_reports.placement_tiers,
    "train_test_split_sizes": model_reports.train_test_split_sizes,
    "survival_band_silhouette": model_reports.survival_band_silhouette,
    "placement_naive_bayes_exact": model_reports.placement_naive_bayes_exact,
    "placement_error_metrics": model_reports.placement_error_metrics,
    "placement_logistic_eval": model_reports.placement_logistic_eval,
    "placement_logistic_no_leak": model_reports.placement_logistic_no_leak,
    "placement_naive_bayes_eval": model_reports.placement_naive_bayes_eval,
    "placement_naive_bayes_no_leak": model_reports.placement_naive_bayes_no_leak,
    "play_style_clusters": model_reports.play_style_clusters,
    "play_style_assignments": model_reports.play_style_assignments,
    "play_style_profiles": model_reports.play_style_profiles,
    "play_style_elbow": model_reports.play_style_elbow,
    "weapon_match_itemsets": pattern_reports.weapon_match_itemsets,
    "weapon_match_rules": pattern_reports.weapon_match_rules,
    "loadout_itemsets": pattern_reports.loadout_itemsets,
    "loadout_rules": pattern_reports.loadout_rules,
    "stats_quarantine": stats_reports.stats_quarantine,
    "placement_drivers": stats_reports.placement_drivers,
    "placement_batch_scoring": model_reports.placement_batch_scoring,
    "death_enrichment": map_reports.death_enrichment,
    "player_match_facts": player_reports.player_match_facts,
    "player_strength": player_reports.player_strength,
}
