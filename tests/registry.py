"""Query runners under test, by query name (runners take (spark, root))."""

from loanlens.plans import applicants, applications, arrears, balances, bureau, installments, marts, point_in_time, quality

RUNNERS = {
    "bureau_agg": marts.run_bureau_agg,
    "inst_late_avg": marts.run_inst_late_avg,
    "prev_app_stats": marts.run_prev_app_stats,
    "severe_bureau_counts": marts.run_severe_bureau_counts,
    "pos_health": marts.run_pos_health,
    "cc_utilization_avg": marts.run_cc_utilization_avg,
    "purpose_risk": marts.run_purpose_risk,
    "temporal_pattern": marts.run_temporal_pattern,
    "contract_mix": marts.run_contract_mix,
    "mart_top_k": marts.run_mart_top_k,
    "application_latest_version": applications.run_application_latest_version,
    "prev_approval_rate": applications.run_prev_approval_rate,
    "application_cube": applications.run_application_cube,
    "refused_reapplication": applications.run_refused_reapplication,
    "near_duplicate_applications": applications.run_near_duplicate_applications,
    "monthly_trend": applications.run_monthly_trend,
    "approval_breakdown": applications.run_approval_breakdown,
    "bureau_worst_status": bureau.run_bureau_worst_status,
    "first_severe_month": bureau.run_first_severe_month,
    "roll_rate_matrix": bureau.run_roll_rate_matrix,
    "bureau_status_pivot": bureau.run_bureau_status_pivot,
    "bureau_exposure_by_type": bureau.run_bureau_exposure_by_type,
    "mart_run_diff": bureau.run_mart_run_diff,
    "bureau_ratio_ranking": bureau.run_bureau_ratio_ranking,
    "installment_shortfall": installments.run_installment_shortfall,
    "late_payment_share": installments.run_late_payment_share,
    "late_payment_streak": installments.run_late_payment_streak,
    "vintage_late_rate": installments.run_vintage_late_rate,
    "rolling_late_payments": installments.run_rolling_late_payments,
    "monthly_payment_trend": installments.run_monthly_payment_trend,
    "late_arrival_report": installments.run_late_arrival_report,
    "heavy_hitter_customers": installments.run_heavy_hitter_customers,
    "days_late_percentile": installments.run_days_late_percentile,
    "pos_history_gaps": balances.run_pos_history_gaps,
    "pos_latest_snapshot": balances.run_pos_latest_snapshot,
    "cc_latest_snapshot": balances.run_cc_latest_snapshot,
    "cc_rolling_drawings": balances.run_cc_rolling_drawings,
    "credit_limit_changes": balances.run_credit_limit_changes,
    "cc_balance_trend": balances.run_cc_balance_trend,
    "dpd_summary": balances.run_dpd_summary,
    "collections_queue": balances.run_collections_queue,
    "applicant_ratios": applicants.run_applicant_ratios,
    "score_by_region": applicants.run_score_by_region,
    "default_rate_by_income": applicants.run_default_rate_by_income,
    "woe_iv_by_category": applicants.run_woe_iv_by_category,
    "score_gini_by_region": applicants.run_score_gini_by_region,
    "population_stability": applicants.run_population_stability,
    "income_decile_default_rate": applicants.run_income_decile_default_rate,
    "customer_feature_table": applicants.run_customer_feature_table,
}

RUNNERS.update(
    {
        "column_profile": quality.run_column_profile,
        "orphan_report": quality.run_orphan_report,
        "feed_dedup": quality.run_feed_dedup,
        "required_key_quarantine": quality.run_required_key_quarantine,
        "point_in_time_features": point_in_time.run_point_in_time_features,
        "payment_waterfall": arrears.run_payment_waterfall,
        "portfolio_arrears_history": arrears.run_portfolio_arrears_history,
        "cohort_roll_forward": arrears.run_cohort_roll_forward,
        "cash_flow_forecast": arrears.run_cash_flow_forecast,
        "application_history": applications.run_application_history,
        "score_cutoff_table": applicants.run_score_cutoff_table,
        "external_debt_trend": bureau.run_external_debt_trend,
    }
)
