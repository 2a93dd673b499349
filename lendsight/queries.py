"""Registry of built-in queries. Each takes a SparkSession and the directory of input tables."""

from lendsight.learning import (
    anomalies,
    defaults,
    pricing,
    profile_mix,
    segments,
    tuning,
)
from lendsight.operators import ingest, rollup, scoring
from lendsight.plans import (
    customer_load,
    customer_refresh,
    incremental_load,
    loan_book,
    loan_files,
    loan_history,
    master_table,
    monthly_store,
    reject_replay,
    verification,
)
from lendsight.portfolio import (
    behaviour,
    composition,
    connections,
    exposure,
    repayments,
    restatement,
    sketches,
    yields,
)
from lendsight.quality import audit, completeness, deliveries, duplicates, feed
from lendsight.risk import (
    attribution,
    backtest,
    losses,
    monitoring,
    scenarios,
    scorecard,
)
from lendsight.stages import customers, generator, lines, loans, outputs
from lendsight.streaming import alerts, arrivals, live_book, originations

_ALL_QUERIES = (
    ingest.parse_csv_records,
    ingest.typed_loans,
    ingest.rejected_records,
    rollup.customer_rollup,
    scoring.scored_loans,
    scoring.risk_factors,
    customer_load.job_tiered_to_table,
    customer_load.job_flat_to_json,
    customer_load.risk_category_report,
    customer_refresh.customer_table_refresh,
    incremental_load.job_incremental_load,
    loan_book.loan_book_merge,
    loan_files.job_synth_to_csv,
    loan_files.loans_csv_export,
    loan_history.loan_version_history,
    monthly_store.scored_loans_by_month,
    verification.job_verify_stored_table,
    reject_replay.job_replay_rejects,
    master_table.job_master_loan_table,
    restatement.category_report_as_of,
    connections.linked_customer_groups,
    losses.portfolio_loss_distribution,
    scorecard.scorecard_bins,
    audit.audit_sample,
    completeness.loan_column_profile,
    completeness.suspect_loans,
    completeness.dropped_customers,
    completeness.loan_id_gaps,
    deliveries.file_reconciliation,
    deliveries.redelivered_files,
    deliveries.reject_follow_up,
    deliveries.resent_line_impact,
    duplicates.duplicate_loan_ids,
    duplicates.double_booked_loans,
    duplicates.double_booking_chains,
    duplicates.customer_id_variants,
    feed.change_feed_conflicts,
    feed.book_roll_forward,
    behaviour.customer_score_history,
    behaviour.yearly_band_transitions,
    behaviour.repeat_borrower_cohorts,
    behaviour.loan_stacking,
    composition.portfolio_cube,
    composition.monthly_origination_trend,
    composition.profile_range_coverage,
    exposure.top_exposures,
    exposure.exposure_concentration,
    exposure.category_exposure_quantiles,
    exposure.customer_percentiles,
    repayments.repayment_schedule,
    repayments.cash_flow_projection,
    repayments.outstanding_balances,
    repayments.peak_monthly_payment,
    sketches.approx_distinct_borrowers,
    sketches.approx_loan_quantiles,
    sketches.approx_heavy_borrowers,
    yields.effective_annual_rate,
    yields.customer_yield,
    attribution.marginal_loan_impact,
    attribution.masked_high_risk,
    backtest.default_rate_by_score,
    backtest.score_discrimination,
    backtest.default_curves,
    backtest.expected_default_exposure,
    monitoring.band_cutoff_calibration,
    monitoring.score_drift_by_month,
    scenarios.score_model_comparison,
    scenarios.score_model_sweep,
    scenarios.rate_shock_migration,
    anomalies.loan_anomaly_scores,
    defaults.score_weights_fit,
    defaults.score_default_calibration,
    defaults.default_probability_model,
    pricing.expected_rate_model,
    profile_mix.profile_weight_fit,
    segments.customer_segments,
    tuning.score_parameter_search,
    alerts.stream_band_alerts,
    arrivals.stream_scored_loans,
    arrivals.stream_customer_table,
    arrivals.stream_reject_monitor,
    live_book.stream_loan_upserts,
    live_book.stream_category_report,
    originations.stream_hourly_originations,
    originations.stream_borrowing_bursts,
    originations.stream_early_cancellations,
    customers.customer_totals,
    customers.customer_weighted_score,
    customers.customer_risk_category,
    customers.customer_risk_counts,
    customers.debt_service_ratio,
    customers.loan_to_value_ratio,
    customers.processing_timestamp,
    customers.customer_output_record,
    customers.risk_category_summary,
    generator.synth_customer_profiles,
    generator.synth_loan_keys,
    generator.synth_profile_lookup,
    generator.synth_amounts_rates,
    generator.synth_bad_amounts,
    generator.synth_terms,
    generator.synth_issue_dates,
    lines.scan_text_lines,
    lines.filter_header_rows,
    lines.filter_malformed,
    lines.filter_positive_amount,
    lines.filter_uncomputable,
    loans.total_repayment,
    loans.monthly_payment,
    loans.dti_ratio,
    loans.risk_score_tiered,
    loans.risk_score_flat,
    loans.loan_risk_category,
    outputs.sink_table_overwrite,
    outputs.sink_json_lines,
    outputs.sink_csv,
)

QUERIES = {query.__name__: query for query in _ALL_QUERIES}
