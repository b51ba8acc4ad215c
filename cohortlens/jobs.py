"""Registry of batch jobs by name. Each takes a SparkSession and a source, returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlens.analysis import (
    channels,
    cutoffs,
    delinquency,
    drilldown,
    sketches,
    trends,
    usage,
)
from cohortlens.audits import accounts, labels, reconciliation
from cohortlens.models import (
    bootstrap,
    clusters,
    markov,
    odds,
    predictions,
    raking,
    risk_curve,
    rule_proposals,
    segments,
)
from cohortlens.plans import (
    base,
    catalog,
    ingest,
    late_events,
    marts,
    refresh,
    revisions,
    steps,
    suppression,
    views,
)
from cohortlens.streaming import backfill

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        marts.policy_summary,
        marts.policy_by_dimension,
        marts.policy_by_pair,
        marts.policy_by_channel,
        marts.channel_by_dimension,
        marts.channel_by_pair,
        marts.segment_summary,
        base.prepare_base,
        refresh.refresh_marts,
        refresh.dashboard_payload,
        refresh.export_snapshot,
        refresh.snapshot_document,
        catalog.publish_catalog_marts,
        suppression.suppress_small_cells,
        views.policy_records,
        views.nest_policy_dimensions,
        views.nest_policy_pairs,
        views.nest_policy_channels,
        views.nest_channel_dimensions,
        views.nest_channel_pairs,
        views.nest_segments,
        views.overlay_channel,
        views.distinct_cohorts,
        ingest.ingest_account_lines,
        ingest.raw_feeds_to_channel_mart,
        revisions.merge_revisions,
        revisions.incremental_mart_refresh,
        late_events.incremental_channel_mart_refresh,
        revisions.restatement_diff,
        revisions.account_history,
        revisions.policy_summary_as_of,
        revisions.late_revision_report,
        accounts.duplicate_conversions,
        accounts.source_profile,
        accounts.account_quality_checks,
        accounts.eligibility_funnel,
        reconciliation.mart_reconciliation,
        labels.classify_labels,
        labels.rule_coverage,
        labels.rule_change_impact,
        labels.nearest_classified_label,
        channels.latest_channel_event,
        channels.attribution_coverage,
        channels.lookback_attribution,
        channels.attribution_model_comparison,
        channels.channel_conversion_rate,
        channels.time_to_conversion,
        drilldown.portfolio_rollup,
        drilldown.attribute_cube,
        usage.utilization_curve,
        usage.time_to_heavy_use,
        usage.limit_deciles,
        usage.early_use_risk_grid,
        usage.early_use_ranking_power,
        delinquency.vintage_curves,
        delinquency.delinquency_roll_rates,
        delinquency.riskiest_pair_cells,
        delinquency.attribute_information_value,
        delinquency.policy_excess_delinquency,
        delinquency.overdue_concentration,
        delinquency.immature_cohort_projection,
        cutoffs.credit_cutoff_backtest,
        trends.cohort_trend,
        trends.repeat_conversions,
        trends.daily_volume_alerts,
        trends.mix_rate_decomposition,
        trends.population_stability,
        sketches.approx_distinct_customers,
        sketches.approx_utilization_quantiles,
        sketches.approx_heavy_customers,
        sketches.approx_channel_overlap,
        bootstrap.bootstrap_delinquency_interval,
        raking.raked_cohort_measures,
        markov.markov_channel_attribution,
        odds.adjusted_risk_odds,
        predictions.early_default_score,
        predictions.day30_utilization_forecast,
        predictions.impute_missing_channel,
        clusters.usage_curve_clusters,
        risk_curve.monotone_risk_curve,
        segments.risk_segment_discovery,
        rule_proposals.propose_policy_rules,
        backfill.stream_ingest_channel_messages,
        backfill.stream_latest_channel,
        backfill.stream_channel_hourly,
        backfill.stream_segment_summary,
        backfill.stream_channel_attribution,
        backfill.stream_revised_totals,
        steps.eligible_accounts,
        steps.account_cohorts,
        steps.account_segments,
        steps.account_policies,
        steps.classified_accounts,
        steps.account_attributes,
        steps.account_utilization,
        steps.customer_touches,
        steps.account_channels,
        steps.account_dimensions,
        steps.account_pairs,
        steps.mirrored_policy_pairs,
        steps.cohort_exposure,
        steps.cohort_exposure_for_export,
        steps.cohort_utilization,
        steps.cohort_heavy_use,
        steps.cohort_payment_mix,
        steps.cohort_delinquency,
        steps.cohorts_partial_on_date,
        steps.cohorts_declared_partial,
    )
}
