"""Registry of read-only queries for the CLI, keyed by name. Each takes (spark, source, settings)."""

from worklens.analytics import clients as client_analyses
from worklens.analytics import (
    effort,
    entries,
    recurrence,
    sketches,
    task_tree,
    timesheets,
)
from worklens.audits import (
    coverage,
    history,
    integrity,
    landing,
    preview,
    pulls,
    restatement,
    scope,
    setup,
)
from worklens.ingest import activities, page_index, projects, timelogs
from worklens.models.activity import suggest_missing_activity
from worklens.models.effort import predict_task_effort
from worklens.models.unusual import unusual_time_entries
from worklens.plans.publish import REPORTS
from worklens.reports.exceptions import exception_scorecard
from worklens.sources.lookup_files import reference_file_violations

QUERIES = {
    query.__name__: query
    for query in (
        *REPORTS.values(),
        exception_scorecard,
        page_index.page_record_scan,
        timelogs.normalize_timelog_records,
        projects.current_project_budget,
        activities.custom_field_options,
        activities.task_activity_sideload,
        activities.task_activity_fallback,
        reference_file_violations,
        landing.page_completeness_audit,
        landing.payload_field_profile,
        landing.name_resolution_counts,
        landing.tag_flag_cross_check,
        scope.task_scope_breakdown,
        scope.task_drop_accounting,
        scope.explain_task_scope,
        pulls.removed_entries_report,
        pulls.removed_entries_top_projects,
        pulls.timelog_change_feed,
        restatement.revenue_restatement,
        preview.sync_change_preview,
        history.backfill_candidates,
        history.misplaced_time_audit,
        integrity.fill_rates,
        integrity.duplicate_key_probe,
        integrity.dangling_reference_audit,
        coverage.timelog_join_coverage,
        coverage.missing_task_top_projects,
        coverage.unresolved_timelog_users,
        setup.budget_setup_report,
        setup.unmapped_activities,
        setup.activity_color_drift,
        client_analyses.client_budget_attainment,
        client_analyses.client_budget_pace,
        client_analyses.budget_history_by_month,
        client_analyses.client_margin_by_quarter,
        client_analyses.out_of_scope_work,
        effort.rollup_task_month_hours,
        effort.rollup_estimate_vs_actual,
        effort.close_effort_spread,
        effort.assignee_open_workload,
        recurrence.lapsed_recurring_series,
        entries.late_change_window_sizing,
        entries.entries_changed_by_others,
        entries.billable_rate_check,
        entries.user_weekly_time_mix,
        timesheets.double_entered_time,
        timesheets.overlapping_time,
        timesheets.timesheet_gaps,
        task_tree.task_tree_roots,
        task_tree.task_subtree_totals,
        sketches.approx_distinct_activity,
        sketches.approx_entry_quantiles,
        suggest_missing_activity,
        predict_task_effort,
        unusual_time_entries,
    )
}
