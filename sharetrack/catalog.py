"""Registry of jobs that can be run by name, grouped by category."""

from sharetrack.models import labour_forecast, leavers, name_labels, team_kinds
from sharetrack.plans.areas import statistics as area_statistics
from sharetrack.plans.areas import trends
from sharetrack.plans.benchmarks import (
    admissions,
    companies,
    labour_cells,
    labour_market,
)
from sharetrack.plans.directory import (
    identities,
    linking,
    loading,
    memberships,
    quality,
)
from sharetrack.plans.people import (
    careers,
    cleaning,
    expiry,
    movement,
    name_upkeep,
    roster,
)
from sharetrack.plans.publishing import (
    charts,
    dashboard,
    disclosure,
    monthly,
    rejections,
    stages,
)
from sharetrack.plans.recruitment import merging, reports, uncertainty
from sharetrack.plans.roles import shares, vocabulary
from sharetrack.plans.roles import statistics as role_statistics
from sharetrack.plans.teams import lineage, members, mix, network
from sharetrack.streaming import directory, labour, recruitment

JOBS_BY_CATEGORY = {
    "The monthly chain": (
        monthly.monthly_release,
        monthly.monthly_update,
        monthly.incremental_statistics,
        loading.load_monthly_snapshot,
        cleaning.clean_and_label,
        area_statistics.area_stats,
        role_statistics.area_role_stats,
        role_statistics.role_stats,
        area_statistics.restate_exported_months,
        stages.run_stages_separately,
        monthly.sql_over_stored_tables,
        expiry.expire_personal_data,
    ),
    "Dashboard and releases": (
        dashboard.dashboard_refresh,
        charts.dashboard_headlines,
        charts.latest_area_chart,
        charts.role_trend_chart,
        charts.population_share_pies,
        charts.talent_funnel,
        disclosure.suppressed_area_role_release,
        disclosure.protect_published_tables,
        rejections.rejected_inputs_summary,
    ),
    "The raw directory": (
        loading.loaded_months_calendar,
        loading.check_waiting_exports,
        loading.snapshot_delimited_export,
        quality.snapshot_quality_report,
        quality.current_rule_gap,
        quality.late_registrations,
        memberships.snapshot_changes,
        memberships.daily_memberships,
        identities.resolve_identities,
        identities.approx_distinct_people,
        linking.link_people_without_keys,
    ),
    "Names and labels": (
        name_upkeep.label_source_coverage,
        name_upkeep.unknown_name_worklist,
        name_upkeep.frequent_first_names,
        name_upkeep.name_list_audit,
        name_upkeep.label_review_sample,
        name_upkeep.relabel_after_list_change,
        name_labels.learn_name_labels,
    ),
    "People over time": (
        roster.upsert_person_roster,
        roster.person_history,
        movement.joiners_and_leavers,
        movement.area_moves,
        movement.role_transitions,
        movement.project_area_mix,
        careers.cohort_retention,
        careers.time_to_tech_lead,
        careers.approx_tenure_percentiles,
        leavers.expected_leavers,
    ),
    "Areas": (
        area_statistics.area_label_shares,
        area_statistics.fractional_area_stats,
        area_statistics.org_rollup,
        area_statistics.segregation_index,
        trends.area_share_bounds,
        trends.area_share_change,
        trends.area_share_trend,
        trends.share_change_decomposition,
    ),
    "Roles": (
        vocabulary.role_vocabulary,
        vocabulary.role_match_audit,
        role_statistics.area_role_stats_exact,
        shares.role_share_rolling,
        shares.leadership_gap,
        shares.role_adjusted_area_shares,
    ),
    "Teams": (
        members.team_label_report,
        members.team_composition,
        members.team_women_histogram,
        mix.teams_without_women_streaks,
        mix.team_mix_against_chance,
        mix.leaving_by_team_mix,
        network.team_network_components,
        network.distance_to_female_lead,
        lineage.team_lineage,
        lineage.team_history,
        team_kinds.cluster_teams_by_roles,
    ),
    "Recruitment": (
        merging.read_recruitment_sheets,
        merging.merge_applicants_hires,
        merging.upsert_recruitment_merge,
        reports.yearly_recruitment,
        reports.vacancy_shares,
        reports.hiring_selection_ratio,
        reports.recruitment_consistency_check,
        uncertainty.bootstrap_hire_share,
    ),
    "The labour market": (
        labour_cells.flatten_labour_cubes,
        labour_cells.upsert_labour_cells,
        labour_cells.cube_cell_conflicts,
        labour_cells.cube_total_check,
        labour_market.labour_market_by_age,
        labour_market.labour_market_yearly,
        labour_market.occupation_ranking,
        labour_forecast.forecast_labour_share,
    ),
    "Study offers and other companies": (
        admissions.admissions_share,
        admissions.admissions_against_typed_series,
        admissions.admissions_vs_labour_chart,
        admissions.conform_to_registry,
        companies.read_company_files,
        companies.company_comparison,
        companies.company_size_benchmark,
    ),
    "Streams": (
        directory.stream_export_ingest,
        directory.stream_area_stats,
        directory.stream_presence_spells,
        recruitment.stream_applicant_totals,
        labour.stream_labour_shares,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
