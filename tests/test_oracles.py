"""Every job with an exact answer against its reference SQL, run in DuckDB over the same tables."""

import pytest

from oracle import assert_same, data_dir, duck
from panelforge.plans import effects, history, jobs, quality, reference_sql, release, reports, revisions
from panelforge.streaming import jobs as streams

JOBS = {
    "ingest_survey_file": jobs.ingest_survey_file,
    "missing_profile": jobs.missing_profile,
    "council_spells": jobs.council_spells,
    "establishment_spells": jobs.establishment_spells,
    "spell_panel": jobs.spell_panel,
    "harmonize_sectors": jobs.harmonize_sectors,
    "eligible_panel": jobs.eligible_panel,
    "panel_time_index": jobs.panel_time_index,
    "analysis_sample": jobs.analysis_sample,
    "analysis_sample_entity_time": jobs.analysis_sample_entity_time,
    "council_adoption_events": reports.council_adoption_events,
    "latest_report_per_establishment_year": reports.latest_report_per_establishment_year,
    "dedupe_delivered_copies": reports.dedupe_delivered_copies,
    "first_report_per_establishment": jobs.first_report_per_establishment,
    "council_year_levels": jobs.council_year_levels,
    "founding_year_bounds": jobs.founding_year_bounds,
    "records_per_establishment": jobs.records_per_establishment,
    "establishments_with_min_records": jobs.establishments_with_min_records,
    "record_number_within_establishment": jobs.record_number_within_establishment,
    "global_record_number": jobs.global_record_number,
    "fill_sector_gaps": reports.fill_sector_gaps,
    "fill_founding_years": reports.fill_founding_years,
    "preview_industry_codes": jobs.preview_industry_codes,
    "panel_attrition_by_year": reports.panel_attrition_by_year,
    "establishment_panel_summary": reports.establishment_panel_summary,
    "council_coverage_by_sector_year": reports.council_coverage_by_sector_year,
    "pay_by_council_and_sector": reports.pay_by_council_and_sector,
    "sample_cells_by_sector_size": reports.sample_cells_by_sector_size,
    "sector_switchers": reports.sector_switchers,
    "founding_year_conflicts": reports.founding_year_conflicts,
    "council_status_consistency": reports.council_status_consistency,
    "unmapped_industry_codes": reports.unmapped_industry_codes,
    "item_nonresponse_by_year": reports.item_nonresponse_by_year,
    "sample_funnel": reports.sample_funnel,
    "duplicate_deliveries": reports.duplicate_deliveries,
    "revision_audit": revisions.revision_audit,
    "censor_council_years": jobs.censor_council_years,
    "establishment_age_at_survey": jobs.establishment_age_at_survey,
    "treatment_indicators": jobs.treatment_indicators,
    "pay_measures": jobs.pay_measures,
    "workforce_shares": jobs.workforce_shares,
    "firm_size_classes": jobs.firm_size_classes,
    "profit_levels": jobs.profit_levels,
    "sector_levels": jobs.sector_levels,
    "waves_of_sample_establishments": reports.waves_of_sample_establishments,
    "establishment_year_grid": reports.establishment_year_grid,
    "decode_value_labels": reports.decode_value_labels,
    "export_sample_csv": jobs.export_sample_csv,
    "write_sample_snapshot": jobs.write_sample_snapshot,
    "apply_wave_revisions": revisions.apply_wave_revisions,
    "revised_analysis_sample": revisions.revised_analysis_sample,
    "quarantine_invalid_records": quality.quarantine_invalid_records,
    "pay_by_council_age": reports.pay_by_council_age,
    "pay_by_establishment_age": reports.pay_by_establishment_age,
    "release_study_data": release.release_study_data,
    "panel_as_of": history.panel_as_of,
    "group_time_adoption_effects": effects.group_time_adoption_effects,
    "adoption_hazard": effects.adoption_hazard,
    "stream_ingest_waves": streams.stream_ingest_waves,
    "stream_latest_report": streams.stream_latest_report,
    "stream_council_spells": streams.stream_council_spells,
    "stream_revision_merge": streams.stream_revision_merge,
    "stream_missing_profile": streams.stream_missing_profile,
    "stream_wave_arrivals": streams.stream_wave_arrivals,
    "stream_quarantine_invalid_records": streams.stream_quarantine_invalid_records,
    "stream_analysis_sample": streams.stream_analysis_sample,
}

_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(data_dir(scale))
    return _CONS[scale]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    n = assert_same(JOBS[name](spark, folder), _con(scale), getattr(reference_sql, name.upper()))
    assert n >= 0


def test_flagship_counts_at_sf001(spark):
    folder = data_dir("sf0.01")
    assert_same(jobs.analysis_sample(spark, folder), _con("sf0.01"), reference_sql.ANALYSIS_SAMPLE)
