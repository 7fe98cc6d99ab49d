"""Each report job against its DuckDB statement, as multisets of rows.

The jobs run on the smallest scale and on the odd tables (nulls, repeated
rows and repeated keys).  The DuckDB statements are written independently
of the Spark plans, so agreement checks both.

The odd tables hold open, in-window sessions without a film title, which
the cleaning step rejects as an error.  Jobs that never clean rows are
compared on them as they are; the cleaning job must fail on them; and every
job is compared on a copy of the odd tables without the open untitled rows,
which keeps all their other oddities.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.errors import PySparkException

from seatwise.plans import jobs
from seatwise.plans import comparison_sql as C
from seatwise.plans import reference_sql as S
from tests.compare import assert_same, duck

# Job and the statement stating its rows.
CASES = {
    "ranking_stability": (jobs.ranking_stability, C.RANKING_STABILITY),
    "missed_hall_swaps": (jobs.missed_hall_swaps, C.MISSED_HALL_SWAPS),
    "report_settings_comparison": (jobs.report_settings_comparison, C.REPORT_SETTINGS_COMPARISON),
    "previous_week_rule_backtest": (jobs.previous_week_rule_backtest, C.PREVIOUS_WEEK_RULE_BACKTEST),
    "ranking_as_landed": (jobs.ranking_as_landed, C.RANKING_AS_LANDED),
    "chain_ranking": (jobs.chain_ranking, C.CHAIN_RANKING),
    "city_market_share": (jobs.city_market_share, C.CITY_MARKET_SHARE),
    "unlisted_format_tags": (jobs.unlisted_format_tags, C.UNLISTED_FORMAT_TAGS),
    "ingest_daily_files": (jobs.ingest_daily_files, S.INGEST_DAILY_FILES),
    "clean_screenings": (jobs.clean_screenings, S.CLEAN_SCREENINGS),
    "pair_profile": (jobs.pair_profile, S.PAIR_PROFILE),
    "sparse_pairs": (jobs.sparse_pairs, S.SPARSE_PAIRS),
    "cold_pairs": (jobs.cold_pairs, S.COLD_PAIRS),
    "retained_screenings": (jobs.retained_screenings, S.RETAINED_SCREENINGS),
    "film_metrics": (jobs.film_metrics, S.FILM_METRICS),
    "cinema_ranking": (jobs.cinema_ranking, S.CINEMA_RANKING),
    "loss_bounds": (jobs.loss_bounds, S.LOSS_BOUNDS),
    "seat_match_report": (jobs.seat_match_report, S.SEAT_MATCH_REPORT),
    "seat_match_report_with_exclusions": (jobs.seat_match_report_with_exclusions,
                                          S.SEAT_MATCH_REPORT_WITH_EXCLUSIONS),
    "write_report_tables": (jobs.write_report_tables, S.WRITE_REPORT_TABLES),
    "exclude_halls": (jobs.exclude_halls, S.EXCLUDE_HALLS),
    "exclude_midnight_premieres": (jobs.exclude_midnight_premieres, S.EXCLUDE_MIDNIGHT_PREMIERES),
    "exclude_private_bookings": (jobs.exclude_private_bookings, S.EXCLUDE_PRIVATE_BOOKINGS),
    "exclusion_audit": (jobs.exclusion_audit, S.EXCLUSION_AUDIT),
    "stage_counts": (jobs.stage_counts, S.STAGE_COUNTS),
    "dropped_cinemas": (jobs.dropped_cinemas, S.DROPPED_CINEMAS),
    "occupancy_band_counts": (jobs.occupancy_band_counts, S.OCCUPANCY_BAND_COUNTS),
    "zero_capacity_sessions": (jobs.zero_capacity_sessions, S.ZERO_CAPACITY_SESSIONS),
    "validate_screenings": (jobs.validate_screenings, S.VALIDATE_SCREENINGS),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, S.QUARANTINE_BAD_ROWS),
    "duplicate_screening_rows": (jobs.duplicate_screening_rows, S.DUPLICATE_SCREENING_ROWS),
    "business_day_rejects": (jobs.business_day_rejects, S.BUSINESS_DAY_REJECTS),
    "delivery_manifest": (jobs.delivery_manifest, S.DELIVERY_MANIFEST),
    "redelivery_diff": (jobs.redelivery_diff, S.REDELIVERY_DIFF),
    "missing_file_days": (jobs.missing_file_days, S.MISSING_FILE_DAYS),
    "cinema_name_variants": (jobs.cinema_name_variants, S.CINEMA_NAME_VARIANTS),
    "hall_capacity_changes": (jobs.hall_capacity_changes, S.HALL_CAPACITY_CHANGES),
    "occupancy_text_mismatch": (jobs.occupancy_text_mismatch, S.OCCUPANCY_TEXT_MISMATCH),
    "normalize_film_titles": (jobs.normalize_film_titles, S.NORMALIZE_FILM_TITLES),
    "hourly_occupancy_profile": (jobs.hourly_occupancy_profile, S.HOURLY_OCCUPANCY_PROFILE),
    "cinema_daily_box_office": (jobs.cinema_daily_box_office, S.CINEMA_DAILY_BOX_OFFICE),
    "hall_occupancy": (jobs.hall_occupancy, S.HALL_OCCUPANCY),
    "film_daily_trend": (jobs.film_daily_trend, S.FILM_DAILY_TREND),
    "new_release_first_week": (jobs.new_release_first_week, S.NEW_RELEASE_FIRST_WEEK),
    "format_tag_mix": (jobs.format_tag_mix, S.FORMAT_TAG_MIX),
    "cinema_day_coverage": (jobs.cinema_day_coverage, S.CINEMA_DAY_COVERAGE),
    "release_list_check": (jobs.release_list_check, S.RELEASE_LIST_CHECK),
    "hall_list_check": (jobs.hall_list_check, S.HALL_LIST_CHECK),
    "session_share": (jobs.session_share, S.SESSION_SHARE),
    "cinema_totals": (jobs.cinema_totals, S.CINEMA_TOTALS),
    "average_ticket_price": (jobs.average_ticket_price, S.AVERAGE_TICKET_PRICE),
    "top_revenue_pairs": (jobs.top_revenue_pairs, S.TOP_REVENUE_PAIRS),
    "worst_film_per_cinema": (jobs.worst_film_per_cinema, S.WORST_FILM_PER_CINEMA),
    "film_rank_within_cinema": (jobs.film_rank_within_cinema, S.FILM_RANK_WITHIN_CINEMA),
    "proportional_seat_targets": (jobs.proportional_seat_targets, S.PROPORTIONAL_SEAT_TARGETS),
    "market_film_efficiency": (jobs.market_film_efficiency, S.MARKET_FILM_EFFICIENCY),
    "pair_session_histogram": (jobs.pair_session_histogram, S.PAIR_SESSION_HISTOGRAM),
    "benefit_ranking": (jobs.benefit_ranking, S.BENEFIT_RANKING),
    "daily_cinema_ranking": (jobs.daily_cinema_ranking, S.DAILY_CINEMA_RANKING),
    "weekly_cinema_ranking": (jobs.weekly_cinema_ranking, S.WEEKLY_CINEMA_RANKING),
    "weekpart_cinema_ranking": (jobs.weekpart_cinema_ranking, S.WEEKPART_CINEMA_RANKING),
    "rolling_seven_day_ranking": (jobs.rolling_seven_day_ranking, S.ROLLING_SEVEN_DAY_RANKING),
    "ranking_change": (jobs.ranking_change, S.RANKING_CHANGE),
    "sparse_threshold_sweep": (jobs.sparse_threshold_sweep, S.SPARSE_THRESHOLD_SWEEP),
    "exclusion_sensitivity": (jobs.exclusion_sensitivity, S.EXCLUSION_SENSITIVITY),
}

# The whole set runs on the odd tables; the smallest scale repeats the core
# chain and a sample of the derived reports, which share its plans.
SMALLEST = ["unlisted_format_tags", "clean_screenings", "pair_profile", "film_metrics", "cinema_ranking",
            "seat_match_report_with_exclusions", "exclusion_audit", "stage_counts",
            "validate_screenings", "redelivery_diff", "format_tag_mix",
            "rolling_seven_day_ranking", "sparse_threshold_sweep", "exclusion_sensitivity"]


# Jobs over the current landed rows that do not pass through cleaning.
UNCLEANED = ["ingest_daily_files", "validate_screenings", "quarantine_bad_rows",
             "duplicate_screening_rows", "business_day_rejects", "delivery_manifest",
             "redelivery_diff", "missing_file_days", "cinema_name_variants",
             "occupancy_text_mismatch", "normalize_film_titles"]


@pytest.fixture(scope="module")
def connections(data_dir):
    cons = {}
    yield lambda folder: cons.setdefault(folder, duck(folder))
    for con in cons.values():
        con.close()


@pytest.fixture(scope="module")
def odd_titled(data_dir, tmp_path_factory):
    """The odd tables without open sessions that lack a film title."""
    source = os.path.join(data_dir, "odd")
    folder = str(tmp_path_factory.mktemp("odd-titled"))
    for name in ("film_releases", "excluded_halls", "cinemas", "events"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    con = duck(source)
    con.execute(f"""COPY (SELECT * FROM screenings WHERE NOT (film IS NULL AND status = '开启'))
                    TO '{folder}/screenings.parquet' (FORMAT PARQUET)""")
    con.close()
    return folder


@pytest.mark.parametrize("name", UNCLEANED)
def test_odd_tables(spark, data_dir, connections, name):
    folder = os.path.join(data_dir, "odd")
    job, sql = CASES[name]
    assert_same(job(spark, folder), connections(folder), sql)


def test_odd_tables_reject_untitled_open_sessions(spark, data_dir):
    with pytest.raises(PySparkException, match="without a film title"):
        jobs.clean_screenings(spark, os.path.join(data_dir, "odd")).collect()


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_with_titles(spark, odd_titled, connections, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_titled), connections(odd_titled), sql)


@pytest.mark.parametrize("name", SMALLEST)
def test_smallest_scale(spark, data_dir, connections, name):
    folder = os.path.join(data_dir, "sf0.001")
    job, sql = CASES[name]
    assert_same(job(spark, folder), connections(folder), sql)
