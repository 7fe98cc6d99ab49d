"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads ``screenings`` (and, where named, ``excluded_halls`` and
``film_releases``) from ``tables_dir`` and returns a DataFrame.  The report
range defaults to the span of the landed data, 2025-06-02 to 2025-06-29.
Jobs that write tables write under :func:`seatwise.session.output_root`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from seatwise import schema
from seatwise.functions.titles import FORMAT_TAGS
from seatwise.operators import (approx, audit, demand, draw, exclusions as ex, groups, profiles, quality, summaries, swaps, tags,
                                timetable)
from seatwise.operators.cleaning import clean_sessions
from seatwise.operators.pairs import pair_flags
from seatwise.plans import comparisons, scoped
from seatwise.functions.times import range_label
from seatwise.operators.ranking import cinema_ranking as rank_cinemas, loss_bounds as bounds_of, materialize
from seatwise.plans.output import read_table, report_folder, write_table
from seatwise.plans.report import ReportInputs, metrics_from_rows, with_exclusions
from seatwise.session import configure, fresh_folder, output_root
from seatwise.sources import landed
from seatwise.sources.daily_csv import read_daily_csv
from seatwise.sources.lookups import load_cinemas, load_excluded_halls, load_film_releases

START = dt.date(2025, 6, 2)
END = dt.date(2025, 6, 29)


def screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.read_screenings(spark, f"{tables_dir}/screenings.parquet")


def excluded_halls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_excluded_halls(spark, f"{tables_dir}/excluded_halls.parquet")


def film_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_film_releases(spark, f"{tables_dir}/film_releases.parquet")


def report(spark: SparkSession, tables_dir: str, start=START, end=END, **kw) -> ReportInputs:
    configure(spark)
    return ReportInputs.from_raw(screenings(spark, tables_dir), start, end, **kw)


# Ingestion and cleaning -----------------------------------------------------

def ingest_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the range, written as a table partitioned by file_date.

    The table is named from its range, and a rerun replaces all of it.
    """
    configure(spark)
    current = landed.current_sessions(screenings(spark, tables_dir), START, END)
    path = f"{output_root(spark)}/sessions_{range_label(str(START), str(END))}"
    landed.write_sessions(current, path, whole=True)
    return landed.read_sessions(spark, path)


def clean_screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).clean.select(*schema.CLEAN_COLUMNS)


def pair_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).profile


def sparse_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).sparse


def cold_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).cold


def retained_screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).retained.select(*schema.RETAINED_COLUMNS)


def film_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).metrics


def cinema_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: cinemas ranked by how well seats follow admissions."""
    return report(spark, tables_dir).ranking()


def loss_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bounds_of(report(spark, tables_dir).ranking())


# Exclusions ----------------------------------------------------------------

def exclude_halls(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = report(spark, tables_dir)
    return ex.exclude_halls(r.retained, excluded_halls(spark, tables_dir)).select(*schema.RETAINED_COLUMNS)


def exclude_midnight_premieres(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = report(spark, tables_dir)
    return ex.exclude_midnight_premieres(r.retained, film_releases(spark, tables_dir)).select(*schema.RETAINED_COLUMNS)


def exclude_private_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = report(spark, tables_dir)
    banded = r.retained.transform(ex.with_occupancy_band)
    return ex.exclude_private_bookings(banded, r.cold).select(*schema.RETAINED_COLUMNS, "occupancy_band")


# The whole report -----------------------------------------------------------

def run_report(spark: SparkSession, raw: DataFrame, root: str, start=START, end=END,
               halls: DataFrame | None = None, releases: DataFrame | None = None,
               private_bookings: bool = False, fmt: str = "parquet", **settings) -> dict[str, str]:
    """Run the report on landed rows and write its tables; returns their paths.

    See :func:`write_report`; the table stage_counts is written too.
    ``settings`` go to ``ReportInputs.from_raw`` (``sparse_max``,
    ``day_start_hour``, ``open_statuses``, ``format_tags``, ``cold_limits``,
    ``high_occupancy``).
    """
    configure(spark)
    report = ReportInputs.from_raw(raw, start, end, **settings)
    report.keep_sums()
    stages = {k: v for k, v in settings.items() if k not in ("cold_limits", "high_occupancy")}
    return write_report(report, root, start, end, halls, releases, private_bookings, fmt,
                        stage_counts=audit.stage_counts(raw, start, end, sums=report.sums, **stages))


def write_report(report: ReportInputs, root: str, start, end, halls: DataFrame | None = None,
                 releases: DataFrame | None = None, private_bookings: bool = False, fmt: str = "parquet",
                 **more: DataFrame) -> dict[str, str]:
    """Write the tables of one report; returns their paths by name.

    Writes film_metrics, cinema_ranking, retained_sessions, sparse_pairs,
    cold_pairs and the tables in ``more``, each in a folder named from the
    table and the range.  Writing again replaces them.  Each exclusion works
    alone: listed ``halls``, midnight premieres of ``releases``, and presumed
    ``private_bookings``.  Only the sums per (cinema, film) are kept between
    the tables; the retained sessions are read from their source again.  With
    exclusions, the metrics come from the written sessions (CSV keeps no types).
    """
    report.keep_sums()
    folder, paths = report_folder(root, start, end), {}

    def write(name: str, df: DataFrame) -> None:
        paths[name] = f"{folder}/{name}_{range_label(str(start), str(end))}"
        write_table(df, paths[name], fmt)

    excludes = halls is not None or releases is not None or private_bookings
    retained = with_exclusions(report, halls, releases, private_bookings) if excludes else report.retained
    columns = [c for c in schema.RETAINED_COLUMNS if c in retained.columns]
    columns += [c for c in retained.columns if c not in columns]
    write("retained_sessions", retained.select(columns).sortWithinPartitions("cinema", "film"))
    if excludes:
        rows = retained if fmt == "csv" else read_table(retained.sparkSession, paths["retained_sessions"], fmt)
        metrics = materialize(metrics_from_rows(rows))
    else:
        metrics = materialize(report.metrics)
    tables = {
        "film_metrics": metrics.orderBy(F.desc("revenue"), "cinema", "film"),
        "cinema_ranking": rank_cinemas(metrics).orderBy("efficiency_loss", "cinema"),
        "sparse_pairs": report.sparse,
        "cold_pairs": report.cold,
    } | more
    for name, df in tables.items():
        write(name, df)
    return paths


def run_csv_report(spark: SparkSession, csv_root: str, root: str, start=START, end=END, **options) -> dict[str, str]:
    """The report from a folder of daily CSV files; options as in :func:`write_report`.

    Without any file, all tables are written empty.
    """
    configure(spark)
    return write_report(ReportInputs.from_sessions(read_daily_csv(spark, csv_root), start, end), root, start, end, **options)


def seat_match_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files in, report tables written; returns the written ranking."""
    paths = run_report(spark, screenings(spark, tables_dir), f"{output_root(spark)}/reports")
    return read_table(spark, paths["cinema_ranking"])


def seat_match_report_with_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with listed halls, midnight premieres and block bookings removed."""
    paths = run_report(spark, screenings(spark, tables_dir), f"{output_root(spark)}/reports_with_exclusions",
                       halls=excluded_halls(spark, tables_dir), releases=film_releases(spark, tables_dir),
                       private_bookings=True)
    return read_table(spark, paths["cinema_ranking"])


def write_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three report tables; one row per table with its row count."""
    paths = run_report(spark, screenings(spark, tables_dir), f"{output_root(spark)}/report_tables")
    counts = None
    for name, key in (("film_metrics", "film_metrics"), ("cinema_ranking", "cinema_ranking"),
                      ("retained_sessions", "retained_sessions")):
        part = read_table(spark, paths[key]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts




# Quality of the landed data --------------------------------------------------

def _current(spark: SparkSession, tables_dir: str, keep_start_text: bool = False) -> DataFrame:
    configure(spark)
    return landed.current_sessions(screenings(spark, tables_dir), START, END, keep_start_text)


def validate_screenings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate(_current(spark, tables_dir, keep_start_text=True))


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspect current rows with their reasons, written to their own table."""
    path = f"{output_root(spark)}/quarantine"
    write_table(quality.quarantine(_current(spark, tables_dir)), path)
    return read_table(spark, path)


def duplicate_screening_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(_current(spark, tables_dir))


def business_day_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.business_day_rejects(_current(spark, tables_dir))


def delivery_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.delivery_manifest(screenings(spark, tables_dir))


def redelivery_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivery_diff(screenings(spark, tables_dir))


def missing_file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_file_days(screenings(spark, tables_dir), START, END)


def cinema_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cinema_name_variants(_current(spark, tables_dir))


def hall_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.hall_capacity_changes(report(spark, tables_dir).clean)


def occupancy_text_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.occupancy_text_mismatch(_current(spark, tables_dir))


def normalize_film_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.title_map(_current(spark, tables_dir))


# Profiles of cleaned and retained sessions ----------------------------------

def hourly_occupancy_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hourly_profile(report(spark, tables_dir).clean)


def cinema_daily_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.cinema_daily_box_office(report(spark, tables_dir).clean)


def hall_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hall_occupancy(report(spark, tables_dir).clean, excluded_halls(spark, tables_dir))


def film_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.film_daily_trend(report(spark, tables_dir).clean)


def new_release_first_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.new_release_first_week(report(spark, tables_dir).clean, film_releases(spark, tables_dir),
                                           START, END)


def format_tag_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = _current(spark, tables_dir).withColumn("film_raw", F.col("film"))
    return profiles.format_mix(clean_sessions(current))


def cinema_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.cinema_day_coverage(report(spark, tables_dir).clean, START, END)


def zero_capacity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.zero_capacity_sessions(report(spark, tables_dir).clean)


def occupancy_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.occupancy_band_counts(report(spark, tables_dir).clean)


def release_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.release_list_check(film_releases(spark, tables_dir), report(spark, tables_dir).clean)


def hall_list_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.hall_list_check(excluded_halls(spark, tables_dir), report(spark, tables_dir).retained)


def session_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.session_share(report(spark, tables_dir).metrics)


def cinema_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.cinema_totals(report(spark, tables_dir).metrics)


def average_ticket_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.average_ticket_price(report(spark, tables_dir).metrics)


def top_revenue_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_revenue_pairs(report(spark, tables_dir).metrics)


def worst_film_per_cinema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.worst_film_per_cinema(report(spark, tables_dir).metrics)


def film_rank_within_cinema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films of each cinema ordered by efficiency index, with the seat action."""
    return profiles.film_rank_within_cinema(report(spark, tables_dir).metrics)


def proportional_seat_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.proportional_seat_targets(report(spark, tables_dir).metrics)


def market_film_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.market_film_efficiency(report(spark, tables_dir).metrics)


def pair_session_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.pair_session_histogram(report(spark, tables_dir).profile)


def dropped_cinemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = report(spark, tables_dir)
    return profiles.dropped_cinemas(r.profile, r.ranking())


def benefit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.benefit_ranking(report(spark, tables_dir).ranking())


# Audits ----------------------------------------------------------------------

def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return audit.stage_counts(screenings(spark, tables_dir), START, END)


def exclusion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = report(spark, tables_dir)
    flagged = ex.flag_rows(r.clean, pair_flags(r.profile, r.sparse_max),
                           excluded_halls(spark, tables_dir), film_releases(spark, tables_dir))
    return audit.exclusion_audit(flagged)


# Scoped rankings -------------------------------------------------------------

def daily_cinema_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.daily_ranking(report(spark, tables_dir).clean)


def peak_hour_cinema_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking over sessions that start from 18:00 up to 22:00 alone."""
    evening = F.hour("start_ts").between(18, 21)
    return ReportInputs(report(spark, tables_dir).clean.where(evening)).ranking()


def hall_seat_match_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking with each hall as a cinema of its own."""
    return scoped.hall_ranking(report(spark, tables_dir).clean)


def weekly_cinema_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.weekly_ranking(report(spark, tables_dir).clean)


def weekpart_cinema_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.weekpart_ranking(report(spark, tables_dir).clean)


def rolling_seven_day_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.rolling_ranking(report(spark, tables_dir).clean, START + dt.timedelta(days=6), END)


def ranking_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.ranking_change(report(spark, tables_dir).clean, dt.date(2025, 6, 15))


def sparse_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.threshold_sweep(report(spark, tables_dir))


def exclusion_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoped.exclusion_sensitivity(report(spark, tables_dir), excluded_halls(spark, tables_dir),
                                        film_releases(spark, tables_dir))


# Comparisons -----------------------------------------------------------------

def ranking_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each cinema's rank moves when any one business day is left out."""
    days = landed.current_files(screenings(spark, tables_dir), START, END).select("file_date").distinct()
    return comparisons.ranking_stability(report(spark, tables_dir).clean, days)


def report_settings_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking with three more format tags, with listed rows left out, and with wider limits for block bookings."""
    wide = {"min_occupancy": 0.2, "max_seat_share": 0.1, "min_benefit": 1.8}
    more_tags = report(spark, tables_dir, format_tags=(*FORMAT_TAGS, "（4D）", "（杜比视界）", "（CINITY）"))
    return comparisons.settings_comparison(report(spark, tables_dir, cold_limits=wide, high_occupancy=0.6), more_tags,
                                           excluded_halls(spark, tables_dir), film_releases(spark, tables_dir))


def previous_week_rule_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether last week's admissions would have been a better guide for seats than the actual schedule."""
    return comparisons.previous_week_backtest(report(spark, tables_dir).clean)


def ranking_as_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking as it stood at the end of each day on which files landed."""
    configure(spark)
    return comparisons.ranking_as_landed(screenings(spark, tables_dir), START, END)


def missed_hall_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-out sessions that could have had a larger hall in the same hour."""
    return swaps.missed_hall_swaps(report(spark, tables_dir).clean)


def date_range_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cinema's figures for every range of whole weeks, from stored daily summaries alone."""
    clean, path = report(spark, tables_dir).clean, fresh_folder(spark, "daily-summaries")
    summaries.write_daily_summaries(clean, path, START, END)
    return summaries.summarize_ranges(spark.read.parquet(path), summaries.whole_weeks(START, END))


def film_draw_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The draw of each film, and what cinemas and start hours add to it."""
    return draw.film_draw_index(report(spark, tables_dir).retained)


def demand_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film that each screening slot should show so that seats follow admissions."""
    return timetable.demand_timetable(report(spark, tables_dir).retained)


def next_week_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's share of its cinema's admissions in the last week, forecast from the weeks before."""
    return demand.forecast_shares(report(spark, tables_dir).clean, film_releases(spark, tables_dir), END - dt.timedelta(days=6))


def unlisted_format_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format tags that the title rule misses, and the sessions lost by them."""
    return tags.unlisted_format_tags(report(spark, tables_dir).clean)


def chain_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking rolled up to the owning chains."""
    return groups.chain_ranking(report(spark, tables_dir).metrics, load_cinemas(spark, f"{tables_dir}/cinemas.parquet"))


def city_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cinema's shares of its city's market."""
    return groups.city_market_share(report(spark, tables_dir).metrics, load_cinemas(spark, f"{tables_dir}/cinemas.parquet"))


# Approximate aggregates ------------------------------------------------------

def approx_distinct_films_per_cinema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_films_per_cinema(report(spark, tables_dir).clean)


def approx_heavy_hitter_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitter_films(report(spark, tables_dir).clean)


def approx_occupancy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.occupancy_quantiles(report(spark, tables_dir).retained)
