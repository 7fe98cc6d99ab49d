"""The seat-allocation report as composed DataFrame plans.

``ReportInputs`` builds the lazy frames of one report range: current rows,
cleaned sessions, the first-pass profile, retained sessions and second-pass
metrics.  Rankings materialize only the one-row-per-cinema loss table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

from seatwise.functions.titles import FORMAT_TAGS
from seatwise.operators import exclusions as ex
from seatwise.operators.cleaning import DAY_START_HOUR, OPEN_STATUSES, clean_sessions, is_empty_session
from seatwise.operators.metrics import film_metrics
from seatwise.operators.pairs import (PAIR, cold_pairs, kept_pairs, pair_flags, pair_profile, pair_sums,
                                      sparse_pairs)
from seatwise.operators.ranking import cinema_ranking, materialize
from seatwise.sources.landed import current_sessions, in_date_range

SPARSE_MAX = 2


@dataclass
class ReportInputs:
    """Lazy frames of the report over cleaned sessions ``clean``.

    ``scope`` names columns that split the report into independent reports
    (a day, a week, a window); every total, bound and rank is per scope.
    """

    clean: DataFrame
    scope: tuple = ()
    sparse_max: int = SPARSE_MAX
    cold_limits: dict = field(default_factory=dict)
    high_occupancy: float = 0.7
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_raw(cls, raw: DataFrame, start, end, day_start_hour: int = DAY_START_HOUR,
                 open_statuses=OPEN_STATUSES, format_tags=FORMAT_TAGS, **kw) -> "ReportInputs":
        """From landed rows: latest deliveries of files dated in the range."""
        return cls(clean_sessions(current_sessions(raw, start, end), day_start_hour, open_statuses, format_tags), **kw)

    @classmethod
    def from_sessions(cls, sessions: DataFrame, start, end, day_start_hour: int = DAY_START_HOUR,
                      open_statuses=OPEN_STATUSES, format_tags=FORMAT_TAGS, **kw) -> "ReportInputs":
        """From typed current session rows (start_ts, file_date, ...)."""
        return cls(clean_sessions(in_date_range(sessions, start, end), day_start_hour, open_statuses, format_tags), **kw)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def sums(self) -> DataFrame:
        return self._memo("sums", lambda: pair_sums(self.clean, self.scope))

    def keep_sums(self) -> None:
        """Materialize the sums per pair, for a report that uses them several times."""
        self._cache["sums"] = self._memo("kept_sums", lambda: materialize(self.sums))

    @property
    def profile(self) -> DataFrame:
        return self._memo("profile", lambda: pair_profile(self.sums, self.scope))

    @property
    def sparse(self) -> DataFrame:
        return sparse_pairs(self.profile, self.sparse_max, self.scope)

    @property
    def cold(self) -> DataFrame:
        return cold_pairs(self.profile, self.scope, **self.cold_limits)

    @property
    def retained(self) -> DataFrame:
        """Cleaned sessions minus empty sessions and sparse pairs."""
        if self.scope:
            raise ValueError("retained rows are built for an unscoped report")
        return (self.clean.transform(lambda d: ex.drop_sparse_pairs(d, self.sparse_max))
                .transform(ex.drop_empty_sessions)
                .transform(ex.with_session_occupancy))

    @property
    def metrics(self) -> DataFrame:
        """Second-pass metrics, summed from the same grouped pass as the profile."""
        return self._memo("metrics", lambda: film_metrics(
            kept_pairs(self.sums, "retained", self.scope, self.sparse_max), self.scope))

    def ranking(self) -> DataFrame:
        return self._memo("ranking", lambda: cinema_ranking(self.metrics, self.scope))


def metrics_from_rows(rows: DataFrame, scope=()) -> DataFrame:
    """Second-pass metrics from already-retained rows (non-empty, not sparse)."""
    sums = pair_sums(rows, scope, keeps={"kept": F.lit(True)})
    return film_metrics(kept_pairs(sums, "kept", scope, sparse_max=0), scope)


def exclusion_keeps(rows_flagged: DataFrame) -> dict[str, Column]:
    """Keep conditions of the default report and of each optional exclusion."""
    base = ~is_empty_session() & ~F.col("is_sparse")
    hall = ~F.col("hall_listed")
    midnight = F.col("release_date").isNull()
    private = ~(F.col("is_cold") & (F.col("occupancy_band") == "high"))
    return {
        "default": base,
        "halls": base & hall,
        "midnight": base & midnight,
        "listed": base & hall & midnight,
        "private": base & private,
        "all": base & hall & midnight & private,
    }


def scenario_metrics(report: ReportInputs, halls: DataFrame, releases: DataFrame, names) -> DataFrame:
    """Film metrics of several exclusion scenarios from one pass over the rows.

    Every row is flagged once; one grouped aggregation sums each scenario's
    kept rows, and the scenarios are then stacked under a ``scenario`` scope.
    """
    flagged = ex.flag_rows(report.clean.where(F.col("cinema").isNotNull()),
                           pair_flags(report.profile, report.sparse_max, **report.cold_limits), halls, releases,
                           high_occupancy=report.high_occupancy)
    keeps = {k: v for k, v in exclusion_keeps(flagged).items() if k in names}
    sums = pair_sums(flagged, (), keeps)
    stacked = None
    for name in keeps:
        part = (sums.where(F.col(f"{name}__session_count") > 0)
                .select(F.lit(name).alias("scenario"), *PAIR,
                        *[F.col(f"{name}__{m}").alias(m) for m in ("session_count", "seats", "admissions", "revenue")]))
        stacked = part if stacked is None else stacked.unionByName(part)
    return film_metrics(stacked, ("scenario",))


def with_exclusions(report: ReportInputs, halls: DataFrame | None = None, releases: DataFrame | None = None,
                    private_bookings: bool = True) -> DataFrame:
    """Retained rows minus listed halls, midnight premieres and private bookings, as far as each is asked for."""
    rows = report.retained
    if halls is not None:
        rows = ex.exclude_halls(rows, halls)
    if releases is not None:
        rows = ex.exclude_midnight_premieres(rows, releases)
    if private_bookings:
        rows = ex.exclude_private_bookings(ex.with_occupancy_band(rows, report.high_occupancy), report.cold).drop("occupancy_band")
    return rows
