"""The result of an ingest: valid rows plus the rows it rejected, with reasons.

Readers never stop a job on a bad record.  Every input row is tagged once
with a status: ``ok`` rows become typed output, ``drop`` rows are skipped
silently (the source format says to ignore them), and ``reject`` rows are
records the format forbids; they are kept with a reason so that a job can
report or quarantine them.  ``rows``, ``rejected`` and the counts are lazy
views of the same tagged plan, so a job pays for the parse once per action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

OK = "ok"
DROP = "drop"
REJECT = "reject"

STATUS = "_status"
REASON = "reason"


def classify(*rules: tuple[Column, str, str]) -> tuple[Column, Column]:
    """Build (status, reason) columns from ordered ``(condition, status, reason)`` rules.

    The first rule whose condition is true decides; a row matching none is ``ok``.
    A null condition counts as false.
    """
    status: Column | None = None
    reason: Column | None = None
    for condition, rule_status, rule_reason in rules:
        cond = F.coalesce(condition, F.lit(False))
        if status is None:
            status = F.when(cond, F.lit(rule_status))
            reason = F.when(cond, F.lit(rule_reason))
        else:
            status = status.when(cond, F.lit(rule_status))
            reason = reason.when(cond, F.lit(rule_reason))
    assert status is not None and reason is not None
    return status.otherwise(F.lit(OK)), reason.otherwise(F.lit(None).cast("string"))


@dataclass(frozen=True)
class Ingested:
    """Tagged input of one reader.

    ``tagged`` holds the source columns, the typed output columns, the
    status and the reason.  ``columns`` names the typed output and
    ``source_columns`` the raw input columns kept for quarantine.
    """

    tagged: DataFrame
    columns: tuple[str, ...]
    source_columns: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The accepted rows, typed."""
        return self.tagged.filter(F.col(STATUS) == OK).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        """The rejected raw rows with the reason for each."""
        return self.tagged.filter(F.col(STATUS) == REJECT).select(*self.source_columns, REASON)

    @property
    def dropped(self) -> DataFrame:
        """Rows the format says to skip, with the reason."""
        return self.tagged.filter(F.col(STATUS) == DROP).select(*self.source_columns, REASON)

    def strict_rows(self) -> DataFrame:
        """Accepted rows, failing the job at the first rejected row.

        This is the behaviour of a parser that throws on a malformed record.
        """
        checked = self.tagged.withColumn(
            STATUS,
            F.when(
                F.col(STATUS) == REJECT,
                F.raise_error(F.concat(F.lit("rejected record: "), F.col(REASON))),
            ).otherwise(F.col(STATUS)),
        )
        return checked.filter(F.col(STATUS) == OK).select(*self.columns)

    def status_counts(self) -> DataFrame:
        """One row per (status, reason) with its row count; a small aggregate."""
        return self.tagged.groupBy(STATUS, REASON).agg(F.count(F.lit(1)).alias("n")).withColumnRenamed(
            STATUS, "status"
        )

    def reject_counts(self) -> dict[str, int]:
        """Rejected rows per reason, computed with one aggregation job."""
        rows = self.tagged.filter(F.col(STATUS) == REJECT).groupBy(REASON).count().collect()
        return {r[REASON]: int(r["count"]) for r in rows}

    def observed_rows(self, name: str) -> tuple[DataFrame, Observation]:
        """Accepted rows that also count every status while they are read.

        The counts come from the same scan as the rows, with no extra job;
        read them with ``observation.get`` after the first DataFrame action on
        the rows.  Consumers that turn the rows into an RDD (ALS training, for
        one) do not fill the observation; use ``reject_counts`` there.
        """
        observation = Observation(name)
        counted = self.tagged.observe(
            observation,
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(F.col(STATUS) == OK, 1)).alias("rows_accepted"),
            F.count(F.when(F.col(STATUS) == DROP, 1)).alias("rows_dropped"),
            F.count(F.when(F.col(STATUS) == REJECT, 1)).alias("rows_rejected"),
        )
        return counted.filter(F.col(STATUS) == OK).select(*self.columns), observation


def tag(
    raw: DataFrame,
    outputs: dict[str, Column],
    rules: list[tuple[Column, str, str]],
    source_columns: tuple[str, ...] | None = None,
) -> Ingested:
    """Tag ``raw`` with typed output columns and a status from ``rules``.

    ``source_columns`` names the raw columns kept for quarantine (default: all);
    other columns of ``raw`` are helpers that are not carried.
    """
    status, reason = classify(*rules)
    source_columns = tuple(raw.columns) if source_columns is None else tuple(source_columns)
    # An output that reuses a source column's name (such as a line id) replaces it.
    tagged = raw.select(
        *[F.col(c) for c in source_columns if c not in outputs],
        *[expr.alias(name) for name, expr in outputs.items()],
        status.alias(STATUS),
        reason.alias(REASON),
    )
    return Ingested(tagged, tuple(outputs), source_columns)
