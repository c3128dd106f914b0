"""Data-quality checks.  Each returns the violating rows; no rows means pass.

Row-level predicates are fused into single passes where several run over one
table (``audit_table``); key checks are one aggregation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.schemas import MEASURES


def check_not_null(df: DataFrame, id_cols: list[str], required: list[str],
                   exempt: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, required column) holding NULL where not allowed: id columns + column_name.

    ``exempt`` maps a column to a condition under which NULL is allowed.
    """
    exempt = exempt or {}
    entries = []
    for c in required:
        bad = F.col(c).isNull()
        if c in exempt:
            bad = bad & ~F.coalesce(exempt[c], F.lit(False))
        entries.append(F.when(bad, F.lit(c)))
    return (df.select(*id_cols, F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())).alias("column_name")))


def check_unique(df: DataFrame, key: list[str], count_name: str = "occurrences") -> DataFrame:
    """Keys occurring more than once, with their count."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_accepted_values(df: DataFrame, col: str, values: list, out_cols: list[str]) -> DataFrame:
    """Rows whose value lies outside the accepted set; NULL is not a violation."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).select(*out_cols)


def check_range(df: DataFrame, col: str, lo, hi, out_cols: list[str], where: Column | None = None) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL is not a violation."""
    bad = F.col(col).isNotNull() & ~F.col(col).between(lo, hi)
    if where is not None:
        bad = bad & where
    return df.where(bad).select(*out_cols)


def candle_predicates() -> dict[str, Column]:
    """Named price and size invariants of a candle."""
    return {
        "high_ge_low": F.col("high") >= F.col("low"),
        "high_ge_open": F.col("high") >= F.col("open"),
        "high_ge_close": F.col("high") >= F.col("close"),
        "low_le_open": F.col("low") <= F.col("open"),
        "low_le_close": F.col("low") <= F.col("close"),
        "open_positive": F.col("open") > 0,
        "close_positive": F.col("close") > 0,
        "volume_nonneg": F.col("volume") >= 0,
        "trades_nonneg": F.col("trades") >= 0,
    }


def check_expression(df: DataFrame, predicates: dict[str, Column], id_cols: list[str]) -> DataFrame:
    """One row per (row, violated predicate); a NULL predicate is not violated."""
    hits = [F.when(~F.coalesce(p, F.lit(True)), F.lit(name)) for name, p in predicates.items()]
    return df.select(*id_cols, F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())).alias("predicate"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str, id_cols: list[str]) -> DataFrame:
    """Child rows whose non-NULL key has no parent row, tagged with the column name."""
    keys = parent.select(F.col(field).alias(col)).distinct()
    return (child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
            .select(*id_cols, F.lit(col).alias("column_name")))


def check_complete_days(fact: DataFrame, minutes_per_day: int = 1440) -> DataFrame:
    """Symbol-days before the newest date_key whose minute count is not a full day."""
    newest = fact.agg(F.max("date_key")).scalar()
    return (fact.where(F.col("date_key") < newest).groupBy("symbol", "date_key")
            .agg(F.count(F.lit(1)).alias("minutes_present"))
            .where(F.col("minutes_present") != minutes_per_day)
            .select("symbol", "date_key", "minutes_present",
                    (F.lit(minutes_per_day) - F.col("minutes_present")).cast("bigint").alias("minutes_missing")))


def check_fact_covers_raw(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """One row (raw_rows, fact_rows, rows_lost) when the fact does not hold every raw row.

    Both counts come from one pass over the union of the two tables.
    """
    tagged = (raw.select(F.lit(True).alias("_raw"))
              .unionByName(fact.select(F.lit(False).alias("_raw"))))
    counts = tagged.agg(F.count_if(F.col("_raw")).alias("raw_rows"), F.count_if(~F.col("_raw")).alias("fact_rows"))
    return (counts.where(F.col("raw_rows") != F.col("fact_rows"))
            .select("raw_rows", "fact_rows", (F.col("raw_rows") - F.col("fact_rows")).alias("rows_lost")))


def check_minute_in_one_date(fact: DataFrame) -> DataFrame:
    """Symbol-minutes the fact assigns to more than one date."""
    return (fact.groupBy("symbol", "minute").agg(F.countDistinct("date_key").alias("date_keys"))
            .where(F.col("date_keys") > 1))


def check_one_current_version(dim: DataFrame) -> DataFrame:
    """Symbols with more than one open version."""
    return (dim.where(F.col("is_current")).groupBy("symbol").agg(F.count(F.lit(1)).alias("current_versions"))
            .where(F.col("current_versions") > 1))


def audit_table(raw: DataFrame, not_null: list[str] | None = None, key: list[str] | None = None,
                predicates: dict[str, Column] | None = None) -> DataFrame:
    """Violations per check of a raw candle table: (check_name, violations, passed).

    All row checks run in one aggregation pass; the key check is one more
    aggregation.  Publish the table only when every row has ``passed``.
    """
    not_null = not_null or ["symbol", "minute", "dt"] + MEASURES + ["trades"]
    key = key or ["symbol", "minute"]
    predicates = predicates or candle_predicates()
    names = [f"not_null_{c}" for c in not_null] + list(predicates)
    row_checks = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in not_null]
    row_checks += [F.count_if(~F.coalesce(p, F.lit(True))).alias(name) for name, p in predicates.items()]
    fused = raw.agg(*row_checks)
    unique_name = "unique_" + "_".join(key)
    dupes = check_unique(raw, key).agg(F.count(F.lit(1)).alias(unique_name))
    wide = fused.unionByName(dupes, allowMissingColumns=True)
    collapsed = wide.agg(*[F.max(F.col(n)).alias(n) for n in names + [unique_name]])
    ordered = names[:len(not_null)] + [unique_name] + names[len(not_null):]
    stacked = collapsed.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations"))
        for n in ordered])).alias("c"))
    return stacked.select("c.check_name", "c.violations", (F.col("c.violations") == 0).alias("passed"))


def all_passed(report: DataFrame, flag: str = "passed") -> bool:
    """True when every row of a check report passed (an action on a small report)."""
    return report.where(~F.col(flag)).limit(1).count() == 0


def violations_row(name: str, violations: DataFrame, name_col: str = "test_name") -> DataFrame:
    """A one-row report (name, violations, passed) for a check's output."""
    n = violations.agg(F.count(F.lit(1)).alias("violations"))
    return n.select(F.lit(name).alias(name_col), "violations", (F.col("violations") == 0).alias("passed"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def symbol_day_quality(summary: DataFrame, candles: DataFrame, raw: DataFrame,
                       predicates: dict[str, Column]) -> DataFrame:
    """Per summarised symbol-day: missing minutes, repeated minutes and candles breaking an invariant.

    ``candles`` are the day-clipped candles of the distinct landed pages;
    repeated minutes are the minutes that occur more than once within the
    newest fetch of the day (the fetch the clean candles come from).  Broken
    candles are raw candles violating at least one of ``predicates``.  Each
    part is an aggregate per (symbol, dt) with map-side combine, so a hot
    symbol-day costs one partial row per task; the parts are joined to the
    summary's cells on (symbol, dt).
    """
    newest = candles.groupBy("symbol", "dt").agg(F.max("fetched_at").alias("fetched_at"))
    repeated = (candles.join(newest, ["symbol", "dt", "fetched_at"], "left_semi")
                .groupBy("symbol", "dt", "minute").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .groupBy("symbol", "dt").agg(F.count(F.lit(1)).alias("repeated_minutes")))
    holds = reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(True)) for p in predicates.values()])
    broken = raw.where(~holds).groupBy("symbol", "dt").agg(F.count(F.lit(1)).alias("broken_candles"))
    cells = (summary.select("symbol", "dt", "rows", "expected",
                            F.greatest(F.col("expected") - F.col("rows"), F.lit(0)).cast("bigint")
                            .alias("missing_minutes"))
             .join(repeated, ["symbol", "dt"], "left")
             .join(broken, ["symbol", "dt"], "left"))
    rep = F.coalesce(F.col("repeated_minutes"), F.lit(0)).cast("bigint")
    brk = F.coalesce(F.col("broken_candles"), F.lit(0)).cast("bigint")
    return cells.select("symbol", "dt", "rows", "expected", "missing_minutes",
                        rep.alias("repeated_minutes"), brk.alias("broken_candles"),
                        ((F.col("missing_minutes") == 0) & (rep == 0) & (brk == 0)).alias("passed"))
