"""Data-quality checks. Each returns a DataFrame: violating rows or a graded summary.

Row checks on one table are computed in a single aggregate pass; relationship checks are
anti joins on the key; nothing is collected except where a job must decide whether to go
on (a contract breach or an error-level failure).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECK_COLUMNS = ["check_name", "failures", "status"]


class ContractError(ValueError):
    """A table breaks its published contract and must not be published."""


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, columns: list[str] | str) -> DataFrame:
    """Non-NULL values (or value tuples) that occur more than once, with their counts."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    nn = df
    for c in cols:
        nn = nn.where(F.col(c).isNotNull())
    return nn.groupBy(*cols).count().where("count > 1")


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field`` (exact text)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["_parent_key"], "left_anti"
    )


def _status(failures: Column, fail_level: str = "error") -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit(fail_level))


def key_checks(df: DataFrame, not_null_cols: list[str], unique_cols: list[str]) -> DataFrame:
    """One row per check: ``not_null_<c>`` counts NULL rows, ``unique_<c>`` repeated values.

    The NULL counts come from one aggregate over the table; each uniqueness count is one
    grouped count. Every check yields a row, also over an empty table.
    """
    spark = df.sparkSession
    parts = []
    if not_null_cols:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null_cols])
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(F.lit(f"not_null_{c}").alias("check_name"), F.col(c).cast("long").alias("failures"))
                            for c in not_null_cols
                        ]
                    )
                )
            )
        )
    for c in unique_cols:
        parts.append(
            unique(df, c).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(f"unique_{c}").alias("check_name"), F.col("failures").cast("long")
            )
        )
    out = parts[0] if parts else spark.createDataFrame([], "check_name string, failures bigint")
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "failures", _status(F.col("failures")).alias("status"))


def orphan_rate(child: DataFrame, column: str, parent: DataFrame, field: str, error_pct: float = 5.0) -> DataFrame:
    """One row: ``total``, ``orphans``, ``orphan_pct``; any orphan warns, over ``error_pct`` errs."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    j = child.select(F.col(column).alias("_child_key")).join(
        keys, F.col("_child_key") == F.col("_parent_key"), "left"
    )
    agg = j.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_child_key").isNotNull() & F.col("_parent_key").isNull()).alias("orphans"),
    )
    pct = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(F.col("orphans") * 100.0 / F.col("total"))
    return agg.select(
        F.col("total").cast("long"), F.col("orphans").cast("long"), pct.alias("orphan_pct")
    ).withColumn(
        "status",
        F.when(F.col("orphans") == 0, "pass").when(F.col("orphan_pct") > error_pct, "error").otherwise("warn"),
    )


def shortest_decimal(c: Column) -> Column:
    """A double in shortest decimal form with at least one decimal: 25.0, 12.35."""
    text = c.cast("string")
    return F.when(text.contains(".") | text.contains("E") | text.contains("N") | text.contains("I"), text).otherwise(
        F.concat(text, F.lit(".0"))
    )


def max_pct_failing(df: DataFrame, column: str, value, threshold_pct) -> DataFrame:
    """One row when the share of rows equal to ``value`` exceeds ``threshold_pct``, else none.

    The percentage is rounded to two decimals (half away from zero) before the strict
    comparison; NULLs count only in the total; an empty table yields no row.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(column) == F.lit(value)).alias("failing"),
    )
    pct = F.round(F.try_divide(F.col("failing") * 100.0, F.col("total")), 2)
    out = agg.select(
        F.col("total").cast("long"),
        F.col("failing").cast("long"),
        pct.alias("failing_pct"),
        F.lit(threshold_pct).alias("threshold_pct"),
    )
    out = out.where(F.col("failing_pct") > F.lit(threshold_pct))
    return out.withColumn(
        "failure_reason",
        F.concat(
            F.lit("Failing pct "), shortest_decimal(F.col("failing_pct")), F.lit("% exceeds threshold "),
            F.col("threshold_pct").cast("string"), F.lit("%"),
        ),
    )


def contract_violations(df: DataFrame, schema: StructType, primary_key: str) -> DataFrame:
    """Violations of a published contract: columns by name and type, NOT NULL and unique key.

    Column checks come from the schema alone; key checks are one pass over the table.
    """
    spark = df.sparkSession
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    rows = [("missing_column", n) for n in want if n not in have]
    rows += [("extra_column", n) for n in have if n not in want]
    rows += [("wrong_type", n) for n in want if n in have and have[n] != want[n]]
    schema_part = spark.createDataFrame(rows, "kind string, detail string")
    if primary_key not in have:
        return schema_part
    nulls = not_null(df, primary_key).select(F.lit("null_key").alias("kind"), F.lit(None).cast("string").alias("detail"))
    dups = unique(df, primary_key).select(F.lit("duplicate_key").alias("kind"), F.col(primary_key).cast("string").alias("detail"))
    return schema_part.unionByName(nulls).unionByName(dups)


def enforce_contract(df: DataFrame, schema: StructType, primary_key: str) -> DataFrame:
    """Return ``df`` when it meets its contract; raise :class:`ContractError` otherwise."""
    bad = contract_violations(df, schema, primary_key).limit(10).collect()
    if bad:
        raise ContractError(f"contract broken: {[tuple(r) for r in bad]}")
    return df


def source_freshness(latest: DataFrame, now, limits: dict[str, tuple[int, int]]) -> DataFrame:
    """Grade the age of each source's newest stamp against (warn, error) limits in hours.

    ``latest`` has ``source`` and ``max_loaded_at``. No stamp is an error.
    """
    t = F.lit(now).cast("timestamp")
    warn = F.col("source")
    error_h = F.lit(None).cast("int")
    warn_h = F.lit(None).cast("int")
    for name, (w, e) in limits.items():
        warn_h = F.when(warn == name, F.lit(w)).otherwise(warn_h)
        error_h = F.when(warn == name, F.lit(e)).otherwise(error_h)
    age = (t - F.col("max_loaded_at")).cast("interval day to second")
    secs = F.unix_micros(t) - F.unix_micros(F.col("max_loaded_at"))
    return latest.select(
        "source",
        "max_loaded_at",
        age.alias("age"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(secs > error_h.cast("long") * 3600 * 1000000, "error")
        .when(secs > warn_h.cast("long") * 3600 * 1000000, "warn")
        .otherwise("pass")
        .alias("status"),
    )
