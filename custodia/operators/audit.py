"""Data-quality report on the stored tables.

The store's key, uniqueness, reference, not-null and width rules, each
reported with the number of offending rows (zero counts included).  Per
table, the not-null and width rules share one scan; each uniqueness rule
is one partially aggregated ``groupBy``; each reference rule one anti join.
NULL values break only not-null rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column widths of the store (characters).
WIDTHS = {
    "booking": {"jail_id": ("max", 9)},
    "arrests": {"agency": ("max", 256), "location": ("max", 256)},
    "inmates": {
        "name": ("max", 256),
        "occupation": ("max", 256),
        "eye_color": ("exact", 3),
        "hair_color": ("exact", 3),
        "race": ("exact", 1),
        "sex": ("exact", 1),
    },
    "charges": {},
}
CHILDREN = ("arrests", "inmates", "charges")


def _repeated_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-null ``column`` value occurs more than once."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(f"{column}_unique"))


def _rules(table: str, counts: DataFrame) -> DataFrame:
    """One row per column of a single row of violation counts."""
    rules = [F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("bigint").alias("violations")) for rule in counts.columns]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*rules)))


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    booking_ids = tables["booking"].where(F.col("id").isNotNull()).select(F.col("id").alias("booking_id"))
    for name in ("booking", *CHILDREN):
        df = tables[name]
        checks = {"id_not_null": F.count_if(F.col("id").isNull())}
        if name == "charges":
            checks["recorded_not_null"] = F.count_if(F.col("recorded").isNull())
        for column, (kind, width) in WIDTHS[name].items():
            length = F.length(column)
            checks[f"{column}_length"] = F.count_if(length > width if kind == "max" else length != width)
        scan = df.agg(*[expr.alias(rule) for rule, expr in checks.items()])
        parts.append(_rules(name, scan))
        parts.append(_rules(name, _repeated_rows(df, "id")))
        if name == "booking":
            parts.append(_rules(name, _repeated_rows(df, "jail_id")))
        else:
            parts.append(_rules(name, _repeated_rows(df, "booking_id")))
            orphans = df.where(F.col("booking_id").isNotNull()).join(booking_ids, "booking_id", "left_anti")
            parts.append(_rules(name, orphans.agg(F.count(F.lit(1)).alias("booking_id_exists"))))
    return reduce(DataFrame.unionByName, parts)


def _sql_rules() -> list[str]:
    out = []

    def repeated(table, column):
        return (
            f"SELECT '{table}' AS table_name, '{column}_unique' AS rule, "
            f"CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {column}, COUNT(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"
        )

    for name in ("booking", *CHILDREN):
        out.append(f"SELECT '{name}', 'id_not_null', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM {name}")
        out.append(repeated(name, "id"))
        for column, (kind, width) in WIDTHS[name].items():
            cond = f"length({column}) > {width}" if kind == "max" else f"length({column}) <> {width}"
            out.append(f"SELECT '{name}', '{column}_length', CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) FROM {name}")
        if name == "booking":
            out.append(repeated(name, "jail_id"))
        else:
            out.append(repeated(name, "booking_id"))
            out.append(
                f"SELECT '{name}', 'booking_id_exists', CAST(COUNT(*) AS BIGINT) FROM {name} c "
                f"WHERE c.booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booking b WHERE b.id = c.booking_id)"
            )
    out.append("SELECT 'charges', 'recorded_not_null', CAST(COUNT(*) FILTER (WHERE recorded IS NULL) AS BIGINT) FROM charges")
    return out


AUDIT_CONSTRAINTS_SQL = "\nUNION ALL\n".join(_sql_rules())
