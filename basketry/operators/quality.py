"""Data quality: the nine published checks, a full key audit, and row quarantine.

Checks report and never repair. Four reusable rules cover them all - not-null, unique,
foreign key and value range. Reports over several checks scan each table once: every row
gives its keys as (kind of key, value, column) marks, which are counted per value over all
tables at once. A value's counts then show whether it repeats and whether it has a parent.
Counting starts before rows are moved, so a hot key costs one row a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry import schema as S
from basketry.operators.skew import hot_keys, spread_join

CHECK_NAMES = {
    "null_order_user": "NULL user_id in orders",
    "null_item_product": "NULL product_id in order_items",
    "duplicate_orders": "Duplicate order_id",
    "duplicate_users": "Duplicate user_id",
    "orphan_orders": "Orphan orders (no user)",
    "orphan_items": "Orphan order_items (no order)",
    "orphan_reviews": "Orphan reviews (no order)",
    "negative_item_total": "Negative item_total",
    "rating_range": "Rating out of range (reviews)",
}
REPORT_ORDER = tuple(CHECK_NAMES)


# Rules as column expressions --------------------------------------------------------

def null_count(col: str):
    return F.count_if(F.col(col).isNull()).cast("long")


def surplus_count(col: str):
    """Rows beyond one per non-NULL key value; every NULL-key row counts."""
    return (F.count(F.lit(1)) - F.count_distinct(col)).cast("long")


def below_count(col: str, bound):
    return F.count_if(F.col(col) < F.lit(bound)).cast("long")


def outside_count(col: str, lo, hi):
    """Rows outside [lo, hi]; NULL passes."""
    return F.count_if((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi))).cast("long")


def unmatched_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                   with_null: bool = False) -> DataFrame:
    """Distinct ``fk`` values of ``child`` found in no ``parent.pk``, with ``rows``: how many
    child rows carry each. NULL is among them only when ``with_null``."""
    known = child if with_null else child.where(F.col(fk).isNotNull())
    keys = known.groupBy(F.col(fk).alias("_key")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pk).alias("_key"))
    return keys.join(parents, "_key", "left_anti")


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                 null_is_orphan: bool = True) -> DataFrame:
    """One row, violations: child rows whose ``fk`` matches no parent (NULL included when
    ``null_is_orphan``)."""
    return unmatched_keys(child, fk, parent, pk, with_null=null_is_orphan).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))


def _check(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(CHECK_NAMES[name]).alias("check_name"),
                     F.col("violations").cast("long").alias("violations"))


# The nine checks, one row each ------------------------------------------------------

def dq_null_order_user(orders):
    return _check(orders.agg(null_count("user_id").alias("violations")), "null_order_user")


def dq_null_item_product(order_items):
    return _check(order_items.agg(null_count("product_id").alias("violations")),
                  "null_item_product")


def dq_duplicate_orders(orders):
    return _check(orders.agg(surplus_count("order_id").alias("violations")), "duplicate_orders")


def dq_duplicate_users(users):
    return _check(users.agg(surplus_count("user_id").alias("violations")), "duplicate_users")


def dq_orphan_orders(orders, users):
    return _check(orphan_count(orders, "user_id", users, "user_id"), "orphan_orders")


def dq_orphan_items(order_items, orders):
    return _check(orphan_count(order_items, "order_id", orders, "order_id"), "orphan_items")


def dq_orphan_reviews(reviews, orders):
    return _check(orphan_count(reviews, "order_id", orders, "order_id"), "orphan_reviews")


def dq_negative_item_total(order_items):
    return _check(order_items.agg(below_count("item_total", 0).alias("violations")),
                  "negative_item_total")


def dq_rating_range(reviews):
    return _check(reviews.agg(outside_count("rating", 1, 5).alias("violations")),
                  "rating_range")


# Counting keys over all tables -------------------------------------------------------

class KeyCounts:
    """Rows per value of several columns that hold the same kinds of key.

    ``columns`` names each kind's columns as (table, column), the one with the parents first.
    ``rules`` names conditions on a table's rows that are counted on the way.
    """

    def __init__(self, tables: dict[str, DataFrame], columns: dict[str, list[tuple[str, str]]],
                 rules: dict[str, tuple[str, Column]] | None = None):
        self.columns = columns
        kinds = {tables[t].schema[c].dataType.simpleString() for own in columns.values() for t, c in own}
        kind_of_value = kinds.pop() if len(kinds) == 1 else "string"
        places = {place: (kind, i) for kind, own in columns.items() for i, place in enumerate(own)}
        self.kinds = {kind: i for i, kind in enumerate([*columns, *(rules or {})])}

        def mark(kind: str, place: int, value: Column) -> Column:
            return F.struct(F.lit(self.kinds[kind]).alias("kind"), F.lit(place).alias("place"),
                            value.cast(kind_of_value).alias("value"))

        marked = []
        for table, df in tables.items():
            own = [mark(*place, F.col(c)) for (t, c), place in places.items() if t == table]
            own += [F.when(broken, mark(name, 0, F.lit(None)))
                    for name, (t, broken) in (rules or {}).items() if t == table]
            marked.append(df.select(F.explode(F.array(*own)).alias("m")).where("m is not null").select("m.*"))
        places_used = range(max(map(len, columns.values())))
        counts = reduce(DataFrame.unionByName, marked).groupBy("kind", "value").agg(
            *[F.count_if(F.col("place") == i).alias(f"n{i}") for i in places_used])
        missing, no_parent = F.col("value").isNull(), F.col("value").isNotNull() & (F.col("n0") == 0)
        per_kind = counts.groupBy("kind").agg(
            F.count_if(~missing & (F.col("n0") > 0)).alias("values"),
            *[F.sum(f"n{i}").alias(f"rows{i}") for i in places_used],
            *[F.sum(F.when(missing, F.col(f"n{i}"))).alias(f"nulls{i}") for i in places_used],
            *[F.sum(F.when(no_parent, F.col(f"n{i}"))).alias(f"orphans{i}") for i in places_used])
        # A handful of rows, one for each kind, becomes a single one.
        self.figures = per_kind.agg(F.map_from_entries(F.collect_list(
            F.struct("kind", F.struct(*per_kind.columns[1:])))).alias("figures"))

    def _figure(self, kind: str, name: str) -> Column:
        return F.coalesce(F.try_element_at("figures", F.lit(self.kinds[kind]))[name], F.lit(0)).cast("long")

    def nulls(self, kind: str, place: int) -> Column:
        return self._figure(kind, f"nulls{place}")

    def surplus(self, kind: str) -> Column:
        """Parent rows beyond one per value; every row without a value counts."""
        return self._figure(kind, "rows0") - self._figure(kind, "values")

    def orphans(self, kind: str, place: int, with_null: bool) -> Column:
        """Rows whose value no parent has."""
        unmatched = self._figure(kind, f"orphans{place}")
        return unmatched + self.nulls(kind, place) if with_null else unmatched

    def broken(self, rule: str) -> Column:
        return self._figure(rule, "rows0")

    def report(self, rows: list[tuple[dict[str, str], Column]]) -> DataFrame:
        """One row for each entry: its labels, and its figure as ``violations``."""
        return self.figures.select(F.inline(F.array(*[
            F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], figure.alias("violations"))
            for labels, figure in rows])))


def quality_report(users: DataFrame, orders: DataFrame, order_items: DataFrame,
                   reviews: DataFrame) -> DataFrame:
    """All nine checks: check_name, violations, status ('OK' or 'WARN: <n>')."""
    counts = KeyCounts(
        {"users": users, "orders": orders, "order_items": order_items, "reviews": reviews},
        {"user": [("users", "user_id"), ("orders", "user_id")],
         "order": [("orders", "order_id"), ("order_items", "order_id"), ("reviews", "order_id")]},
        {"null_item_product": ("order_items", F.col("product_id").isNull()),
         "negative_item_total": ("order_items", F.col("item_total") < 0),
         "rating_range": ("reviews", (F.col("rating") < 1) | (F.col("rating") > 5))})
    figures = {
        "null_order_user": counts.nulls("user", 1),
        "null_item_product": counts.broken("null_item_product"),
        "duplicate_orders": counts.surplus("order"),
        "duplicate_users": counts.surplus("user"),
        "orphan_orders": counts.orphans("user", 1, with_null=True),
        "orphan_items": counts.orphans("order", 1, with_null=True),
        "orphan_reviews": counts.orphans("order", 2, with_null=True),
        "negative_item_total": counts.broken("negative_item_total"),
        "rating_range": counts.broken("rating_range"),
    }
    report = counts.report([({"check_name": CHECK_NAMES[name]}, figures[name]) for name in REPORT_ORDER])
    return report.withColumn("status", status(F.col("violations")))


def status(violations):
    """'OK' when there is no violation, else 'WARN: <count>'."""
    return F.when(violations == 0, F.lit("OK")).otherwise(
        F.concat(F.lit("WARN: "), violations.cast("string")))


# Key audit --------------------------------------------------------------------------

def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rule, violations for every declared key: 'not_null' and
    'unique' for the six primary keys, 'not_null' and 'orphan' (non-NULL values with no
    parent) for the nine foreign keys - 30 rows, zeros included."""
    kinds = {table: [(table, key)] for table, key in S.PRIMARY_KEYS.items()}
    for child, column, parent, _ in S.FOREIGN_KEYS:
        kinds[parent].append((child, column))
    counts = KeyCounts(tables, kinds)
    rows = []
    for kind, places in kinds.items():
        for i, (table, column) in enumerate(places):
            for rule, figure in (("not_null", counts.nulls(kind, i)),
                                 ("orphan", counts.orphans(kind, i, with_null=False)) if i else
                                 ("unique", counts.surplus(kind))):
                rows.append(({"table_name": table, "column_name": column, "rule": rule}, figure))
    return counts.report(rows)


# Quarantine -------------------------------------------------------------------------

# Value rules per table: (rule name, condition that breaks it). NULL passes.
VALUE_RULES = {
    "order_items": (("negative_item_total", lambda: F.col("item_total") < 0),),
    "reviews": (("rating_range", lambda: (F.col("rating") < 1) | (F.col("rating") > 5)),),
}


def flag_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """The rows of ``table`` with ``_rules``: the names of the rules each row breaks.

    Repeated keys and unmatched foreign keys are found as small key sets (one row per
    offending value) and joined back, so each row is judged without a self-join. Rows of a
    hot key, and those without one, are spread over several tasks.
    """
    df = tables[table]
    pk = S.PRIMARY_KEYS[table]
    repeated = (df.where(F.col(pk).isNotNull()).groupBy(pk)
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(pk, F.lit(True).alias("_dup")))
    flagged = spread_join(df, repeated, pk, "left", hot_keys(df, pk))
    rules = [F.when(F.col(pk).isNull(), F.lit("null_key")),
             F.when(F.col("_dup"), F.lit("duplicate_key"))]
    helper = ["_dup"]
    for i, (child, col, parent, ppk) in enumerate(S.FOREIGN_KEYS):
        if child != table:
            continue
        flag = f"_orphan{i}"
        bad = (unmatched_keys(df, col, tables[parent], ppk)
               .select(F.col("_key").alias(col), F.lit(True).alias(flag)))
        flagged = spread_join(flagged, bad, col, "left", hot_keys(df, col))
        rules.append(F.when(F.col(col).isNull() | F.col(flag), F.lit(f"orphan:{col}")))
        helper.append(flag)
    for name, cond in VALUE_RULES.get(table, ()):
        rules.append(F.when(cond(), F.lit(name)))
    return flagged.select(*df.columns, F.array_compact(F.array(*rules)).alias("_rules"))


def quarantine_rows(flagged: DataFrame, table: str) -> DataFrame:
    """table_name, row_id (the first column) and rule, one row per broken rule."""
    pk = S.PRIMARY_KEYS[table]
    return flagged.select(F.lit(table).alias("table_name"), F.col(pk).alias("row_id"),
                          F.explode("_rules").alias("rule"))


def clean_rows(flagged: DataFrame) -> DataFrame:
    """The rows breaking no rule, in their original columns."""
    return flagged.where(F.size("_rules") == 0).drop("_rules")


def quarantine_bad_rows(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split every table into clean and quarantined rows and write both below ``out_dir``:
    ``clean/<table>`` with the original columns and ``quarantine`` with table_name,
    row_id, rule. Returns the quarantine table as written.

    Each table's flags are written once to ``checked/<table>``, and both outputs are
    derived from that copy, so they agree even if a task is retried. ``out_dir`` must not
    exist yet: nothing already there is replaced.
    """
    for table in S.TABLE_NAMES:
        flag_rows(tables, table).write.parquet(f"{out_dir}/checked/{table}")
    spark = tables["orders"].sparkSession
    quarantined = []
    for table in S.TABLE_NAMES:
        checked = spark.read.parquet(f"{out_dir}/checked/{table}")
        clean_rows(checked).write.parquet(f"{out_dir}/clean/{table}")
        quarantined.append(quarantine_rows(checked, table))
    reduce(DataFrame.unionByName, quarantined).write.parquet(
        f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine")


def order_total_mismatch(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders whose stated total differs from the sum of their line totals.

    order_total sums total_amount over the order's rows (repeats included), line_total
    sums item_total over its lines (0 when none); difference is their gap. Orders with
    no stated total are reported with NULL difference. Both sides are rolled up per
    order before the join, so it is one-to-one.
    """
    stated = (orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.sum("total_amount").cast("decimal(38,2)").alias("order_total")))
    lines = (order_items.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum("item_total").cast("decimal(38,2)").alias("line_total")))
    joined = (stated.join(lines, "order_id", "left")
              .select("order_id", "order_total",
                      F.coalesce("line_total", F.lit(0).cast("decimal(38,2)")).alias("line_total")))
    diff = (F.col("order_total") - F.col("line_total")).cast("decimal(38,2)")
    return (joined.withColumn("difference", diff)
            .where(F.col("difference").isNull() | (F.col("difference") != 0)))


# Reference SQL (DuckDB, tables as views named web_<table>) for the checks; the tests
# compare the operators with it.
def _one_check_sql(name: str, expr: str) -> str:
    return f"SELECT '{CHECK_NAMES[name]}' AS check_name, CAST({expr} AS BIGINT) AS violations"


DQ_SQL = {
    "null_order_user": _one_check_sql(
        "null_order_user", "(SELECT count(*) FROM web_orders WHERE user_id IS NULL)"),
    "null_item_product": _one_check_sql(
        "null_item_product", "(SELECT count(*) FROM web_order_items WHERE product_id IS NULL)"),
    "duplicate_orders": _one_check_sql(
        "duplicate_orders", "(SELECT count(*) - count(DISTINCT order_id) FROM web_orders)"),
    "duplicate_users": _one_check_sql(
        "duplicate_users", "(SELECT count(*) - count(DISTINCT user_id) FROM web_users)"),
    "orphan_orders": _one_check_sql(
        "orphan_orders", "(SELECT count(*) FROM web_orders o LEFT JOIN (SELECT DISTINCT user_id "
        "FROM web_users) u ON o.user_id = u.user_id WHERE u.user_id IS NULL)"),
    "orphan_items": _one_check_sql(
        "orphan_items", "(SELECT count(*) FROM web_order_items i LEFT JOIN (SELECT DISTINCT "
        "order_id FROM web_orders) o ON i.order_id = o.order_id WHERE o.order_id IS NULL)"),
    "orphan_reviews": _one_check_sql(
        "orphan_reviews", "(SELECT count(*) FROM web_reviews r LEFT JOIN (SELECT DISTINCT "
        "order_id FROM web_orders) o ON r.order_id = o.order_id WHERE o.order_id IS NULL)"),
    "negative_item_total": _one_check_sql(
        "negative_item_total", "(SELECT count(*) FROM web_order_items WHERE item_total < 0)"),
    "rating_range": _one_check_sql(
        "rating_range", "(SELECT count(*) FROM web_reviews WHERE rating < 1 OR rating > 5)"),
}

DATA_QUALITY_REPORT_SQL = "SELECT check_name, violations, CASE WHEN violations = 0 THEN 'OK' " \
    "ELSE 'WARN: ' || CAST(violations AS VARCHAR) END AS status FROM (" + \
    " UNION ALL ".join(f"SELECT {i} AS pos, * FROM ({DQ_SQL[k]})" for i, k in enumerate(REPORT_ORDER)) + \
    ") ORDER BY pos"


def _audit_sql() -> str:
    parts = []
    for t in S.TABLE_NAMES:
        pk = S.PRIMARY_KEYS[t]
        parts.append(f"SELECT '{t}', '{pk}', 'not_null', count(*) FILTER (WHERE {pk} IS NULL) FROM web_{t}")
        parts.append(f"SELECT '{t}', '{pk}', 'unique', count(*) - count(DISTINCT {pk}) FROM web_{t}")
    for child, col, parent, ppk in S.FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', '{col}', 'not_null', count(*) FILTER (WHERE {col} IS NULL) "
                     f"FROM web_{child}")
        parts.append(f"SELECT '{child}', '{col}', 'orphan', count(*) FROM web_{child} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {ppk} FROM web_{parent} "
                     f"WHERE {ppk} IS NOT NULL)")
    body = " UNION ALL ".join(parts)
    return ("SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) "
            f"AS violations FROM (SELECT * FROM ({body}) AS x(col0, col1, col2, col3))")


CONSTRAINT_AUDIT_SQL = _audit_sql()


def _quarantine_sql() -> str:
    parts = []
    for t in S.TABLE_NAMES:
        pk = S.PRIMARY_KEYS[t]
        parts.append(f"SELECT '{t}', {pk}, 'null_key' FROM web_{t} WHERE {pk} IS NULL")
        parts.append(f"SELECT '{t}', {pk}, 'duplicate_key' FROM web_{t} WHERE {pk} IN "
                     f"(SELECT {pk} FROM web_{t} GROUP BY {pk} HAVING count(*) > 1)")
    for child, col, parent, ppk in S.FOREIGN_KEYS:
        cpk = S.PRIMARY_KEYS[child]
        parts.append(f"SELECT '{child}', {cpk}, 'orphan:{col}' FROM web_{child} WHERE {col} IS NULL "
                     f"OR {col} NOT IN (SELECT {ppk} FROM web_{parent} WHERE {ppk} IS NOT NULL)")
    parts.append("SELECT 'order_items', order_item_id, 'negative_item_total' FROM web_order_items "
                 "WHERE item_total < 0")
    parts.append("SELECT 'reviews', review_id, 'rating_range' FROM web_reviews "
                 "WHERE rating < 1 OR rating > 5")
    body = " UNION ALL ".join(parts)
    return ("SELECT col0 AS table_name, CAST(col1 AS BIGINT) AS row_id, col2 AS rule "
            f"FROM (SELECT * FROM ({body}) AS x(col0, col1, col2))")


QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()

ORDER_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT order_id, CAST(sum(total_amount) AS DECIMAL(38,2)) AS order_total FROM web_orders
           WHERE order_id IS NOT NULL GROUP BY order_id),
l AS (SELECT order_id, CAST(sum(item_total) AS DECIMAL(38,2)) AS line_total FROM web_order_items
      GROUP BY order_id)
SELECT s.order_id, s.order_total, CAST(coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(s.order_total - coalesce(l.line_total, 0) AS DECIMAL(38,2)) AS difference
FROM s LEFT JOIN l ON s.order_id = l.order_id
WHERE s.order_total IS NULL OR s.order_total <> coalesce(l.line_total, 0)
"""
