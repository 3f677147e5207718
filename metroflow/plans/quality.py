"""Data-quality reports over the stored fact and the landed raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.dates import utc_date
from metroflow.operators.dedupe import duplicate_keys
from metroflow.plans.common import total


def duplicate_key_report(fact: DataFrame) -> DataFrame:
    """Keys stored more than once: how many rows, count versions and files."""
    return duplicate_keys(fact)


def late_delivery_report(fact: DataFrame) -> DataFrame:
    """Per delivery (source_file, loaded_at): rows, data month, days late, and whether it is a resend."""
    deliveries = fact.groupBy("source_file", "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.min("service_date").alias("first_date")
    )
    first_load = deliveries.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    data_month = F.trunc("first_date", "month")
    return deliveries.join(first_load, "source_file").select(
        "source_file",
        "loaded_at",
        "rows",
        data_month.alias("data_month"),
        F.datediff(utc_date("loaded_at"), F.add_months(data_month, 1)).alias("delay_days"),
        (F.col("loaded_at") > F.col("first_loaded_at")).alias("is_resend"),
    )


def delivery_revision_diff(fact: DataFrame) -> DataFrame:
    """Cells a resend revised: for each file delivered more than once, latest vs previous delivery.

    Per key present in both deliveries (first row per key within each
    delivery), one row per hour slot whose value differs (NULL-safe), with
    the previous and the latest value.
    """
    from metroflow.operators.dedupe import first_row_order
    from metroflow.schema import KEY, SLOT_HOURS, SLOTS

    deliveries = fact.select("source_file", "loaded_at").distinct()
    order = Window.partitionBy("source_file").orderBy(F.desc("loaded_at"))
    last_two = deliveries.withColumn("age", F.row_number().over(order)).where(F.col("age") <= 2)
    resent = last_two.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 2)
    picked = last_two.join(resent.select("source_file"), "source_file")
    rows = fact.join(picked, ["source_file", "loaded_at"])
    first = rows.groupBy("source_file", "loaded_at", "age", *KEY).agg(F.min(first_row_order()).alias("f"))
    new = first.where(F.col("age") == 1).select(
        "source_file", *KEY, F.col("loaded_at").alias("latest_loaded_at"),
        *[F.col(f"f.{s}.v").alias(f"n_{s}") for s in SLOTS])
    old = first.where(F.col("age") == 2).select(
        F.col("source_file").alias("o_file"), *[F.col(k).alias(f"o_{k}") for k in KEY],
        F.col("loaded_at").alias("previous_loaded_at"), *[F.col(f"f.{s}.v").alias(f"o_{s}") for s in SLOTS])
    cond = (F.col("source_file") == F.col("o_file")) & F.col("service_date").eqNullSafe(F.col("o_service_date"))
    for k in KEY[1:]:
        cond = cond & F.col(k).eqNullSafe(F.col(f"o_{k}"))
    both = new.join(old, cond)
    cells = F.inline(F.array(*[
        F.struct(F.lit(h).alias("slot"), F.col(f"o_{s}").alias("old_riders"), F.col(f"n_{s}").alias("new_riders"))
        for h, s in zip(SLOT_HOURS, SLOTS)]))
    return both.select("source_file", "previous_loaded_at", "latest_loaded_at", *KEY, cells).where(
        ~F.col("old_riders").eqNullSafe(F.col("new_riders")))


def resent_file_groups(lines: DataFrame) -> DataFrame:
    """Files whose whole content equals another file's: group representative, size, first arrival.

    Each file gets an order-sensitive 128-bit content signature (two XORs of
    per-line hashes that include the line number) plus its line count and
    length; files sharing a signature are then confirmed line by line
    against the group's first file, so the grouping is exact.  Nothing ever
    gathers a whole file in one place.
    """
    sig = lines.groupBy("source_file").agg(
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("content"))).alias("h2"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line")).alias("n_chars"),
        F.min("arrived_at").alias("arrived_at"),
    )
    sig_key = ["h1", "h2", "n_lines", "n_chars"]
    groups = sig.groupBy(*sig_key).agg(F.min("source_file").alias("group_first"), F.count(F.lit(1)).alias("size"))
    members = sig.join(groups.where(F.col("size") >= 2), sig_key).select(
        "source_file", "group_first", "n_lines", "arrived_at")
    # Exact confirmation: every line equals the same-numbered line of the group's first file.
    leaders = members.select("group_first").distinct()
    rep_lines = lines.select(F.col("source_file").alias("group_first"), "line_no", F.col("line").alias("rep_line")).join(
        leaders, "group_first", "left_semi")
    member_lines = lines.join(members.select("source_file", "group_first"), "source_file")
    mismatched = (
        member_lines.join(rep_lines, ["group_first", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("rep_line")))
        .select("source_file").distinct()
    )
    confirmed = members.join(mismatched, "source_file", "left_anti")
    stats = confirmed.groupBy("group_first").agg(
        F.count(F.lit(1)).cast("int").alias("group_size"), F.min("arrived_at").alias("first_arrival")
    )
    return confirmed.join(stats, "group_first").where(F.col("group_size") >= 2).select(
        "source_file", "group_first", "group_size", "first_arrival"
    )


def reload_impact(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """What reloading the batch's years would do to each of their months: ``replaced``, ``lost`` or ``new``.

    Rows and riders of both sides are counted per month, whatever the
    direction.  Nothing is written.
    """
    def monthly(rows: DataFrame, side: str) -> DataFrame:
        return rows.where("service_date is not null").groupBy(F.trunc("service_date", "month").alias("month")).agg(
            F.count("*").alias(f"{side}_rows"), F.sum(total()).alias(f"{side}_riders"))

    counts = ["stored_rows", "batch_rows", "stored_riders", "batch_riders"]
    months = monthly(fact, "stored").join(monthly(batch, "batch"), "month", "full_outer").fillna(0, counts)
    reloaded = F.sum("batch_rows").over(Window.partitionBy(F.year("month"))) > 0
    effect = F.when(F.col("batch_rows") == 0, "lost").when(F.col("stored_rows") == 0, "new").otherwise("replaced")
    return months.withColumn("reloaded", reloaded).where("reloaded").select("month", *counts, effect.alias("effect"))
