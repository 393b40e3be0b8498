"""Jobs that protect the people in the tables: what may be shared, masked or must be erased."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.functions.runtime import materialize
from twinlake.operators import release as R
from twinlake.operators.identifiers import identifying_sets
from twinlake.operators.masking import mask_people
from twinlake.plans.datasets import converted_synthetic, scan_synthetic_csv, work_dir
from twinlake.plans.lakehouse import CLAIM_FEED, CLAIMS, CLINIC, CLINIC_SNAPSHOTS, CLINIC_SYNTHETIC
from twinlake.sources.catalog import read_table, table_path
from twinlake.sources.text import convert_to_schema, write_csv

# A claim's number in a feed message, also in one whose JSON is cut off.
CLAIM_IN_MESSAGE = r'"claim_id"\s*:\s*(-?[0-9]+)(?![0-9.eE])'


def release_synthetic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The synthetic patients that may be shared: rows whose fields all have their types and
    that copy no real patient, under whatever record number. They are written as header CSV
    below ``out``, and the rows held back, with the reason, to a quarantine table beside it."""
    judged = materialize(R.with_reason(scan_synthetic_csv(spark, folder), read_table(spark, folder, CLINIC), ignore=("record_id",)))
    released = judged.where("reason is null").drop("invalid_columns", "reason")
    target = out or work_dir(spark, "release", fresh=True)
    write_csv(released, f"{target}/{CLINIC_SYNTHETIC}")
    judged.where("reason is not null").write.mode("overwrite").parquet(f"{target}/held_back")
    return released


def disclosure_risk(spark: SparkSession, folder: str, known=("age", "sex", "clinic_code"), secret: str = "risk_band") -> DataFrame:
    """What someone who knows a few facts about real patients could learn from the copy."""
    return R.disclosure_risk(read_table(spark, folder, CLINIC), converted_synthetic(spark, folder), known, secret, "record_id")


def mask_database(spark: SparkSession, folder: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Store copies of the patients, their snapshots and their claims in which nobody is named,
    but which still join, and return the masked claims.

    The same ``secret`` gives a person the same replacements in later runs. Without one, a
    random secret is used and forgotten. It is never stored.
    """
    secret = secret or secrets.token_hex(32)
    target = out or work_dir(spark, "masked", fresh=True)
    for table in (CLINIC, CLINIC_SNAPSHOTS, CLAIMS):
        mask_people(read_table(spark, folder, table), secret, numbers=("record_id", "patient_id"), names=("member_name",),
                    emails=("member_email",), emptied=("notes",)).write.parquet(table_path(target, table))
    return read_table(spark, target, CLAIMS)


def find_identifiers(spark: SparkSession, folder: str, max_size: int = 3, min_share: float = 0.5) -> DataFrame:
    """Which few facts are enough to recognise most patients."""
    people = read_table(spark, folder, CLINIC).dropDuplicates(["record_id"]).drop("record_id", "tags")
    return identifying_sets(people, people.columns, max_size, min_share)


def erase_patients(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store every table without the people who left the clinic, and count what went.

    They are the patients of earlier snapshots who aren't in the latest one. With them go their
    claims, the feed's messages about these claims, and synthetic rows that have their number or
    copy their facts. The tables given stay as they are; the new ones lie below ``out``.
    """
    target = out or work_dir(spark, "erased", fresh=True)
    tables = {t: read_table(spark, folder, t) for t in (CLINIC_SNAPSHOTS, CLINIC, CLAIMS, CLAIM_FEED, CLINIC_SYNTHETIC)}
    snapshots, patients, claims, feed, synthetic = tables.values()
    latest = snapshots.agg(F.max("snapshot_on")).first()[0]
    gone = materialize(snapshots.groupBy("record_id").agg(F.max("snapshot_on").alias("last"))
                       .where(F.col("last") < F.lit(latest)).select("record_id"))
    gone_patients = patients.join(gone, "record_id", "left_semi")
    gone_claims = claims.join(gone, claims["patient_id"] == gone["record_id"], "left_semi").select("claim_id").distinct()
    named = feed.select("feed_id", F.explode(F.regexp_extract_all("payload", F.lit(CLAIM_IN_MESSAGE), F.lit(1))).alias("claim"))
    gone_messages = (named.select("feed_id", F.col("claim").try_cast("long").alias("claim_id"))
                     .join(gone_claims, "claim_id", "left_semi").select("feed_id"))
    converted = convert_to_schema(synthetic, patients.schema, carry=synthetic.columns)
    kept = {
        CLINIC_SNAPSHOTS: snapshots.join(gone, "record_id", "left_anti"),
        CLINIC: patients.join(gone, "record_id", "left_anti"),
        CLAIMS: claims.join(gone, claims["patient_id"] == gone["record_id"], "left_anti"),
        CLAIM_FEED: feed.join(gone_messages, "feed_id", "left_anti"),
        CLINIC_SYNTHETIC: (R.with_copies(converted, gone_patients, ignore=("record_id", "tags")).where(~F.col("is_copy"))
                           .join(gone, "record_id", "left_anti").select("carried.*")),
    }
    counts = []
    for name, rows in kept.items():
        rows.select(*tables[name].columns).write.parquet(table_path(target, name))
        before, left = tables[name].count(), read_table(spark, target, name).count()
        counts.append((name, before, before - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_before long, rows_erased long, rows_left long")
