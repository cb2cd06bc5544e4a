"""Queries that clean the four exports and audit the resulting changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadledger.cleaning import audit, cities, identity, lineage
from leadledger.cleaning.enrichment import DERIVED_FROM
from leadledger.cleaning.tables import clean
from leadledger.jobs.cleaning import clean_export, cleaned_folder, run_cleaning
from leadledger.plans import inputs
from leadledger.schema import CALLS, CONTACTS, DEALS, ENTITIES, POSITION_COLUMN, SPEND
from leadledger.sources.csv_tables import read_cleaned_csv, write_csv
from leadledger.sources.exports import read_export
from leadledger.sources.parquet_tables import store_parquet


def clean_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the call export, write it as CSV and return the stored rows."""
    return clean_export(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir), CALLS
    ).rows


def clean_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the contact export, write it as CSV and return the stored rows."""
    return clean_export(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir), CONTACTS
    ).rows


def clean_deals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the deal export, write it as CSV and return the stored rows."""
    return clean_export(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir), DEALS
    ).rows


def clean_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the ad spend export, write it as CSV and return the stored rows."""
    return clean_export(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir), SPEND
    ).rows


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write all four exports, and report the number of rows dropped from each."""
    return run_cleaning(spark, data_dir, inputs.resolve_output_dir(spark, output_dir))


def csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned deals as CSV and read them back with the analysis job's reader."""
    path = cleaned_folder(inputs.resolve_output_dir(spark, output_dir), DEALS)
    write_csv(clean(read_export(spark, data_dir, DEALS), DEALS), path)
    return read_cleaned_csv(spark, path, DEALS)


def enrich_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned deal's paid and lost flags and normalised level, city and product."""
    return inputs.deals(spark, data_dir).select(POSITION_COLUMN, "id", *DERIVED_FROM)


def deal_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every deal row dropped by cleaning, with its raw values and rejection reason."""
    raw_df = read_export(spark, data_dir, DEALS)
    rejected_df = lineage.with_raw_cells(lineage.deal_rejects(raw_df), raw_df, DEALS)
    path = f"{inputs.resolve_output_dir(spark, output_dir)}/rejected_deals"
    return store_parquet(rejected_df, path).drop("raw")


def merged_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id dropped as a duplicate of another record to the surviving id."""
    return lineage.merged_id_map(
        inputs.read_raw_tables(spark, data_dir, (CALLS, CONTACTS, DEALS))
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return call and deal contact ids missing from the cleaned contacts, with replacement ids."""
    return lineage.orphan_references(
        read_export(spark, data_dir, CONTACTS),
        inputs.calls(spark, data_dir),
        inputs.deals(spark, data_dir),
    )


def raw_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable, padded and distinct values of every raw field."""
    return audit.raw_field_audit(inputs.read_raw_tables(spark, data_dir, ENTITIES))


def scrub_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse deal amounts, handling currency symbols and decimal commas."""
    return audit.scrub_currency(read_export(spark, data_dir, DEALS))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the contact ids that belong to the same person."""
    return identity.contact_identity_clusters(read_export(spark, data_dir, CONTACTS))


def contact_owner_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each contact's owner history with validity intervals."""
    history = identity.contact_owner_history(read_export(spark, data_dir, CONTACTS))
    return store_parquet(
        history, f"{inputs.resolve_output_dir(spark, output_dir)}/owner_history"
    )


def city_variant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspellings, case variants and address-like values to a canonical city name."""
    return cities.city_variants(inputs.deals(spark, data_dir))
