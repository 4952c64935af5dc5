"""Models built from the clinics' client snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    btrim,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    length,
    lit,
    max_by,
    regexp_replace,
    row_number,
    struct,
    trim,
    when,
)

from quayside.datasets import CLIENTS
from quayside.functions.missing import null_if_missing, normalize_nulls
from quayside.functions.text import ascii_fold, ascii_lower
from quayside.operators.components import connected_components
from quayside.operators.current import EXPORT_KEY, load_current
from quayside.operators.frames import union_all, with_group_min
from quayside.sources.stored import store
from quayside.sources.tables import load_table

CLIENT_KEY = ("clinic_id", "client_code")

_DETAIL_COLUMNS = ("client_name", "phone", "email")
_MIN_PHONE_DIGITS = 8


def client_names_ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold client and animal names to ASCII, for search and for systems without Unicode support."""
    return load_table(spark, data_dir, CLIENTS.row_table).select(
        "row_id",
        ascii_fold(null_if_missing(col("client_name"))).alias("client_ascii"),
        ascii_fold(null_if_missing(col("pet_name"))).alias("pet_ascii"),
    )


def _extract_client_details(df: DataFrame) -> DataFrame:
    """Keep rows with a client code and add a `details` struct that sorts by `row_id`, so `max` picks the last row."""
    clients = normalize_nulls(df).filter(col("client_code").isNotNull())
    return clients.withColumn("details", struct("row_id", *_DETAIL_COLUMNS))


def client_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients `added`, `removed` or `changed` between each clinic's two latest snapshots."""
    snapshots = load_table(spark, data_dir, CLIENTS.row_table)
    recency = row_number().over(
        Window.partitionBy("clinic_id").orderBy(desc("exported_at"))
    )
    latest_two_exports = (
        snapshots.select(*EXPORT_KEY)
        .distinct()
        .withColumn("recency", recency)
        .filter(col("recency") <= 2)
    )

    old, new = col("old"), col("new")
    pet_changed = col("pet_code").isNotNull() & (old.isNull() | new.isNull())
    # Compare per pet first to avoid collecting an unbounded list of pets for each client.
    clients = (
        _extract_client_details(snapshots)
        .join(latest_two_exports, list(EXPORT_KEY))
        .groupBy(*CLIENT_KEY, "pet_code")
        .agg(
            F.max(when(col("recency") == 2, col("details"))).alias("old"),
            F.max(when(col("recency") == 1, col("details"))).alias("new"),
        )
        .groupBy(*CLIENT_KEY)
        .agg(
            F.max(old).alias("old"),
            F.max(new).alias("new"),
            bool_or(pet_changed).alias("pets_differ"),
        )
    )
    change_conditions = {
        "name_changed": ~old["client_name"].eqNullSafe(new["client_name"]),
        "phone_changed": ~old["phone"].eqNullSafe(new["phone"]),
        "email_changed": ~old["email"].eqNullSafe(new["email"]),
        "pets_changed": col("pets_differ"),
    }
    has_changes = greatest(*change_conditions.values())
    change = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(has_changes, "changed")
    )
    flags = [
        when(col("change") == "changed", condition).alias(name)
        for name, condition in change_conditions.items()
    ]
    return (
        clients.withColumn("change", change)
        .filter(col("change").isNotNull())
        .select(*CLIENT_KEY, "change", *flags)
    )


def client_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `client_history`, an SCD Type 2 table of each client's name, phone and email.

    A version is closed by the clinic's first later snapshot in which the client has changed or is absent.
    """
    snapshots = load_table(spark, data_dir, CLIENTS.row_table)
    next_exported_at = lead("exported_at").over(
        Window.partitionBy("clinic_id").orderBy("exported_at")
    )
    exports = (
        snapshots.select(*EXPORT_KEY)
        .distinct()
        .withColumn("valid_to", next_exported_at)
    )
    # Deduplicate to one row per client and export.
    deduplicated = (
        _extract_client_details(snapshots)
        .groupBy(*CLIENT_KEY, "exported_at")
        .agg(F.max("details").dropFields("row_id").alias("details"))
        .join(exports, list(EXPORT_KEY))
    )
    client_window = Window.partitionBy(*CLIENT_KEY).orderBy("exported_at")
    in_previous_snapshot = lag("valid_to").over(client_window) == col("exported_at")
    is_unchanged = in_previous_snapshot & (
        lag("details").over(client_window) == col("details")
    )
    history = (
        deduplicated.withColumn(
            "starts_at", when(is_unchanged, None).otherwise(col("exported_at"))
        )
        .withColumn("valid_from", F.max("starts_at").over(client_window))
        .groupBy(*CLIENT_KEY, "valid_from", "details")
        .agg(max_by("valid_to", "exported_at").alias("valid_to"))
        .select(
            *CLIENT_KEY,
            "valid_from",
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            "details.*"
        )
    )
    return store(history, output, "client_history")


def _contact_keys(phone_digits: Column, email: Column) -> Column:
    """Return a row's valid phone and email as match keys. Only the email contains `@`, so they never collide."""
    is_valid_phone = (length(phone_digits) >= _MIN_PHONE_DIGITS) & (
        btrim(phone_digits, lit("0")) != ""
    )
    return array(
        when(is_valid_phone, phone_digits),
        when(email.contains("@"), ascii_lower(trim(email))),
    )


def client_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current clients across all clinics into connected components by shared phone number or email.

    Each client is linked only to the minimum client key with the same contact, so the number of edges grows
    linearly rather than quadratically when many clients share a contact.
    """
    clients = (
        load_current(spark, data_dir, CLIENTS)
        .dropna(subset=CLIENT_KEY)
        .withColumn("node", struct(*CLIENT_KEY))
    )
    contacts = (
        clients.withColumn("digits", regexp_replace("phone", "[^0-9]+", ""))
        .select(
            "node", explode(_contact_keys(col("digits"), col("email"))).alias("contact")
        )
        .filter(col("contact").isNotNull())
        .distinct()
    )
    edges = with_group_min(contacts, ["contact"], "node").select(
        "node", col("least").alias("other")
    )
    members = connected_components(edges)

    roots = members.select("root").distinct().withColumn("node", col("root"))
    components = with_group_min(union_all([members, roots]), ["root"], "node")
    root = coalesce("root", "node")
    return (
        clients.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            "node.*",
            root["clinic_id"].alias("group_clinic_id"),
            root["client_code"].alias("group_client_code"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
