"""Cross-session customer analytics. A customer is identified by a non-null, non-empty ``clavecliente``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from turnfold.functions.contacts import canonical_email, national_number
from turnfold.functions.labels import derive_channel
from turnfold.functions.text import empty_to_null
from turnfold.functions.times import to_micros, micros_between, week_start
from turnfold.operators.components import connected_components
from turnfold.operators.figures import greatest, least, summarize
from turnfold.operators.joins import salted_join
from turnfold.operators.ranking import top_n_per_group
from turnfold.operators.skew import materialize_if_large
from turnfold.operators.timeline import Timeline, following, position, previous_value
from turnfold.schema import EMAIL_FIELDS, PHONE_FIELDS, SESSION_KEYS, TURN_ORDER

CUSTOMER_COLUMN = "clavecliente"


def find_repeat_contacts(
    turns: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Pair each single-customer session with that customer's next one.

    ``came_back`` is true when the two sessions start at most ``max_gap`` apart.
    """
    customer = empty_to_null(CUSTOMER_COLUMN)
    sessions = summarize(
        turns,
        SESSION_KEYS,
        clavecliente=least(customer),
        other=greatest(customer),
        started_at=least("timestamp"),
    )
    customer_sessions = sessions.where(col(CUSTOMER_COLUMN) == col("other")).select(
        *SESSION_KEYS, CUSTOMER_COLUMN, derive_channel().alias("canal"), "started_at"
    )
    timeline = Timeline.of(
        materialize_if_large(customer_sessions),
        [CUSTOMER_COLUMN],
        ["started_at", "sessionid"],
    )
    session_pairs = timeline.add(
        next_started_at=following("started_at"), next_canal=following("canal")
    ).rows()
    within_max_gap = micros_between("started_at", "next_started_at") <= to_micros(
        max_gap
    )
    return session_pairs.select(
        *customer_sessions.columns,
        "next_started_at",
        "next_canal",
        within_max_gap.eqNullSafe(True).alias("came_back"),
    )


def compute_weekly_cohorts(entries: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by their first active week."""
    active_weeks = (
        _filter_identified_customers(entries)
        .select(CUSTOMER_COLUMN, week_start("load_date").alias("week"))
        .distinct()
    )
    # Both windows have at most one row per week in each partition.
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(CUSTOMER_COLUMN))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
        )
        .agg(count("*").alias("customers"))
    )
    return cohorts.withColumn(
        "share",
        col("customers") / F.max("customers").over(Window.partitionBy("cohort_week")),
    )


def build_phone_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's phone number. The current version has a null ``valid_to``."""
    phone = coalesce(*[national_number(field) for field in PHONE_FIELDS]).alias("phone")
    phone_events = (
        _filter_identified_customers(entries)
        .select(CUSTOMER_COLUMN, *TURN_ORDER, phone)
        .dropna(subset="phone")
    )
    return (
        Timeline.of(materialize_if_large(phone_events), [CUSTOMER_COLUMN])
        .add(next_at=following("timestamp"))
        .where(expr("next_at IS DISTINCT FROM timestamp"))
        .add(before=previous_value("phone"))
        .where(expr("before IS DISTINCT FROM phone"))
        .add(version=position(), valid_to=following("timestamp"))
        .rows()
        .selectExpr(
            CUSTOMER_COLUMN,
            "int(version) AS version",
            "phone",
            "timestamp AS valid_from",
            "valid_to",
        )
    )


def link_customers(
    entries: DataFrame, max_customers_per_contact: int = 10
) -> DataFrame:
    """Group customers into households using connected components over shared phones and emails.

    ``group_id`` is the smallest customer ID in the component. A contact shared by more than
    ``max_customers_per_contact`` customers is treated as a placeholder and creates no links.
    """
    raw_contacts = materialize_if_large(
        _filter_identified_customers(entries)
        .select(CUSTOMER_COLUMN, *PHONE_FIELDS, *EMAIL_FIELDS)
        .distinct()
    )
    normalized_contacts = array(
        *map(national_number, PHONE_FIELDS), *map(canonical_email, EMAIL_FIELDS)
    )
    customer_contacts = (
        raw_contacts.select(
            CUSTOMER_COLUMN, explode(normalized_contacts).alias("contact")
        )
        .dropna()
        .distinct()
    )
    # One customer over the limit is enough to detect a placeholder, so cap each group before collect_list.
    capped_contacts = top_n_per_group(
        customer_contacts, ["contact"], [CUSTOMER_COLUMN], max_customers_per_contact + 1
    )
    edges = (
        capped_contacts.groupBy("contact")
        .agg(sort_array(collect_list(CUSTOMER_COLUMN)).alias("sharers"))
        .where(size("sharers").between(2, max_customers_per_contact))
        .selectExpr("sharers[0]", "explode(slice(sharers, 2, size(sharers)))")
    )
    members = connected_components(edges).withColumnRenamed("node", CUSTOMER_COLUMN)
    groups = members.groupBy("leader").agg(
        F.min(CUSTOMER_COLUMN).alias("group_id"), count("*").alias("group_size")
    )
    all_customers = (
        raw_contacts.select(CUSTOMER_COLUMN)
        .distinct()
        .join(salted_join(members, groups, ["leader"]), CUSTOMER_COLUMN, "left")
    )
    return all_customers.selectExpr(
        CUSTOMER_COLUMN,
        f"nvl(group_id, {CUSTOMER_COLUMN}) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )


def _filter_identified_customers(entries: DataFrame) -> DataFrame:
    return entries.where(col(CUSTOMER_COLUMN) != "")
