"""Activity reports over parsed app events and the enriched event dataset.

Each report starts from the typed events (one row per event with a valid
timestamp, repeats included). Reports that only need lifted fields skip the
detail-key inference pass. Distinct-user counts use two-level aggregation or
Spark's distinct aggregates, both of which pre-aggregate in every map task,
so the monitoring account that sends a tenth of all events costs one small
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.text import trim_white_space
from switchyard.functions.timestamps import truncate_to_hour
from switchyard.operators.ranking import top_k_with_ties
from switchyard.operators.sequences import running_max, sessionize
from switchyard.plans.events import (detail_value, enrich, events_with_details,
                                     parse_elements)
from switchyard.plans.profiles import typed_profiles
from switchyard.sources.tables import read_table


def _rows() -> Column:
    return F.count(F.lit(1))


def _is(kind: str) -> Column:
    return F.col("event_type") == kind


def _users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull())


# --- counts and active users ----------------------------------------------------

def daily_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_type").agg(
        _rows().alias("events"), F.count_distinct("user_id").alias("users"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Active, new and returning users per day.

    Works on distinct (user, day) pairs; the first day per user is a window
    over that user's active days, at most one row per day.
    """
    active = _users(events).select("user_id", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("user_id"))
    flagged = active.withColumn("_new", F.col("event_date") == first)
    return (flagged.groupBy("event_date")
            .agg(_rows().alias("active_users"), F.count_if("_new").alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users")))


def daily_active_users_approx(events: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Distinct users per day from a fixed-size HLL sketch per day."""
    return _users(events).groupBy("event_date").agg(
        _rows().alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double")
        .alias("users_estimate"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    return _users(events).groupBy("user_id").agg(
        _rows().alias("events"), F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count_distinct("event_date").alias("active_days"),
        F.count_if(_is("purchase")).alias("purchases"),
        F.count_distinct("event_type").alias("event_types"))


def events_per_user_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of events per active user per day."""
    per_user = _users(events).groupBy("event_date", "user_id").agg(_rows().alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (per_user.groupBy("event_date").agg(_rows().alias("users"), q.alias("_q"))
            .select("event_date", "users",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def hourly_type_counts(events: DataFrame) -> DataFrame:
    return (events.withColumn("window_start", truncate_to_hour(F.col("timestamp")))
            .groupBy("window_start", "event_type")
            .agg(_rows().alias("events"), F.count_distinct("user_id").alias("users")))


# --- sessions and sequences -------------------------------------------------

def user_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    return sessionize(_users(events), "user_id", "timestamp", gap_seconds,
                      [_rows().alias("events"), F.count_if(_is("purchase")).alias("purchases")]) \
        .select("user_id", "session_start", "session_end", "events", "purchases")


def purchase_latency(events: DataFrame) -> DataFrame:
    """Seconds from each purchase back to the same user's latest page view at
    or before it (an as-of lookup done with the bucketed running max)."""
    relevant = _users(events).where(_is("purchase") | _is("page_view")).select(
        "user_id", "timestamp", "item_id", "event_type",
        F.when(_is("page_view"), F.col("timestamp")).alias("_view_ts"))
    marked = running_max(relevant, "user_id", "timestamp", "_view_ts", "_last_view")
    return (marked.where(_is("purchase"))
            .select("user_id", "timestamp", "item_id",
                    F.timestamp_diff("SECOND", F.col("_last_view"), F.col("timestamp"))
                    .alias("seconds_since_view")))


def session_length_stats(events: DataFrame) -> DataFrame:
    closes = events.where(_is("app_close")).withColumn(
        "_ms", detail_value("duration_session_ms", "double")).where(F.col("_ms").isNotNull())
    return closes.groupBy("event_date").agg(
        _rows().alias("closes"), F.avg(F.col("_ms") / 1000.0).alias("avg_session_seconds"),
        F.max(F.col("_ms") / 1000.0).alias("max_session_seconds"))


# --- shopping ------------------------------------------------------------------

def purchase_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, clicked, carted, bought, and viewed and bought."""
    per_user = _users(events).groupBy("event_date", "user_id").agg(
        F.max(_is("page_view")).alias("v"), F.max(_is("button_click")).alias("c"),
        F.max(_is("add_to_cart")).alias("a"), F.max(_is("purchase")).alias("p"))
    return per_user.groupBy("event_date").agg(
        F.count_if("v").alias("viewers"), F.count_if("c").alias("clickers"),
        F.count_if("a").alias("carters"), F.count_if("p").alias("buyers"),
        F.count_if(F.col("v") & F.col("p")).alias("view_and_buy"))


def cart_to_purchase_conversion(events: DataFrame) -> DataFrame:
    per_user = (_users(events).where(F.col("item_id").isNotNull()
                                     & (_is("add_to_cart") | _is("purchase")))
                .groupBy("item_id", "user_id")
                .agg(F.max(_is("add_to_cart")).alias("a"), F.max(_is("purchase")).alias("p")))
    return per_user.groupBy("item_id").agg(
        F.count_if("a").alias("carters"), F.count_if("p").alias("buyers"),
        F.count_if(F.col("a") & F.col("p")).alias("converted"))


def top_items_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    purchases = events.where(_is("purchase") & F.col("item_id").isNotNull()
                             & F.col("price").isNotNull() & F.col("quantity").isNotNull())
    totals = (purchases.withColumn("currency", detail_value("currency"))
              .groupBy("currency", "item_id")
              .agg(F.sum(F.col("price") * F.col("quantity")).cast("long").alias("revenue"),
                   F.sum("quantity").cast("long").alias("units")))
    return top_k_with_ties(totals, "revenue", k, partition_by=["currency"], tie_break=["item_id"])


def top_pages_by_views(events: DataFrame, k: int = 10) -> DataFrame:
    views = events.where(_is("page_view") & F.col("page_url").isNotNull())
    totals = views.groupBy("page_url").agg(_rows().alias("views"),
                                          F.count_distinct("user_id").alias("viewers"))
    return top_k_with_ties(totals, "views", k, tie_break=["page_url"])


def button_click_through(events: DataFrame) -> DataFrame:
    pages = (events.where(F.col("page_url").isNotNull() & (_is("page_view") | _is("button_click")))
             .groupBy("page_url")
             .agg(F.count_if(_is("page_view")).alias("views"),
                  F.count_if(_is("button_click")).alias("clicks")))
    return pages.withColumn("click_through", F.when(F.col("views") > 0,
                                                    F.col("clicks") / F.col("views")))


def search_terms_top(events: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent search terms, case and white space normalised."""
    raw = detail_value("filter_param")
    term = F.lower(trim_white_space(F.regexp_replace(raw, r"(?U)\s+", " ")))
    terms = (events.where(_is("search")).select(term.alias("term"))
             .where(F.col("term").isNotNull() & (F.col("term") != "")))
    totals = terms.groupBy("term").agg(_rows().alias("searches"))
    return top_k_with_ties(totals, "searches", k, tie_break=["term"])


# --- quality and inventory ------------------------------------------------------

def unmatched_users(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Event users without a profile (and the null user), with event counts.

    Events are counted per user first, so the anti-join sees one row per user.
    """
    counts = events.groupBy("user_id").agg(_rows().alias("events"))
    known = (profiles.where(F.col("user_id").isNotNull())
             .select(F.col("user_id").cast("long").alias("user_id")).distinct())
    return counts.join(known, "user_id", "left_anti")


def detail_key_inventory(parsed: DataFrame) -> DataFrame:
    """Elements per (event_type, details key), typed or not."""
    keys = (parsed.where(F.col("details_is_object"))
            .select("event_type",
                    F.explode(F.json_object_keys(F.to_json(F.col("details")))).alias("detail_key")))
    return keys.groupBy("event_type", "detail_key").agg(_rows().alias("events"))


def event_type_variants(parsed: DataFrame) -> DataFrame:
    typed = parsed.where(F.col("event_type_is_text") & F.col("event_type").isNotNull())
    return (typed.groupBy(F.lower(trim_white_space(F.col("event_type"))).alias("type_key"))
            .agg(F.count_distinct("event_type").alias("variants"), _rows().alias("events")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Distinct events (user, type, timestamp, details) with their copy count.

    ``details_raw`` is written with every key in one fixed order, so equal
    details give equal text.
    """
    return events.groupBy("user_id", "event_type", "timestamp", "details_raw").agg(
        _rows().alias("copies"))


def profile_coverage_daily(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per day: events with a user, how many of them have a profile, and the
    share, to spot gaps in the profile export. Profiles are reduced to their
    distinct user ids before the join, so duplicate listings do not count
    twice."""
    known = (profiles.where(F.col("user_id").isNotNull())
             .select(F.col("user_id").cast("long").alias("user_id")).distinct()
             .withColumn("_known", F.lit(True)))
    flagged = _users(events).select("event_date", "user_id").join(known, "user_id", "left")
    return (flagged.groupBy("event_date")
            .agg(_rows().alias("events"), F.count_if(F.col("_known").isNotNull()).alias("with_profile"))
            .withColumn("coverage", F.col("with_profile") / F.col("events")))


# --- over enriched rows -------------------------------------------------------

def purchase_revenue_by_location(enriched: DataFrame) -> DataFrame:
    purchases = enriched.where(_is("purchase"))
    return purchases.groupBy("event_date", "location", "currency").agg(
        _rows().alias("purchases"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0)).cast("long").alias("revenue"))


def registration_cohort_activity(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(F.col("user_id").isNotNull() & F.col("registration_date").isNotNull())
    return rows.groupBy(F.trunc("registration_date", "month").alias("cohort_month"),
                        "event_date").agg(F.count_distinct("user_id").alias("active_users"))


def location_daily_activity(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("event_date", "location").agg(
        _rows().alias("events"), F.count_distinct("user_id").alias("users"))


# --- jobs over a data folder ------------------------------------------------

def _events(spark: SparkSession, data_dir: str, full_details: bool = False) -> DataFrame:
    files = read_table(spark, data_dir, "event_files")
    return events_with_details(files, keys=None if full_details else [])


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_profiles(read_table(spark, data_dir, "profile_lines"))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir).withColumn("currency", detail_value("currency"))
    return enrich(events, _profiles(spark, data_dir), keep=["currency"])


def _job(fn, full_details: bool = False):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_events(spark, data_dir, full_details))
    run.__name__ = f"{fn.__name__}_report"
    run.__doc__ = f"Run ``{fn.__name__}`` over the data folder's event files."
    return run


def _enriched_job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_enriched(spark, data_dir))
    run.__name__ = f"{fn.__name__}_report"
    run.__doc__ = f"Run ``{fn.__name__}`` over events enriched with profiles."
    return run


events_daily_type_counts_report = _job(daily_type_counts)
daily_active_users_report = _job(daily_active_users)
daily_active_users_approx_report = _job(daily_active_users_approx)
user_activity_summary_report = _job(user_activity_summary)
events_per_user_quantiles_report = _job(events_per_user_quantiles)
user_sessions_report = _job(user_sessions)
purchase_latency_report = _job(purchase_latency)
session_length_stats_report = _job(session_length_stats)
purchase_funnel_report = _job(purchase_funnel)
cart_to_purchase_conversion_report = _job(cart_to_purchase_conversion)
top_items_by_revenue_report = _job(top_items_by_revenue)
top_pages_by_views_report = _job(top_pages_by_views)
button_click_through_report = _job(button_click_through)
search_terms_top_report = _job(search_terms_top)
events_dedup_report = _job(dedup_events, full_details=True)
purchase_revenue_by_location_report = _enriched_job(purchase_revenue_by_location)
registration_cohort_activity_report = _enriched_job(registration_cohort_activity)
location_daily_activity_report = _enriched_job(location_daily_activity)


def events_unmatched_users_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_users(_events(spark, data_dir), _profiles(spark, data_dir))


def profile_coverage_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_coverage_daily(_events(spark, data_dir), _profiles(spark, data_dir))


def event_detail_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_key_inventory(parse_elements(read_table(spark, data_dir, "event_files")))


def event_type_variants_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_type_variants(parse_elements(read_table(spark, data_dir, "event_files")))
