"""Declared schemas of the landed feeds and a reader that applies them.

Feeds are read with an explicit schema rather than inference: a new file that
drops or retypes a column then fails loudly instead of silently changing the
table, and Parquet column pruning and filter push-down work from the schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DRUG_OPENFDA = ("struct<product_ndc:array<string>, manufacturer_name:array<string>, "
                 "brand_name:array<string>, generic_name:array<string>>")
_DRUG = ("struct<medicinalproduct:string, drugcharacterization:string, drugindication:string, "
         f"drugdosagetext:string, drugadministrationroute:string, openfda:{_DRUG_OPENFDA}>")
_PATIENT = ("struct<patientonsetage:string, patientonsetageunit:string, patientagegroup:string, "
            "patientsex:string, patientweight:string, "
            "reaction:array<struct<reactionmeddrapt:string, reactionoutcome:string>>, "
            f"drug:array<{_DRUG}>>")

# Spark DDL of every feed, as landed.
FEED_SCHEMAS: dict[str, str] = {
    "platform_minutes": (
        "source string, prediction_id string, station_code string, station_name string, "
        "train_line string, destination_name string, car_count string, "
        "minutes_to_arrival string, recorded_at timestamp"),
    "stop_predictions": (
        "source string, prediction_id string, route_id string, stop_id string, "
        "station_name string, vehicle_id string, direction_id bigint, arrival_time timestamp, "
        "departure_time timestamp, status string, is_approaching string, is_scheduled string, "
        "recorded_at timestamp"),
    "train_positions": (
        "source string, vehicle_id string, route_id string, next_station_id string, "
        "next_station_name string, direction bigint, predicted_arrival_time timestamp, "
        "is_approaching string, is_delayed string, latitude string, longitude string, "
        "heading string, recorded_at timestamp"),
    "sport_teams": (
        "team_id string, team_name string, short_name string, alternate_names string, "
        "league_id string, league_name string, country string, stadium string, "
        "stadium_capacity string, founded bigint, updated_at timestamp"),
    "sport_events": (
        "event_id string, event_name string, event_date date, event_time string, "
        "league_id string, league_name string, season string, home_team_id string, "
        "home_team_name string, away_team_id string, away_team_name string, "
        "home_score string, away_score string, status string, round string, "
        "fetched_at timestamp"),
    "videos": (
        "video_id string, channel_id string, channel_title string, title string, "
        "description string, published_at timestamp, tags array<string>, duration string, "
        "category_id string, default_language string, fetched_at timestamp"),
    "video_stats": (
        "video_id string, snapshot_date date, view_count bigint, like_count bigint, "
        "dislike_count bigint, comment_count bigint, fetched_at timestamp"),
    "video_comments": (
        "comment_id string, video_id string, platform string, author string, text string, "
        "published_at timestamp, like_count bigint, parent_id string, fetched_at timestamp"),
    "search_interest": (
        "request_id string, geo string, date date, keywords array<string>, "
        "scores array<bigint>, is_partial boolean, fetched_at timestamp"),
    "drug_reports": (
        "safetyreportid bigint, safetyreportversion string, receivedate string, "
        "receiptdate string, transmissiondate string, occurcountry string, serious string, "
        "seriousnessdeath string, seriousnesshospitalization string, "
        "primarysource struct<qualification:string, reportercountry:string>, "
        f"patient {_PATIENT}"),
    "drug_recalls": (
        "recall_number string, product_ndc array<string>, classification string, "
        "status string, recall_initiation_date string, termination_date string, "
        "report_date string, recalling_firm string, product_description string, "
        "reason_for_recall string, voluntary_mandated string, distribution_pattern string"),
    "book_messages": (
        "message_id string, publish_time timestamp, subscription string, "
        "attributes struct<source:string, ingest_date:string>, data string"),
    "places": "place_id string, display_name string, latitude double, longitude double",
    "hazard_events": (
        "event_id string, event_type string, title string, occurred_at timestamp, latitude double, "
        "longitude double, reported_at timestamp"),
    "hourly_weather": (
        "site_id string, weather_date date, latitude double, longitude double, time array<string>, "
        "temperature_2m array<double>, apparent_temperature array<double>, precipitation array<double>, "
        "wind_speed_10m array<double>, wind_gusts_10m array<double>, cloud_cover array<double>, "
        "weather_code array<bigint>"),
    "club_seasons": "club_id string, season bigint, league_id string, fetched_at timestamp, payload string",
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
        "value double, props string"),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
}


def feed_schema(name: str) -> StructType:
    """The declared ``StructType`` of a feed."""
    return StructType.fromDDL(FEED_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed feed under ``base_dir`` (a folder or a ``.parquet`` dataset)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed feed with its declared schema."""
    return spark.read.schema(feed_schema(name)).parquet(table_path(base_dir, name))
