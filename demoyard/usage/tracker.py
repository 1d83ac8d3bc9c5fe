"""Build and parse usage tracker URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sha2, when

from demoyard.functions.text import concat_parts
from demoyard.functions.urls import (
    decode_parameter,
    extract_query,
    build_query_string,
    extract_raw_parameter,
)
from demoyard.operators.projection import compute_once

# The current tracker endpoint, and the legacy one that older notebooks still use.
TRACKER_ENDPOINT = "https://track.example.test/v1/analytics"
TRACKER_ENDPOINTS = (TRACKER_ENDPOINT, "https://stats.example.test/collect")

STAFF_DOMAIN = "@staff.example.test"
EVENTS = ("INSTALL", "CREATE_CLUSTER", "LIST", "VIEW")


def build_tracker_url(event: Column, notebook: Column) -> Column:
    """Build an event's tracker URL from the category, org_id, demo_name and user_email columns.

    `notebook` must be empty or start with a slash. Staff are identified by a hash of their email
    address; no user information is sent for anyone else.
    """
    email = col("user_email")
    category = col("category")
    demo_name = col("demo_name")
    query = build_query_string(
        category=category,
        org_id=col("org_id"),
        notebook=notebook,
        demo_name=demo_name,
        event=event,
        path=concat_parts("/_demos/", category, "/", demo_name, notebook),
        version=lit("1"),
        user_hash=when(email.endswith(STAFF_DOMAIN), sha2(email, 256)),
    )
    return concat_parts(f"{TRACKER_ENDPOINT}?", query)


def extract_url_parameters(hits: DataFrame, *param_names: str) -> DataFrame:
    """Replace the `url` column with one decoded column per requested query parameter."""
    with_query = compute_once(hits, query=extract_query("url"))
    with_raw_params = compute_once(
        with_query,
        **{name: extract_raw_parameter("query", name) for name in param_names},
    )
    return with_raw_params.withColumns(
        {name: decode_parameter(name) for name in param_names}
    ).drop("url", "query")
