"""Declared schemas of the raw input tables and a loader that applies them.

Reading with a declared schema skips inference, fixes the column types the
jobs rely on, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "comments": (
        "id string, author string, body string, created_utc string, controversiality int, "
        "edited string, author_flair_css_class string, author_flair_text string, "
        "link_id string, parent_id string, score int, community string"
    ),
    "sessions": (
        "full_visitor_id string, session_id string, visit_id bigint, visit_number int, "
        "visit_start_time bigint, date int, channel_grouping string, "
        "social_engagement_type string, device string, geo_network string, totals string, "
        "traffic_source string, split string"
    ),
    "product_feed": "line_no bigint, line string",
    "search_queries": "query_id bigint, text string",
    "impressions": (
        "impression_id string, geo int, site_id int, uuid string, adunit_id string, "
        "refrence_url string, timestamp_impression string, uvh string"
    ),
    "served_articles": "impression_id string, item_id bigint, click int",
    "articles": "item_id bigint, title string, description string, timestamp_creation string",
    "article_terms": (
        "item_id bigint, keywords string, keywords_score string, concepts string, "
        "concepts_score string"
    ),
    "papers": (
        "pmid bigint, set_id int, pub_date string, article_title string, abstract string, "
        "author_str string, full_text string"
    ),
    "citations": "pmid bigint, ref_list string",
    "authorship": "id string, text string, author string",
    "dictionary_words": "entry_id bigint, word string, word_list string",
    "word_tags": "entry_id bigint, word string, tag string, uses bigint",
    "loans": (
        "id string, gender string, dob string, lead_creation_date string, city_code string, "
        "city_category string, employer_code string, employer_category1 string, "
        "employer_category2 double, monthly_income double, "
        "customer_existing_primary_bank_code string, primary_bank_type string, "
        "contacted string, source string, source_category string, existing_emi double, "
        "loan_amount double, loan_period double, interest_rate double, emi double, "
        "var1 double, approved int"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
