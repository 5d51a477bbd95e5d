"""Declared schemas of the input tables and a reader that uses them.

Reading with a declared schema skips inference, fails fast when an export
changes type, and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column names and types of each input table, in table order.
SCHEMAS: dict[str, str] = {
    "ad_campaigns": (
        "campaign_id BIGINT, ad_topic_line STRING, advertiser STRING, "
        "started_at TIMESTAMP, daily_budget DOUBLE"
    ),
    "ad_visits": (
        "visit_id BIGINT, campaign_id BIGINT, daily_time_spent_on_site DOUBLE, "
        "age INT, area_income DOUBLE, daily_internet_usage DOUBLE, city STRING, "
        "country STRING, male INT, visited_at TIMESTAMP, ingested_at TIMESTAMP, "
        "referrer STRING, clicked_on_ad INT"
    ),
    "housing_areas": (
        "area_id BIGINT, avg_area_income DOUBLE, avg_area_house_age DOUBLE, "
        "avg_area_number_of_rooms DOUBLE, avg_area_number_of_bedrooms DOUBLE, "
        "area_population DOUBLE, price DOUBLE, address STRING"
    ),
    "shop_customers": (
        "customer_id BIGINT, email STRING, address STRING, avatar STRING, "
        "avg_session_length DOUBLE, time_on_app DOUBLE, time_on_website DOUBLE, "
        "length_of_membership DOUBLE, yearly_amount_spent DOUBLE, updated_at TIMESTAMP"
    ),
    "passengers": (
        "passenger_id BIGINT, survived INT, pclass INT, name STRING, sex STRING, "
        "age DOUBLE, sibsp INT, parch INT, ticket STRING, fare DOUBLE, "
        "cabin STRING, embarked STRING"
    ),
    "wholesale_spend": (
        "customer_id BIGINT, channel INT, region INT, fresh INT, milk INT, "
        "grocery INT, frozen INT, detergents_paper INT, delicassen INT"
    ),
    "sparse_examples": (
        "example_id BIGINT, label DOUBLE, label_class INT, num_features INT, "
        "feat_idx ARRAY<INT>, feat_val ARRAY<DOUBLE>"
    ),
    "raw_lines": "file_name STRING, line_no INT, text STRING",
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, "
        "o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"
    ),
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, "
        "p_size INT, p_retailprice DOUBLE"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# The ten measures of the tumour table; each appears as mean_<m>, <m>_error
# and worst_<m>, in that order of groups.
TUMOR_MEASURES = [
    "radius", "texture", "perimeter", "area", "smoothness", "compactness",
    "concavity", "concave_points", "symmetry", "fractal_dimension",
]
TUMOR_FEATURES = (
    [f"mean_{m}" for m in TUMOR_MEASURES]
    + [f"{m}_error" for m in TUMOR_MEASURES]
    + [f"worst_{m}" for m in TUMOR_MEASURES]
)
SCHEMAS["tumor_measurements"] = "sample_id BIGINT, " + ", ".join(
    f"{c} DOUBLE" for c in TUMOR_FEATURES
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
