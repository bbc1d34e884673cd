"""Declared schemas of the stored tables and a loader that reads them by name.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Reading with the
declared schema keeps column types stable when a file is empty or sparse and
lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
BOARD = "decimal(6,1)"

_FUNDING = ", ".join(f"funding_{p} {MONEY}" for p in ("total", "lp", "cp", "fdk", "cc", "eo", "chr"))
_MINUTES_PAST = ", ".join(f"meeting_minutes_minus_{i} string" for i in range(1, 25))

SCHEMAS: dict[str, str] = {
    "boards": f"board_number {BOARD}, board_name string, analyst string, region string",
    "contacts": "name string, email string, role string, manager string",
    "projects": (
        f"project_id string, parent_id string, board_number {BOARD}, board_name string, "
        "project_name string, project_name_official string, project_type string, "
        "project_category string, ori_fy_drop string, date_ori date, date_atp date, "
        f"{_FUNDING}, scope_otg_added int, scope_cc_spaces_added int, location_address string, "
        "location_city string, location_postal_code string, location_latitude double, "
        "location_longitude double"
    ),
    "project_status": (
        "project_id string, primary_capital_project boolean, construction_status string, "
        "date_construction date, date_opening date"
    ),
    "commitments": (
        "event_id string, project_id string, date_site_purchase date, date_construction date, "
        "date_substantial_completion date, date_opening date, date_completion date"
    ),
    "project_events": (
        "project_id string, event_number int, event_id string, event_type string, "
        "event_date date, result string, project_description string, approval_note string, "
        f"analyst_assessment string, funding_total {MONEY}, funding_cc {MONEY}, "
        f"cumulative_funding {MONEY}, scope_otg_added int, scope_cc_spaces_added int"
    ),
    "history": (
        f"project_id string, seq bigint, board_number {BOARD}, date_meeting date, "
        "date_harvest date, file string, path string, project_name string, record_status string, "
        "construction_status string, site_status string, design_status string, "
        "meeting_minutes string, cost_basis string, pretender_package_type string, "
        "posttender_package_type string, pre_tender_complete string, post_tender_complete string, "
        "pre_tender_documents_reviewed string, post_tender_documents_reviewed string, "
        "date_site_purchase date, date_construction date, date_substantial_completion date, "
        f"date_opening date, date_completion date, cost_total {MONEY}, "
        "square_footage_new double, square_footage_reno double, comments string"
    ),
    "manifest": "path string, file string, mtime timestamp, length bigint",
    "form_headers": (
        "path string, board_number_name string, date_meeting string, error_count int, "
        "missing_data_count int, meeting_minutes_general_current string"
    ),
    "form_rows": (
        "path string, seq bigint, project_id string, project_type string, project_category string, "
        "record_status string, construction_status string, site_status string, design_status string, "
        "meeting_minutes string, cost_basis string, pretender_package_type string, "
        "posttender_package_type string, date_site_purchase string, date_construction string, "
        "date_substantial_completion string, date_opening string, date_completion string, "
        "square_footage_new string, square_footage_reno string, cost_land string, "
        "cost_building string, cost_total string, error_explained_23 string, "
        "error_explained_30 string, risk_type string, risk_rating string, "
        f"funding_source_note string, {_MINUTES_PAST}"
    ),
    "form_basic": (
        "path string, seq bigint, project_id string, project_name string, "
        "project_name_official string, project_type string, project_category string, "
        "location_address string, location_city string, location_postal_code string, "
        "location_latitude double, location_longitude double, sign_installed string, "
        "date_opening_ceremony string, basic_project_info_comments string"
    ),
    "workbook_files": "path string, content binary",
    "form_layouts": (
        "field_id string, form string, part string, name string, sheet string, col int, row_from int, row_to int"
    ),
    "approved_projects": (
        "project_id string, project_name string, site_purchase_date string, construction_date string, "
        "opening_date string, completion_date string"
    ),
    "period_report": (
        f"project_id string, period string, project_name_long string, board_number {BOARD}, "
        "board_name string, project_type string, project_catigory string, ori_sy string, "
        "construction_status string, scope_sqft_new int, scope_sqft_retro int, "
        "design_status string, site_ownership_status string, ori_date date, "
        "site_purchase_date date, atp_anticipated_date date, atp_date date, "
        "construction_date date, substantial_completion_date date, opening_date date, "
        "completion_date date, "
        + ", ".join(f"{p}_funding {MONEY}" for p in ("lp", "cp", "fdk", "cc", "eo", "chr", "other", "total"))
        + f", cost_estimate_basis string, "
        + ", ".join(f"{p}_cost {MONEY}" for p in ("land", "building", "fte", "total"))
        + ", "
        + ", ".join(f"{p}_remaining {MONEY}" for p in ("fdk", "cc", "eo", "other"))
        + f", gross_total_remaining {MONEY}, net_total_remaining {MONEY}, "
        f"project_savings {MONEY}, total_savings {MONEY}, spending_total_perc double, "
        "review_flag string, cost_comments string, comments string"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a stored table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).history``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def replaced(self, name: str, table: DataFrame) -> Tables:
        """The same tables, but ``table`` in the place of one of them."""
        other = Tables(self.spark, self.root)
        other._cache = {**self._cache, name: table}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
