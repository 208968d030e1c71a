"""Declared sources: the registry master, its satellites, the label lines and the code standards.

Each company table ends with the same three key columns: the company id ``chanle_id``, a collection time and
``company_name``. A spec names the table's own columns and its role, and yields the declared Spark schema
(``bigint`` id, ``string`` everything else) so that text such as ``'0123'`` keeps its leading zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = "chanle_id"
NAME = "company_name"
MASTER_TIME = "gather_time"
SATELLITE_TIME = "company_gather_time"


@dataclass(frozen=True)
class SourceSpec:
    """One source table.

    ``kind`` is ``master``, ``attribute`` (reduced to one row per company), ``event`` (reduced to a count plus
    the newest row), ``labels`` or ``lookup``. ``count_column`` and ``source_label`` name an event table's count
    feature and its label in per-source reports.
    """

    name: str
    kind: str
    own_columns: tuple[str, ...]
    time_column: str | None = None
    count_column: str | None = None
    source_label: str | None = None

    @property
    def keyed(self) -> bool:
        return self.kind in ("master", "attribute", "event")

    @property
    def columns(self) -> tuple[str, ...]:
        if self.keyed:
            return self.own_columns + (ID, self.time_column, NAME)
        return self.own_columns

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != ID)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.LongType() if c == ID else T.StringType(), True) for c in self.columns]
        )


REGISTRY = SourceSpec(
    "company_registry",
    "master",
    (
        "company_regis_capital",
        "company_operat_state",
        "company_type",
        "company_currency",
        "company_registration_time",
        "company_area_code",
        "company_industry",
    ),
    MASTER_TIME,
)
CONTACT = SourceSpec(
    "contact_info", "attribute", ("company_email", "company_telephone", "company_web_site_url"), SATELLITE_TIME
)
CUSTOMS_RATING = SourceSpec("customs_rating", "attribute", ("business_level",), SATELLITE_TIME)
CUSTOMS_CREDIT = SourceSpec(
    "customs_credit",
    "attribute",
    ("company_annual_report", "company_cancellate_no", "company_credit_level"),
    SATELLITE_TIME,
)
BUSINESS_CHANGES = SourceSpec(
    "business_changes", "event", ("change_time",), SATELLITE_TIME, "business_change_num", "business_change"
)
SENIOR_MANAGERS = SourceSpec(
    "senior_managers", "event", ("company_employee_name",), SATELLITE_TIME, "senior_manager_num", "senior_manager"
)
OUTBOUND_INVESTMENTS = SourceSpec(
    "outbound_investments",
    "event",
    ("investment_company_name",),
    SATELLITE_TIME,
    "outbound_investment_num",
    "outbound_investment",
)
EXECUTE_PERSONS = SourceSpec(
    "execute_persons",
    "event",
    ("execute_type", "execute_perform"),
    SATELLITE_TIME,
    "execute_persons_num",
    "execute_persons",
)
SCORE_LABELS = SourceSpec("score_labels", "labels", ("line",))
ECONOMIC_CATEGORY = SourceSpec("economic_category", "lookup", ("category_code", "category_name", "main_category"))
COMPANY_TYPE_STANDARD = SourceSpec("company_type_standard", "lookup", ("company_type_name", "company_main_type_name"))
DISTRICT_CODES = SourceSpec("district_codes", "lookup", ("district_symbol", "district_name"))

# Attribute satellites in fold order: customs rating, contact, customs credit.
ATTRIBUTES: tuple[SourceSpec, ...] = (CUSTOMS_RATING, CONTACT, CUSTOMS_CREDIT)
# Event satellites in fold order.
EVENTS: tuple[SourceSpec, ...] = (BUSINESS_CHANGES, SENIOR_MANAGERS, OUTBOUND_INVESTMENTS, EXECUTE_PERSONS)
SATELLITES: tuple[SourceSpec, ...] = (CONTACT, CUSTOMS_RATING, CUSTOMS_CREDIT) + EVENTS
COMPANY_TABLES: tuple[SourceSpec, ...] = (REGISTRY,) + SATELLITES
LOOKUPS: tuple[SourceSpec, ...] = (ECONOMIC_CATEGORY, COMPANY_TYPE_STANDARD, DISTRICT_CODES)

CATALOG: dict[str, SourceSpec] = {s.name: s for s in COMPANY_TABLES + (SCORE_LABELS,) + LOOKUPS}
