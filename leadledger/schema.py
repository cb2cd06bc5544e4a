"""Export schemas: fields, sheet headers, types and defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import Enum

# A row's original position in an exported table or the uploaded workbooks. Lower is earlier.
POSITION_COLUMN = "row_pos"
SHEET_POSITION_COLUMNS = ("file_id", "sheet_row")

UNKNOWN = "Unknown"
NO_LOST_REASON = "None"


class Kind(Enum):
    """The data type that a cell's text is parsed as."""

    TEXT = "text"
    TIME = "time"
    WHOLE = "whole number"
    MONEY = "money"
    FLAG = "flag"

    @property
    def sql_type(self) -> str:
        return _SQL_TYPES[self]


_SQL_TYPES = {
    Kind.TEXT: "string",
    Kind.TIME: "timestamp_ntz",
    Kind.WHOLE: "bigint",
    Kind.MONEY: "decimal(18,2)",
    Kind.FLAG: "bigint",
}


@dataclass(frozen=True)
class Field:
    """A column definition in an export schema.

    ``fill`` is the default that cleaning applies to missing or unparseable cells. If a sheet has
    a ``replaced_by`` column, it overrides the ``header`` column, which is dropped. The
    ``fallback`` column is used only when ``header`` is missing, and is otherwise left unchanged.
    """

    name: str
    header: str
    kind: Kind = Kind.TEXT
    required: bool = False
    fill: str | int | None = None
    replaced_by: str | None = None
    fallback: str | None = None

    @property
    def headers(self) -> tuple[str, ...]:
        """The sheet headers that map to this field, in order of precedence."""
        return tuple(filter(None, (self.replaced_by, self.header, self.fallback)))


@dataclass(frozen=True)
class Entity:
    """An export's schema. Rows that differ only in ``identifiers`` are duplicates."""

    name: str
    table: str
    fields: tuple[Field, ...]
    identifiers: tuple[str, ...] = ()

    @property
    def slug(self) -> str:
        """The name used for folders, arguments and command-line choices."""
        return self.name.lower()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


CALLS = Entity(
    "Calls",
    "crm_calls",
    (
        Field("id", "Id"),
        Field("contact_id", "CONTACTID"),
        Field("call_start_time", "Call Start Time", Kind.TIME, required=True),
        Field(
            "duration_seconds",
            "Call Duration (in seconds)",
            Kind.WHOLE,
            required=True,
            fill=0,
        ),
        Field("call_status", "Call Status", required=True, fill="Not Answered"),
        Field("call_type", "Call Type", required=True, fill=UNKNOWN),
        Field("scheduled_in_crm", "Scheduled in CRM", Kind.FLAG, required=True),
        Field("call_owner_name", "Call Owner Name"),
    ),
    identifiers=("id", "contact_id"),
)

CONTACTS = Entity(
    "Contacts",
    "crm_contacts",
    (
        Field("id", "Id"),
        Field("contact_owner_name", "Contact Owner Name", required=True, fill=UNKNOWN),
        Field("created_time", "Created Time", Kind.TIME, required=True),
        Field("modified_time", "Modified Time", Kind.TIME, required=True),
    ),
    identifiers=("id",),
)

DEALS = Entity(
    "Deals",
    "crm_deals",
    (
        Field("id", "Id"),
        Field("contact_id", "Contact Name"),
        Field("deal_owner_name", "Deal Owner Name", fallback="Created By"),
        Field(
            "created_time",
            "Created Time",
            Kind.TIME,
            required=True,
            replaced_by="Created_Time",
        ),
        Field("closing_date", "Closing Date", Kind.TIME, required=True),
        Field("stage", "Stage", required=True, fill=UNKNOWN),
        Field(
            "initial_amount_paid",
            "Initial Amount Paid",
            Kind.MONEY,
            required=True,
            fill=0,
        ),
        Field(
            "offer_total_amount",
            "Offer Total Amount",
            Kind.MONEY,
            required=True,
            fill=0,
        ),
        Field("source", "Source"),
        Field("product", "Product", required=True, fill="Not Specified"),
        Field("city", "City", required=True, fill=UNKNOWN),
        Field("lost_reason", "Lost Reason", required=True, fill=NO_LOST_REASON),
        Field("language_level", "Level of Deutsch"),
        Field("quality", "Quality"),
        Field("course_duration", "Course duration", Kind.WHOLE),
        Field("months_of_study", "Months of study", Kind.WHOLE),
        Field("campaign", "Campaign"),
        Field("notes", "Notes"),
    ),
    identifiers=("id",),
)

SPEND = Entity(
    "Spend",
    "ad_spend",
    (
        Field("spend_date", "Date", Kind.TIME, required=True),
        Field("source", "Source", required=True, fill=UNKNOWN),
        Field("campaign", "Campaign", required=True, fill=UNKNOWN),
        Field("impressions", "Impressions", Kind.WHOLE, fill=0),
        Field("clicks", "Clicks", Kind.WHOLE, fill=0),
        Field("spend", "Spend", Kind.MONEY, fill=0),
        Field("ad_name", "Ad Name"),
    ),
)

ENTITIES = (CALLS, CONTACTS, DEALS, SPEND)

# The school's internal post-sale records, read the same way as the exports.
PAYMENTS = Entity(
    "Payments",
    "course_payments",
    (
        Field("id", "Id", required=True),
        Field("deal_id", "Deal Id", required=True),
        Field("payment_time", "Payment Time", Kind.TIME, required=True),
        Field("amount", "Amount", Kind.MONEY, required=True, fill=0),
    ),
)

VISITS = Entity(
    "Visits",
    "lesson_visits",
    (
        Field("deal_id", "Deal Id", required=True),
        Field("visit_time", "Visit Time", Kind.TIME, required=True),
    ),
)


class MissingColumnsError(ValueError):
    """Raised before processing starts when an input is missing required columns."""

    def __init__(self, absent: Mapping[str, Iterable[str]]) -> None:
        self.absent = {name: list(columns) for name, columns in absent.items()}
        super().__init__(
            "; ".join(
                f"{name} lacks {', '.join(columns)}"
                for name, columns in self.absent.items()
            )
        )
