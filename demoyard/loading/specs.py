"""Specifications of the source folders that a demo loads."""

from dataclasses import dataclass

from demoyard.errors import InvalidSpec

LANDING_FORMATS = ("csv", "json", "parquet")


@dataclass(frozen=True)
class FolderSpec:
    """A folder of data files and its destination: a table, a landing folder or both.

    `layout` is the DDL schema of the CSV or JSON records. If omitted, the schema is inferred.
    """

    source_folder: str
    source_format: str
    table_name: str | None = None
    landing_folder: str | None = None
    layout: str | None = None

    def __post_init__(self):
        if not self.table_name and not self.landing_folder:
            raise InvalidSpec(
                f"{self.source_folder} needs a target table or a landing folder"
            )


SPEND = FolderSpec(
    "marketing/spend",
    "csv",
    "spend",
    layout="""spend_id string, campaign_code string, spend_date date, amount decimal(12,2),
              note string""",
)
FEEDBACK = FolderSpec(
    "marketing/feedback",
    "json",
    "feedback",
    layout="""feedback_id string, campaign_code string, customer_id string, rating int,
              comment string, device struct<os string>""",
)
