"""pacekeeper: load fitness-activity API responses into analysis-ready Spark tables.

The package turns recorded or live REST responses (listing pages and activity
detail documents) into a fixed 64-column activity table, with the checks,
reports and child tables a data team needs around such a load.  Every step is a
DataFrame operator; nothing is collected to the driver.
"""

from pacekeeper.schema import ACTIVITY_SCHEMA, COLUMN_NAMES, PAYLOAD_COLUMNS, TABLE_NAME

__all__ = ["ACTIVITY_SCHEMA", "COLUMN_NAMES", "PAYLOAD_COLUMNS", "TABLE_NAME"]
