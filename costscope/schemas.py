"""Declared schemas of the inputs.

Files are always read with these schemas, never with inference, so a file
with a missing or renamed column fails loudly at planning time instead of
silently producing NULLs in one part of a large job.
"""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


STR = StringType()
TS = TimestampType()

BILLING_EXPORT = _s(
    ("billing_account_id", STR),
    ("service", _s(("id", STR), ("description", STR))),
    ("sku", _s(("id", STR), ("description", STR))),
    ("usage_start_time", TS),
    ("usage_end_time", TS),
    ("project", _s(("id", STR), ("number", STR), ("name", STR))),
    ("labels", ArrayType(_s(("key", STR), ("value", STR)))),
    ("location", _s(("location", STR), ("country", STR), ("region", STR), ("zone", STR))),
    ("resource", _s(("name", STR), ("global_name", STR))),
    ("export_time", TS),
    ("cost", DoubleType()),
    ("currency", STR),
    ("currency_conversion_rate", DoubleType()),
    ("usage", _s(("amount", DoubleType()), ("unit", STR))),
    ("credits", ArrayType(_s(("name", STR), ("amount", DoubleType()), ("type", STR)))),
    ("invoice", _s(("month", STR))),
    ("cost_type", STR),
)

SCOPED_INSTANCES = _s(
    ("project_id", STR),
    ("scope", STR),
    (
        "instances",
        ArrayType(
            _s(
                ("id", LongType()),
                ("name", STR),
                ("zone", STR),
                ("status", STR),
                ("machine_type", STR),
                ("labels", MapType(STR, STR)),
                ("creation_timestamp", STR),
            )
        ),
    ),
)

SCOPED_DISKS = _s(
    ("project_id", STR),
    ("scope", STR),
    (
        "disks",
        ArrayType(
            _s(
                ("id", LongType()),
                ("name", STR),
                ("size_gb", LongType()),
                ("type_", STR),
                ("users", ArrayType(STR)),
                ("status", STR),
                ("last_detach_timestamp", STR),
            )
        ),
    ),
)

SCOPED_ADDRESSES = _s(
    ("project_id", STR),
    ("scope", STR),
    (
        "addresses",
        ArrayType(
            _s(
                ("id", LongType()),
                ("name", STR),
                ("address", STR),
                ("region", STR),
                ("status", STR),
                ("address_type", STR),
                ("users", ArrayType(STR)),
            )
        ),
    ),
)

METRIC_SERIES = _s(
    ("project_id", STR),
    ("metric", _s(("type", STR), ("labels", MapType(STR, STR)))),
    ("resource", _s(("type", STR), ("labels", MapType(STR, STR)))),
    (
        "points",
        ArrayType(
            _s(
                ("interval", _s(("start_time", TS), ("end_time", TS))),
                ("value", _s(("double_value", DoubleType()))),
            )
        ),
    ),
)

BUDGETS = _s(
    ("budget", STR),
    ("display_name", STR),
    ("billing_account_id", STR),
    ("projects", ArrayType(STR)),
    ("amount_usd", DecimalType(18, 2)),
    ("currency", STR),
    ("calendar_period", STR),
    ("thresholds", ArrayType(_s(("threshold_percent", DecimalType(5, 4)), ("spend_basis", STR)))),
)

# Earlier listings: the same pages, each with the time its project was listed.
LISTED_AT = StructField("listed_at", TS, True)

TABLES = {
    "billing_export": BILLING_EXPORT,
    "scoped_instances": SCOPED_INSTANCES,
    "scoped_disks": SCOPED_DISKS,
    "scoped_addresses": SCOPED_ADDRESSES,
    "metric_series": METRIC_SERIES,
    "budgets": BUDGETS,
    "instance_listings": StructType([*SCOPED_INSTANCES, LISTED_AT]),
    "disk_listings": StructType([*SCOPED_DISKS, LISTED_AT]),
    "address_listings": StructType([*SCOPED_ADDRESSES, LISTED_AT]),
}
