"""Declared schemas of the source tables, as stored.

Reading with a declared schema keeps a job from silently changing shape
when a file arrives with different inferred types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 26 precomputed statement measures, stored as decimal(18,4).
MEASURES: tuple[str, ...] = (
    "cashandequivalents", "commonsharecapital", "currentratio", "dcfcffrmoperact",
    "dcfcffromfinact", "dcfcffrominvestact", "debttoequity", "ebit", "ebitda",
    "ebitdamargin", "goodwill", "grossprofit", "grossprofitmargin", "netfixedassets",
    "netprofit", "netprofitmargin", "profitbeforetax", "quickratio", "returnonassets",
    "returnontoteqres", "salesrevenues", "sharepremium", "totalassets",
    "totalliabilities", "totequityreserves", "workingcapital",
)

MEASURE_TYPE = DecimalType(18, 4)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RATINGS = _s(
    ("scenarioid", LongType()),
    ("entityid", StringType()),
    ("financialcontext", StringType()),
    ("approveddate", TimestampNTZType()),
    ("updateddate_", TimestampNTZType()),
    ("sourcepopulateddate_", TimestampNTZType()),
    ("isdeleted_", BooleanType()),
    ("islatestapprovedscenario", BooleanType()),
    ("isprimary", BooleanType()),
    ("modelid", StringType()),
)

BALANCES = _s(
    ("financialid", StringType()),
    ("statementid", StringType()),
    ("versionid_", LongType()),
    ("sourcepopulateddate_", TimestampNTZType()),
    ("accountid", StringType()),
    ("originrounding", StringType()),
    ("originbalance", StringType()),
)

STATEMENTS = _s(
    ("pkid_", StringType()),
    ("entityid", StringType()),
    ("financialid", StringType()),
    ("statementid", StringType()),
    ("sourcepopulateddate_", TimestampNTZType()),
    ("statementyear", IntegerType()),
    ("statementmonths", IntegerType()),
    ("statementdatekey_", IntegerType()),
    ("analyst", StringType()),
    *((m, MEASURE_TYPE) for m in MEASURES),
)

ENTITIES = _s(
    ("entityid", StringType()),
    ("versionid_", IntegerType()),
    ("cdicode", StringType()),
    ("gc18", StringType()),
    ("entityname", StringType()),
    ("sourcepopulateddate_", TimestampNTZType()),
)

ENTITY_FACTS = _s(
    ("entityid", StringType()),
    ("versionid_", IntegerType()),
    ("cdicode", StringType()),
    ("gc18", StringType()),
    ("isactive", BooleanType()),
)

BALANCES_LATEST = _s(
    ("financialid", StringType()),
    ("statementid", StringType()),
    ("accountid", StringType()),
    ("versionid_", LongType()),
    ("originrounding", StringType()),
    ("originbalance", DecimalType(19, 2)),
    ("sourcepopulateddate_", TimestampNTZType()),
)

RUN_PARAMETERS = _s(("id_", IntegerType()), ("ref_date", DateType()))

REPORT_RUNS = _s(("run_id", LongType()), ("ref_date", DateType()), ("read_at", TimestampNTZType()), ("committed_at", TimestampNTZType()))

SCHEMAS: dict[str, StructType] = {
    "ratings": RATINGS,
    "balances": BALANCES,
    "statements": STATEMENTS,
    "entities": ENTITIES,
    "entity_facts": ENTITY_FACTS,
    "balances_latest": BALANCES_LATEST,
    "run_parameters": RUN_PARAMETERS,
    "rating_simulations": RATINGS,
    "report_runs": REPORT_RUNS,
}
