"""Publishing the fact tables to an external SQL warehouse over JDBC, and
stage-one and stage-two writes to a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from .. import schemas
from ..config import materialize, temporary_stage
from ..sources.database import column_types, read_jdbc, replace_rows, stored_version
from ..sources.tables import read_replaced, replace_table
from .incremental import IncrementalState
from .integrity import check_column_limits
from .load import NormalizedTables
from .refresh import changed_months, month_facts


class LimitViolation(ValueError):
    """A value does not fit the warehouse's declared column types."""


FACTS = {"product_facts": schemas.PRODUCT_FACTS, "rep_facts": schemas.REP_FACTS}
FACT_TYPES = {name: column_types(schema, {"quarter": 30}, bigint={"totalSold"}) for name, schema in FACTS.items()}
VERSION_TABLE = "facts_version"  # which version of the sales tables the published facts follow


def require_within_limits(facts: dict[str, DataFrame]) -> None:
    """Fail when a value of a published column does not fit its declared type."""
    bad = check_column_limits(facts).where(F.col("violations") > 0).collect()
    if bad:
        cols = ", ".join(f"{r.table_name}.{r.column_name} ({r.violations})" for r in bad)
        raise LimitViolation(f"values beyond the warehouse column types: {cols}")


def publish_facts(pf: DataFrame, rf: DataFrame, url: str, options: dict) -> DataFrame:
    """Check column limits, then replace ``product_facts`` and ``rep_facts`` in the database,
    both at once; returns product_facts read back."""
    facts = {"product_facts": pf, "rep_facts": rf}
    require_within_limits(facts)
    with temporary_stage(pf.sparkSession):
        replace_rows(facts, url, options, FACT_TYPES, measure="totalSold")
    return read_facts_table(pf.sparkSession, url, "product_facts", options)


def publish_changes(state: IncrementalState, reps: DataFrame, url: str, options: dict) -> None:
    """Bring the facts in the database up to the latest version of the sales tables.

    Only months whose facts changed since the version they follow are computed and replaced.
    The version is stored with them, so a run that was stopped is caught up by the next.
    """
    since, latest = stored_version(state.spark, url, options, VERSION_TABLE), state.version.number
    if since == latest:
        return
    months = changed_months(state, since)
    with temporary_stage(state.spark):
        facts = {name: materialize(df) for name, df in month_facts(state, reps, months).items()}
        require_within_limits(facts)
        replaced = f"{{year}} * 100 + {{month}} IN ({', '.join(map(str, months)) or 0})"
        replace_rows(facts, url, options, FACT_TYPES, "totalSold", replaced, (VERSION_TABLE, latest))


def read_facts_table(spark: SparkSession, url: str, table: str, options: dict, num_partitions: int = 12,
                     lower: int | None = None, upper: int | None = None) -> DataFrame:
    """A fact table from the database: product_facts in parallel ranges of prodID, rep_facts of repID."""
    key = {"product_facts": "prodID", "rep_facts": "repID"}[table]
    return read_jdbc(spark, url, table, options, key, num_partitions, lower, upper, FACTS[table])


def write_normalized(t: NormalizedTables, folder: str) -> dict:
    """Replace reps, products, customers, salestxn and rejects under ``folder``, with checks
    of their keys and required values."""
    replace_table(t.rejects, f"{folder}/rejects", schemas.REJECTS)
    return {"reps": write_checked(t.reps, f"{folder}/reps", schemas.REPS, "repID", gap_free=False),
            "products": write_checked(t.products, f"{folder}/products", schemas.PRODUCTS, "prodID"),
            "customers": write_checked(t.customers, f"{folder}/customers", schemas.CUSTOMERS, "custID",
                                       optional=["country"]),
            "salestxn": write_checked(t.salestxn, f"{folder}/salestxn", schemas.SALESTXN, "txnID"),
            "rejects": read_replaced(t.rejects.sparkSession, f"{folder}/rejects", schemas.REJECTS)}


def write_checked(df: DataFrame, path: str, schema: T.StructType, key: str, gap_free: bool = True,
                  optional: list[str] = ()) -> DataFrame:
    """Replace a table and fail if its key is not unique (and 1..n where ``gap_free``) or a
    required value is missing.

    Rows, nulls and the range of keys are counted while the rows are written; only whether a
    key repeats is read from the table, from that one column.
    """
    required = [c for c in schema.fieldNames() if c not in optional]
    seen = Observation()
    written = replace_table(
        df.observe(seen, F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi"),
                   F.count_if(F.greatest(*[F.col(c).isNull() for c in required])).alias("nulls")),
        path, schema)
    s = seen.get
    whole = not gap_free or s["n"] == 0 or (s["lo"] == 1 and s["hi"] == s["n"])
    if s["nulls"] or not whole or written.select(key).distinct().count() != s["n"]:
        raise ValueError(f"{path}: written table fails its key or required-value checks")
    return written


def write_facts(pf: DataFrame, rf: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Replace product_facts and rep_facts under ``folder``, partitioned by year
    so year filters prune files."""
    return write_fact("product_facts", pf, folder), write_fact("rep_facts", rf, folder)


def write_fact(name: str, facts: DataFrame, folder: str) -> DataFrame:
    return replace_table(facts, f"{folder}/{name}", FACTS[name], ["year"])
