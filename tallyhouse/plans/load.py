"""Stage one: raw inputs to the four normalized tables.

One scan of all batches numbers the accepted records in source order
(``txnID``), derives both dimensions from the numbered records (first
appearance wins, so one pass equals the file-by-file load), and resolves
names to keys with joins.  The source records are shuffled and written once, in source
order and with their texts, which rejects and audits need; later steps read only parsed
values and names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from .. import schemas
from ..config import materialize
from ..functions.parsing import parse_roster_id
from ..operators.dimensions import first_seen, first_value
from ..operators.lookups import look_up
from ..operators.sequence import assign_sequence, number_tagged, tagged, without_gaps
from ..sources.inputs import RawInputs
from ..sources.xml import (ROSTER_PATTERN, TXN_PATTERN, require_well_formed, scan_roster,
                           select_documents)
from .records import ordered_records, source_order, xml_records


class LoadError(ValueError):
    """Input that must stop a load before anything is written."""


@dataclass
class NormalizedTables:
    """The checked and numbered records; the tables made of them are built when first used."""
    records: DataFrame      # every source record, as written and as parsed
    accepted: DataFrame     # the accepted ones with their txnID and parsed values
    reps: DataFrame
    keep_transactions: bool = True

    @cached_property
    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        return build_dimensions(self.accepted)

    @property
    def products(self) -> DataFrame:
        return self.dimensions[0]

    @property
    def customers(self) -> DataFrame:
        return self.dimensions[1]

    @cached_property
    def transactions(self) -> DataFrame:
        """salestxn plus each record's src_file and src_pos."""
        return self._resolved("src_file", "src_pos")

    @cached_property
    def salestxn(self) -> DataFrame:
        # Looked up without the records' places, which would take up much of a shuffle.
        return salestxn_of(self._resolved())

    def _resolved(self, *places: str) -> DataFrame:
        found = resolve_keys(self.accepted, self.products, self.customers).select(
            *schemas.SALESTXN.fieldNames(), *places)
        return materialize(found) if self.keep_transactions else found

    @property
    def rejects(self) -> DataFrame:
        return rejects_of(self.records)


# ---------------------------------------------------------------- reps

def roster_records(rep_xml: DataFrame, pattern: str | None = ROSTER_PATTERN,
                   validate: bool = True) -> DataFrame:
    """Rep records of the roster documents (all documents when ``pattern`` is
    None) with ``repID`` parsed from rID."""
    return (scan_roster(rep_xml, pattern, validate, only_reps=True)
            .withColumn("repID", parse_roster_id("rID")))


def validate_roster(recs: DataFrame, key: list[str] = ("repID",)) -> None:
    """Fail when a value is missing, an rID is not an integer, or two different
    records share a repID (within a document, when ``key`` names that too)."""
    missing = (F.col("rID").isNull() | F.col("repID").isNull() | F.col("firstName").isNull()
               | F.col("lastName").isNull() | F.col("territory").isNull())
    per_id = (recs.groupBy(*key)
              .agg(F.count_if(missing).alias("bad"),
                   F.count_distinct(F.struct("firstName", "lastName", "territory"))
                   .alias("versions")))
    clash = (F.col("versions") > 1) & F.col("repID").isNotNull()
    found = per_id.agg(F.sum("bad").alias("bad"), F.count_if(clash).alias("clashes"),
                       F.min(F.when(clash, F.col("repID"))).alias("first")).first()
    if found["bad"]:
        raise LoadError(f"rep roster: {found['bad']} record(s) with a missing value or "
                        "non-integer rID")
    if found["clashes"]:
        raise LoadError(f"rep roster: {found['clashes']} repID(s) shared by different "
                        f"records, the first {found['first']}")


def build_reps(rep_xml: DataFrame, pattern: str = ROSTER_PATTERN, validate: bool = True,
               documents_checked: bool = False) -> DataFrame:
    """The rep dimension: one row per repID; identical repeated records once.
    The roster is parsed once; validation reads the parsed records."""
    recs = materialize(roster_records(rep_xml, pattern, validate and not documents_checked))
    if validate:
        validate_roster(recs)
    return (recs.select("repID", "firstName", "lastName", "territory")
            .dropDuplicates(["repID"]).to(schemas.REPS))


# ---------------------------------------------------------------- transactions

# What later steps need of an accepted record; its texts stay with the source records.
LOADED = ["src_file", "src_pos", "source", "prod", "cust", "country", "rep_id",
          "parsed_date", "qty_value", "amount_value"]


def number_accepted(records: DataFrame, order: list[str] | None = None, start: int = 0) -> DataFrame:
    """Accepted records numbered ``txnID`` start+1.. in ``order``, else in source order.

    Records that were stored in source order with their tags are not sorted again."""
    if order is None and "_seq_tag" in records.columns:
        stored = records.where("accepted").select(*LOADED, "_seq_tag")
        if without_gaps(stored):
            return materialize(number_tagged(stored, "txnID", start))
    order = order or source_order()
    kept = records.where("accepted").select(*dict.fromkeys([*order, *LOADED]))
    return assign_sequence(kept, order, "txnID", start=start)


def customer_members(numbered: DataFrame) -> DataFrame:
    """Distinct customers with their first record and first non-null country."""
    return first_seen(numbered, "cust", "txnID",
                      extra=[first_value("country", "txnID").alias("country")])


def build_dimensions(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products and customers numbered in one pass: members of both kinds are
    numbered together in (kind, first appearance) order, products first, and
    customer keys are shifted down by the number of products.  One sort and
    one write serve both dimensions."""
    prods = first_seen(numbered, "prod", "txnID").select(
        F.lit(0).alias("kind"), F.col("prod").alias("name"), "first_order",
        F.lit(None).cast("string").alias("country"))
    custs = customer_members(numbered).select(
        F.lit(1).alias("kind"), F.col("cust").alias("name"), "first_order", "country")
    both = assign_sequence(prods.unionByName(custs), ["kind", "first_order"], "seq")
    n_products = both.agg(F.count_if(F.col("kind") == 0)).first()[0]
    products = (both.where(F.col("kind") == 0)
                .select(F.col("seq").alias("prodID"), F.col("name").alias("prod"))
                .to(schemas.PRODUCTS))
    customers = (both.where(F.col("kind") == 1)
                 .select((F.col("seq") - F.lit(n_products)).alias("custID"),
                         F.col("name").alias("cust"), "country")
                 .to(schemas.CUSTOMERS))
    return products, customers


def resolve_keys(numbered: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Swap product and customer names for their keys.  The result keeps the
    record's location (src_file, src_pos) next to the salestxn columns.

    Names that carry a large share of the records, such as a wholesale customer, are looked
    up without a shuffle (see ``operators.lookups``)."""
    with_prod = look_up(numbered, products, "prod", spread="txnID")
    with_cust = look_up(with_prod, customers.select("cust", "custID"), "cust", spread="txnID")
    return with_cust.select(
        "txnID", "prodID", "custID", F.col("rep_id").alias("repID"),
        F.col("parsed_date").alias("date"), F.col("qty_value").alias("qty"),
        F.col("amount_value").alias("amount"), "src_file", "src_pos")


def salestxn_of(transactions: DataFrame) -> DataFrame:
    return transactions.select(*schemas.SALESTXN.fieldNames()).to(schemas.SALESTXN)


def rejects_of(records: DataFrame) -> DataFrame:
    return (records.where(~F.col("accepted"))
            .select("src_file", "src_pos", "reason", *schemas.RECORD_FIELDS)
            .to(schemas.REJECTS))


def checked_records(raw: RawInputs, pattern: str = TXN_PATTERN) -> DataFrame:
    """Every source record once with its parsed values, as ``ordered_records`` gives them.
    Malformed matching documents raise first."""
    batches = materialize(select_documents(raw.txn_xml, pattern))
    others = require_well_formed(batches, "transaction batch")
    from_xml = materialize(xml_records(batches, pattern, others))  # sorting reads its input twice
    return ordered_records(raw.txn_feed, from_xml)


def build_normalized(raw: RawInputs, pattern: str = TXN_PATTERN,
                     roster_pattern: str = ROSTER_PATTERN, keep_transactions: bool = True
                     ) -> NormalizedTables:
    """All four tables (and the rejects) from one consistent read of the inputs.

    Malformed matching documents or a failing roster raise before any result
    exists.  A job that writes the transactions once, and reads them there, needs no copy
    of them beforehand: ``keep_transactions=False``.
    """
    # Every document the load reads is checked before any parsing.
    require_well_formed(select_documents(raw.rep_xml, roster_pattern), "rep roster", "rep")
    ordered = checked_records(raw, pattern)
    reps = build_reps(raw.rep_xml, roster_pattern, documents_checked=True)
    stored = materialize(tagged(ordered))
    records = stored.drop("_seq_tag")
    accepted = number_tagged(stored.where("accepted").select(*LOADED, "_seq_tag"), "txnID")
    return NormalizedTables(records, accepted, reps, keep_transactions)
