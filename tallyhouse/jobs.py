"""Job entry points: each takes a SparkSession and an input folder holding
``rep_xml``, ``txn_xml`` and ``txn_feed`` (Parquet), runs one job over the
whole inputs and returns its result as a DataFrame.

Jobs that must write tables but are given only an input folder write under a
fresh folder inside the session's checkpoint folder; the ``*_to`` functions in
the plan modules take explicit output locations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import reports
from .plans.catalog import warehouse

DEFAULT_YEAR = 2020
DEFAULT_K = 5


def _wh(spark: SparkSession, folder: str):
    return warehouse(spark, folder)


# ---------------------------------------------------------------- warehouse queries

def quarterly_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.quarterly_sales(_wh(spark, folder).product_facts, year)


def quarterly_sales_for_product(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                                product: str | None = None) -> DataFrame:
    """Quarterly totals of one product; without a name, the year's best seller."""
    pf = _wh(spark, folder).product_facts
    if product is None:
        best = reports.best_selling_product(pf, year).first()
        product = best.prodName if best else ""
    return reports.quarterly_sales_for_product(pf, year, product)


def quarterly_sales_for_product_ci(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                                   product: str | None = None) -> DataFrame:
    pf = _wh(spark, folder).product_facts
    if product is None:
        best = reports.best_selling_product(pf, year).first()
        product = best.prodName.upper() if best else ""
    return reports.quarterly_sales_for_product_ci(pf, year, product)


def best_selling_product(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
                         ) -> DataFrame:
    return reports.best_selling_product(_wh(spark, folder).product_facts, year)


def sales_per_rep(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.sales_per_rep(_wh(spark, folder).rep_facts, year)


def top_reps_global_limit(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return reports.top_reps_global_limit(_wh(spark, folder).rep_facts, k)


def top_reps_per_year(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return reports.top_reps_per_year(_wh(spark, folder).rep_facts, k)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales(_wh(spark, folder).rep_facts)


def monthly_sales_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_series(_wh(spark, folder).rep_facts)


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_summary(_wh(spark, folder).rep_facts)


def limit_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.limit_preview(_wh(spark, folder).product_facts, n)


def sales_by_territory_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_territory_quarter(_wh(spark, folder).rep_facts)


def sales_by_region_product_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_region_product_year(_wh(spark, folder).product_facts)


def rep_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rep_year_over_year(_wh(spark, folder).rep_facts)


def product_share_of_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_share_of_year(_wh(spark, folder).product_facts)


def running_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_monthly_totals(_wh(spark, folder).rep_facts)


def top_products_per_region(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return reports.top_products_per_region(_wh(spark, folder).product_facts, k)


def territory_rep_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.territory_rep_ranking(_wh(spark, folder).rep_facts)


def product_month_pivot(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
                        ) -> DataFrame:
    return reports.product_month_pivot(_wh(spark, folder).product_facts, year)


def product_quarter_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_quarter_growth(_wh(spark, folder).product_facts)


def sales_rollup_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_rollup_calendar(_wh(spark, folder).product_facts)


def sales_cube_territory_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_cube_territory_product(_wh(spark, folder).rep_facts)


def reconcile_fact_totals(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return reports.reconcile_fact_totals(w.calendar, w.product_facts, w.rep_facts)


# ---------------------------------------------------------------- stage one and audits

def _normalized(spark: SparkSession, folder: str):
    from .plans.catalog import normalized
    return normalized(spark, folder)


def load_reps(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Builds the rep dimension from the roster (validated before anything is
    written), replaces the reps table under ``out`` and returns it read back."""
    from . import schemas
    from .plans.load import build_reps
    from .sources.inputs import read_inputs
    from .sources.tables import replace_table
    reps = build_reps(read_inputs(spark, folder).rep_xml)
    return replace_table(reps, f"{_out(spark, 'reps', out)}/reps", schemas.REPS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder)[1].products


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder)[1].customers


def load_salestxn(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder)[1].salestxn


def build_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).calendar


def invalid_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the rejects table (every record the load does not accept, with
    the first failing check) under ``out`` and returns it read back."""
    from . import schemas
    from .plans import audits
    from .sources.tables import replace_table
    rejects = audits.invalid_records(_normalized(spark, folder)[1])
    return replace_table(rejects, f"{_out(spark, 'rejects', out)}/rejects", schemas.REJECTS)


def parse_sales_dates(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.parse_sales_dates(_normalized(spark, folder)[1].records)


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.parse_amounts(_normalized(spark, folder)[1].records)


def distinct_first_seen(spark: SparkSession, folder: str, field: str = "prod") -> DataFrame:
    from .plans import audits
    return audits.distinct_first_seen(_normalized(spark, folder)[1].records, field)


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.customer_country_conflicts(_normalized(spark, folder)[1])


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.customer_name_variants(_normalized(spark, folder)[1])


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.duplicate_transactions(_normalized(spark, folder)[1])


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.late_records(_normalized(spark, folder)[1])


def rep_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.rep_id_variants(_normalized(spark, folder)[1])


def batch_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    raw, t = _normalized(spark, folder)
    return audits.batch_file_summary(t, raw.txn_feed)


def new_members_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.new_members_per_batch(_normalized(spark, folder)[1])


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.customer_lifetime_summary(_normalized(spark, folder)[1])


def rep_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import audits
    return audits.rep_customer_reach(_wh(spark, folder).calendar)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import integrity
    from .sources.inputs import read_inputs
    raw = read_inputs(spark, folder)
    return integrity.check_unique(raw.rep_xml, raw.txn_feed)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import integrity
    raw, t = _normalized(spark, folder)
    return integrity.check_not_null(t, raw.rep_xml)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import integrity
    return integrity.check_foreign_keys(_normalized(spark, folder)[1])


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    from .plans import integrity
    w = _wh(spark, folder)
    t = w.tables
    return integrity.check_column_limits({
        "products": t.products, "customers": t.customers, "reps": t.reps,
        "product_facts": w.product_facts, "rep_facts": w.rep_facts})


# ---------------------------------------------------------------- XML documents

def xml_scan_attributes(spark: SparkSession, folder: str) -> DataFrame:
    from .sources.inputs import read_inputs
    from .sources.xml import scan_roster
    return scan_roster(read_inputs(spark, folder).rep_xml)


def xml_scan_records(spark: SparkSession, folder: str) -> DataFrame:
    from .sources.inputs import read_inputs
    from .sources.xml import scan_transaction_documents
    return scan_transaction_documents(read_inputs(spark, folder).txn_xml).drop("modified_at")


def xml_scan_large_file(spark: SparkSession, path: str) -> DataFrame:
    """Sale records of one XML file that may be too large for a single task."""
    from .sources.large_xml import read_large_xml
    from .sources.xml import TXN_CHILDREN
    return read_large_xml(spark, path, "txn", TXN_CHILDREN)


def xml_scan_file_pattern(spark: SparkSession, folder: str, pattern: str = "sales_txn_*.xml"
                          ) -> DataFrame:
    from .plans.files import batch_files
    from .sources.inputs import read_inputs
    return batch_files(read_inputs(spark, folder), pattern)


def xml_descendant_values(spark: SparkSession, folder: str, tag: str = "prod") -> DataFrame:
    from .sources.inputs import read_inputs
    from .sources.xml import TXN_PATTERN, descendant_values, require_well_formed, select_documents
    docs = select_documents(read_inputs(spark, folder).txn_xml, TXN_PATTERN)
    require_well_formed(docs, "transaction batch")
    return descendant_values(docs, tag)


def xml_sibling_lookup(spark: SparkSession, folder: str) -> DataFrame:
    from .sources.inputs import read_inputs
    from .sources.xml import TXN_PATTERN, require_well_formed, select_documents, sibling_lookup
    docs = select_documents(read_inputs(spark, folder).txn_xml, TXN_PATTERN)
    require_well_formed(docs, "transaction batch")
    return sibling_lookup(docs, "cust", "country")


def xml_record_count(spark: SparkSession, folder: str) -> DataFrame:
    from .functions.parsing import matches_glob
    from .sources.inputs import read_inputs
    from .sources.xml import TXN_PATTERN, deal_documents, record_counts
    counts = record_counts(deal_documents(read_inputs(spark, folder).txn_xml))
    return counts.withColumn("matches", matches_glob("file_name", TXN_PATTERN))


def xml_malformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.files import malformed_documents
    from .sources.inputs import read_inputs
    return malformed_documents(read_inputs(spark, folder))


# ---------------------------------------------------------------- rosters over time, buying patterns

def _dated_rosters(spark: SparkSession, folder: str) -> DataFrame:
    from .config import table_path
    from .plans.rosters import dated_rosters
    return dated_rosters(spark.read.parquet(table_path(folder, "rep_history")))


def rep_territory_moves(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.rosters import territory_moves
    return territory_moves(_dated_rosters(spark, folder))


def territory_sales_at_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.rosters import territory_sales_at_sale_date as run
    return run(load_salestxn(spark, folder), _dated_rosters(spark, folder))


def rep_dimension_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the rep dimension with its history under ``out`` and returns it read back."""
    from .plans.rosters import rep_versions
    from .sources.tables import replace_table
    versions = rep_versions(_dated_rosters(spark, folder))
    return replace_table(versions, f"{_out(spark, 'reps', out)}/rep_dim", versions.schema)


def build_star_schema(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes date_dim, product_dim, customer_dim, rep_dim and the fact table sales_fact under
    ``out``, checks that every key resolves, and returns the fact table read back."""
    from .plans import star
    from .plans.rosters import rep_versions
    from .sources.tables import replace_table
    base, t = _out(spark, "star", out), _normalized(spark, folder)[1]

    def store(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{base}/{name}", df.schema)

    versions = rep_versions(_dated_rosters(spark, folder))
    reps = store("rep_dim", star.rep_dimension(versions))
    dimensions = {"dateKey": store("date_dim", star.date_dimension(t.salestxn)),
                  "prodID": store("product_dim", t.products), "custID": store("customer_dim", t.customers),
                  "repKey": reps}
    fact = store("sales_fact", star.sales_fact(t.salestxn, reps))
    star.require_resolved(fact, dimensions)
    return fact


def monthly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's sales figure grew as later files arrived."""
    from .plans.changes import monthly_restatements
    return monthly_restatements(_normalized(spark, folder)[1].records.where("accepted"))


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """What drove each product's change in sales from year to year, spellings merged."""
    from .plans.changes import sales_change_drivers as run
    from .plans.variants import merge_name_variants as merge
    products, _, sales = merge(_normalized(spark, folder)[1])
    return run(sales, products)


def rep_cross_territory_share(spark: SparkSession, folder: str, min_share: float = 0.05
                              ) -> DataFrame:
    from .plans.patterns import rep_cross_territory_share as run
    t = _normalized(spark, folder)[1]
    return run(t.salestxn, t.customers, t.reps, min_share)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.patterns import customer_retention as run
    return run(load_salestxn(spark, folder))


def customer_segments(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """Divides the customers, spellings merged, into ``k`` groups of similar buying behaviour.
    Writes ``segments`` and ``segment_profile`` under ``out`` and returns the segments read back."""
    from .plans import segments
    from .plans.variants import merge_name_variants as merge
    from .sources.tables import replace_table
    base = _out(spark, "segments", out)
    _, customers, sales = merge(_normalized(spark, folder)[1])
    found = segments.customer_segments(segments.buying_measures(sales, customers), k)
    stored = replace_table(found, f"{base}/segments", found.schema)
    profile = segments.segment_profile(stored)
    replace_table(profile, f"{base}/segment_profile", profile.schema)
    return stored


def next_quarter_buyers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How likely each customer was to buy in the latest quarter, judged from earlier ones, and
    whether it did.  Writes these rows (``latest_quarter``), their error (``error``) and the
    probabilities for the coming quarter (``next_quarter``) under ``out``."""
    from pyspark.sql import functions as F
    from .config import materialize
    from .plans import buyers
    from .plans.variants import merge_name_variants as merge
    from .sources.tables import replace_table
    base = _out(spark, "buyers", out)
    _, customers, sales = merge(_normalized(spark, folder)[1])
    latest = sales.agg(F.max(buyers.quarter_number("date"))).first()[0] or 0
    histories = materialize(buyers.buying_histories(sales, latest))

    def store(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{base}/{name}", df.schema)

    names = customers.select("custID", "cust")
    coming = buyers.buy_probabilities(histories, latest + 1).drop("bought")
    store("next_quarter", names.join(coming, "custID"))
    predicted = store("latest_quarter", names.join(buyers.buy_probabilities(histories, latest), "custID"))
    store("error", buyers.prediction_error(predicted))
    return predicted


def rep_activity(spark: SparkSession, folder: str, facts_table: str = "rep_facts_by_rep",
                 reps_table: str = "reps_by_rep", out: str | None = None) -> DataFrame:
    """What every rep has sold and when last, with reps who sold nothing.  Stores the rep facts and
    the reps as catalog tables in buckets by rep, which are joined without a shuffle."""
    from .plans.activity import rep_activity as run
    from .sources.buckets import save_bucketed
    base, w = _out(spark, "by-rep", out), _wh(spark, folder)
    return run(save_bucketed(w.rep_facts, facts_table, f"{base}/rep_facts", "repID"),
               save_bucketed(w.tables.reps, reps_table, f"{base}/reps", "repID"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.patterns import products_bought_together as run
    t = _normalized(spark, folder)[1]
    return run(t.salestxn, t.products)


def unusual_prices(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    from .plans.patterns import unusual_prices as run
    t = _normalized(spark, folder)[1]
    return run(t.salestxn, t.products, factor)


def merge_name_variants(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes products, customers and salestxn with one key for all spellings of a
    name under ``out`` and returns the transactions read back."""
    from .plans.variants import merge_name_variants as run
    from .sources.tables import replace_table
    base = _out(spark, "merged", out)
    tables = zip(("products", "customers", "salestxn"), run(_normalized(spark, folder)[1]))
    return [replace_table(df, f"{base}/{name}", df.schema) for name, df in tables][-1]


# ---------------------------------------------------------------- jobs that write tables

def _out(spark: SparkSession, label: str, out: str | None) -> str:
    from .config import work_dir
    return out or work_dir(spark, label)


def load_sales_db(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage one end to end: writes reps, products, customers, salestxn and
    rejects under ``out`` and returns salestxn read back."""
    from .config import temporary_stage
    from .plans.load import build_normalized
    from .plans.publish import write_normalized
    from .sources.inputs import read_inputs
    with temporary_stage(spark):
        tables = build_normalized(read_inputs(spark, folder), keep_transactions=False)
        return write_normalized(tables, _out(spark, "sales-db", out))["salestxn"]


def build_product_facts(spark: SparkSession, folder: str, out: str | None = None
                        ) -> DataFrame:
    """Replaces the product_facts table under ``out`` and returns it read back."""
    from . import schemas
    from .sources.tables import replace_table
    path = f"{_out(spark, 'facts', out)}/product_facts"
    return replace_table(_wh(spark, folder).product_facts, path, schemas.PRODUCT_FACTS, ["year"])


def build_rep_facts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Replaces the rep_facts table under ``out`` and returns it read back."""
    from . import schemas
    from .sources.tables import replace_table
    path = f"{_out(spark, 'facts', out)}/rep_facts"
    return replace_table(_wh(spark, folder).rep_facts, path, schemas.REP_FACTS, ["year"])


def load_xml_folder(spark: SparkSession, folder: str, roster: str = "rep_roster*.xml",
                    batches: str | list[str] = "sales_txn_*.xml", out: str | None = None
                    ) -> DataFrame:
    """Loads the XML files of a folder into the named tables reps, products, customers
    and salestxn, stored with the rejected records in the new folder ``out``; returns
    salestxn.

    ``batches`` is a pattern or a list of file names.  All chosen files are checked
    before any table changes; an earlier table of the same name is replaced.
    """
    from . import schemas
    from .plans.load import build_normalized
    from .sources.folder import read_xml_files
    from .sources.inputs import RawInputs
    from .sources.tables import replace_catalog_table, replace_table
    raw = RawInputs(read_xml_files(spark, folder, roster), read_xml_files(spark, folder, batches),
                    spark.createDataFrame([], schemas.FEED))
    t = build_normalized(raw, "*", "*")
    base = _out(spark, "xml-folder", out)
    replace_table(t.rejects, f"{base}/rejects", schemas.REJECTS)
    replace_catalog_table(t.reps, "reps", schemas.REPS, f"{base}/reps")
    replace_catalog_table(t.products, "products", schemas.PRODUCTS, f"{base}/products")
    replace_catalog_table(t.customers, "customers", schemas.CUSTOMERS, f"{base}/customers")
    return replace_catalog_table(t.salestxn, "salestxn", schemas.SALESTXN, f"{base}/salestxn")


def table_replace(spark: SparkSession, folder: str, table: str = "salestxn",
                  out: str | None = None) -> DataFrame:
    """Replaces the named table by the salestxn rows, with their declared schema."""
    from . import schemas
    from .config import work_dir
    from .sources.tables import replace_catalog_table
    path = out or work_dir(spark, "replace")
    return replace_catalog_table(load_salestxn(spark, folder), table, schemas.SALESTXN, path)


def in_memory_database(name: str = "warehouse") -> tuple[str, dict]:
    """Connection settings of an in-process Derby database (no server): for
    trying the JDBC jobs on one machine."""
    import uuid
    return (f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true",
            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def publish_facts_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                       options: dict | None = None) -> DataFrame:
    """Publishes both fact tables to the SQL database at ``url`` (an in-process
    database when none is given) and returns product_facts read back."""
    from .plans.publish import publish_facts
    if url is None:
        url, options = in_memory_database()
    w = _wh(spark, folder)
    return publish_facts(w.product_facts, w.rep_facts, url, options or {})


def publish_fact_changes(spark: SparkSession, folder: str, groups: int = 3, url: str | None = None,
                         options: dict | None = None, out: str | None = None, stop_after: int | None = None
                         ) -> DataFrame:
    """Loads the batch files in ``groups`` groups and after each brings the fact tables in the
    SQL database at ``url`` (an in-process one when none is given) up to date, replacing only
    the months that changed; returns product_facts read back."""
    from .config import temporary_stage
    from .plans.catalog import normalized
    from .plans.incremental import IncrementalState, split_new_files
    from .plans.publish import publish_changes, read_facts_table
    if url is None:
        url, options = in_memory_database()
    options = options or {}
    state = IncrementalState(spark, _out(spark, "published", out))
    reps = normalized(spark, folder)[1].reps
    with temporary_stage(spark):
        for part in split_new_files(state, _parsed_records(spark, folder), groups)[:stop_after]:
            state.apply(part)
            publish_changes(state, reps, url, options)
        publish_changes(state, reps, url, options)  # what a stopped run left to do
    return read_facts_table(spark, url, "product_facts", options)


def jdbc_read_partitioned(spark: SparkSession, folder: str, url: str | None = None,
                          options: dict | None = None, num_partitions: int = 4,
                          lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Publishes product_facts (when no database is given) and reads it back in
    ``num_partitions`` parallel prodID ranges: equally wide ones between the bounds, or
    without bounds ones with similar numbers of rows."""
    from .plans.publish import read_facts_table
    if url is None:
        url, options = in_memory_database()
        publish_facts_jdbc(spark, folder, url, options)
    return read_facts_table(spark, url, "product_facts", options or {}, num_partitions, lower, upper)


def report_from_database(spark: SparkSession, url: str, options: dict | None = None,
                         out: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """The sales report from the rep facts in the SQL database at ``url``; returns the
    top reps per year."""
    from .config import materialize
    from .plans.publish import read_facts_table
    base = _out(spark, "report", out)
    facts = read_facts_table(spark, url, "rep_facts", options or {})
    sales_report_to(materialize(facts), base, k)
    return spark.read.parquet(f"{base}/top_reps_per_year").orderBy("year", "rank")


# ---------------------------------------------------------------- incremental loads

def _parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.load import checked_records
    from .sources.inputs import read_inputs
    return checked_records(read_inputs(spark, folder))


def load_incremental(spark: SparkSession, folder: str, groups: int = 3, out: str | None = None,
                     stop_after: int | None = None) -> DataFrame:
    """Loads the batch files in ``groups`` consecutive groups (file-name order)
    onto the tables under ``out``, resuming after committed groups; returns
    salestxn of all committed groups."""
    from .config import temporary_stage
    from .plans.incremental import IncrementalState, load_in_groups
    state = IncrementalState(spark, _out(spark, "incremental", out))
    with temporary_stage(spark):
        return load_in_groups(state, _parsed_records(spark, folder), groups, stop_after)


def table_append(spark: SparkSession, folder: str, groups: int = 3, out: str | None = None
                 ) -> DataFrame:
    """Appends the salestxn rows of each file group, validated and matched by
    column name, to one table; returns the table read back."""
    from pyspark.sql import functions as F

    from . import schemas
    from .plans.incremental import file_groups
    from .sources.tables import append_table, read_table
    t = _normalized(spark, folder)[1]
    path = f"{_out(spark, 'append', out)}/salestxn"
    grouped = t.transactions.join(F.broadcast(file_groups(t.records, groups)), "src_file")
    shuffled_order = list(reversed(schemas.SALESTXN.fieldNames()))
    for g in range(1, groups + 1):
        batch = grouped.where(F.col("group") == g).select(*shuffled_order)
        append_table(batch, path, schemas.SALESTXN, "txnID")
    return read_table(spark, path, schemas.SALESTXN)


def fact_refresh_upsert(spark: SparkSession, folder: str, groups: int = 3,
                        out: str | None = None, stop_after: int | None = None) -> DataFrame:
    """Incremental load with a fact refresh after each group that replaces
    only the touched months; returns rep_facts."""
    from .config import temporary_stage
    from .plans.catalog import normalized
    from .plans.incremental import IncrementalState, split_new_files
    from .plans.refresh import read_facts, refresh_facts
    base = _out(spark, "refresh", out)
    state = IncrementalState(spark, f"{base}/tables")
    reps = normalized(spark, folder)[1].reps
    refresh_facts(state, reps, f"{base}/facts")  # what a stopped run left to do
    with temporary_stage(spark):
        for part in split_new_files(state, _parsed_records(spark, folder), groups)[:stop_after]:
            state.apply(part)
            refresh_facts(state, reps, f"{base}/facts")
    return read_facts(spark, f"{base}/facts")[1]


def apply_corrected_files(tables: str, files: DataFrame, records: DataFrame, reps: DataFrame, facts: str
                          ) -> DataFrame:
    """Takes in ``files`` (src_file) that were delivered again with corrected content: their
    ``records``, as ``plans.records`` gives them, replace those loaded earlier from the same files
    into the incremental tables under ``tables``, and the facts under ``facts`` follow.  Returns
    salestxn afterwards."""
    from .plans.incremental import IncrementalState
    from .plans.records import with_parsed
    from .plans.refresh import refresh_facts
    state = IncrementalState(files.sparkSession, tables)
    state.correct(files, with_parsed(records))
    refresh_facts(state, reps, facts)
    return state.transactions()


def sales_table_versions(spark: SparkSession, folder: str, groups: int = 5, out: str | None = None
                         ) -> DataFrame:
    """Loads the batch files in ``groups`` consecutive groups, each as a new version of the
    sales tables under ``out``, and returns what every version holds."""
    from .config import temporary_stage
    from .plans.incremental import IncrementalState, load_in_groups, version_sizes
    base = _out(spark, "versions", out)
    with temporary_stage(spark):
        load_in_groups(IncrementalState(spark, base), _parsed_records(spark, folder), groups)
    return version_sizes(spark, base)


# ---------------------------------------------------------------- approximate and forecast

def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.approx import approx_distinct_customers as run
    w = _wh(spark, folder)
    return run(w.calendar, w.tables.products)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from .plans.approx import approx_amount_quantiles as run
    w = _wh(spark, folder)
    return run(w.calendar, w.tables.products)


def approx_heavy_customers(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    from .plans.approx import heavy_customers
    w = _wh(spark, folder)
    return heavy_customers(w.calendar, w.tables.customers, phi)


def monthly_sales_forecast(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    from .plans.forecast import monthly_sales_forecast as run
    return run(_wh(spark, folder).product_facts, horizon)


# ---------------------------------------------------------------- report and whole project

def sales_report_to(rf: DataFrame, out: str, k: int = DEFAULT_K) -> DataFrame:
    """Stage three: writes the top reps per year, the monthly series and the
    monthly summary from one read of the rep facts; returns the series."""
    from .config import materialize
    spark = rf.sparkSession
    monthly = materialize(reports.monthly_sales(rf))
    reports.top_reps_per_year(rf, k).write.mode("overwrite").parquet(f"{out}/top_reps_per_year")
    series = (monthly.withColumn("date", reports.month_start("year", "month"))
              .withColumn("label", reports.month_label("date")).orderBy("date"))
    series.write.mode("overwrite").parquet(f"{out}/monthly_sales_series")
    reports.summarize_months(monthly).write.mode("overwrite").parquet(
        f"{out}/monthly_sales_summary")
    return spark.read.parquet(f"{out}/monthly_sales_series").orderBy("date")


def sales_report(spark: SparkSession, folder: str, out: str | None = None, k: int = DEFAULT_K
                 ) -> DataFrame:
    return sales_report_to(_wh(spark, folder).rep_facts, _out(spark, "report", out), k)


def warehouse_end_to_end(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                         product: str | None = None, k: int = DEFAULT_K,
                         out: str | None = None, jdbc_url: str | None = None,
                         jdbc_options: dict | None = None) -> DataFrame:
    """Load, fact build, optional publish, the four warehouse queries and the
    report, each stage written before the next starts; returns the top reps
    per year."""
    from .config import temporary_stage
    from .plans.load import build_normalized
    from .plans.publish import publish_facts, write_facts, write_normalized
    from .plans.warehouse import product_facts, rep_facts, sales_calendar
    from .sources.inputs import read_inputs
    base = _out(spark, "warehouse", out)
    with temporary_stage(spark):
        tables = build_normalized(read_inputs(spark, folder), keep_transactions=False)
        written = write_normalized(tables, f"{base}/db")
    calendar = sales_calendar(written["salestxn"])
    pf, rf = write_facts(product_facts(calendar, written["products"], written["customers"]),
                         rep_facts(calendar, written["products"], written["reps"]),
                         f"{base}/facts")
    if jdbc_url:
        publish_facts(pf, rf, jdbc_url, jdbc_options or {})
    if product is None:
        best = reports.best_selling_product(pf, year).first()
        product = best.prodName if best else ""
    for name, df in (("quarterly_sales", reports.quarterly_sales(pf, year)),
                     ("quarterly_sales_for_product",
                      reports.quarterly_sales_for_product(pf, year, product)),
                     ("best_selling_product", reports.best_selling_product(pf, year)),
                     ("sales_per_rep", reports.sales_per_rep(rf, year))):
        df.write.mode("overwrite").parquet(f"{base}/queries/{name}")
    sales_report_to(rf, f"{base}/report", k)
    return spark.read.parquet(f"{base}/report/top_reps_per_year").orderBy("year", "rank")


# ---------------------------------------------------------------- single operations
# Each applies one building block of the warehouse to the whole input tables,
# so it can be inspected and timed on its own.

def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the normalized tables, then reads salestxn back through Spark SQL
    with its calendar columns (a stored table queried by SQL)."""
    from .plans.catalog import normalized
    from .plans.publish import write_normalized
    from .config import work_dir
    written = write_normalized(normalized(spark, folder)[1], work_dir(spark, "scan"))
    view = f"salestxn_{abs(hash(folder)) % 10**8}"
    written["salestxn"].createOrReplaceTempView(view)
    return spark.sql(f"SELECT txnID, prodID, custID, repID, date, amount, "
                     f"month(date) AS month, year(date) AS year FROM {view}")


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Customer regions as the product facts use them: country renamed to
    region, the name dropped."""
    customers = _normalized(spark, folder)[1].customers
    return customers.withColumnsRenamed({"country": "region"}).drop("cust")


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with derived year, month and quarter columns."""
    from pyspark.sql import functions as F

    from .functions.parsing import quarter_label
    tx = _normalized(spark, folder)[1].salestxn
    return tx.withColumns({"year": F.year("date"), "month": F.month("date"),
                           "quarter": quarter_label("date")})


def filter_equals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Product facts of one year."""
    from pyspark.sql import functions as F
    return _wh(spark, folder).product_facts.where(F.col("year") == year)


def filter_conjunction(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                       product: str | None = None) -> DataFrame:
    """Product facts of one year and one product (the year's best seller
    unless a name is given)."""
    from pyspark.sql import functions as F
    pf = _wh(spark, folder).product_facts
    if product is None:
        best = reports.best_selling_product(pf, year).first()
        product = best.prodName if best else ""
    return pf.where((F.col("year") == year) & (F.col("prodName") == product))


def fill_null_measure(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
                      ) -> DataFrame:
    """Every product with its total of ``year``; a product without sales that
    year gets 0."""
    from pyspark.sql import functions as F

    from .functions.parsing import fill_zero
    w = _wh(spark, folder)
    totals = (w.product_facts.where(F.col("year") == year).groupBy("prodID")
              .agg(F.sum("totalSold").alias("total_sold")))
    return (w.tables.products.join(totals, "prodID", "left")
            .select("prodID", F.col("prod").alias("prodName"),
                    fill_zero("total_sold").cast("long").alias("total_sold")))


def anti_join_new_members(spark: SparkSession, folder: str, groups: int = 3) -> DataFrame:
    """Products and customers first delivered in the last of ``groups`` file
    groups: the names of that group that no earlier group has."""
    from pyspark.sql import functions as F

    from .plans.incremental import file_groups
    t = _normalized(spark, folder)[1]
    acc = t.accepted.join(F.broadcast(file_groups(t.records, groups)), "src_file")
    last, earlier = acc.where(F.col("group") == groups), acc.where(F.col("group") < groups)
    out = None
    for field in ("prod", "cust"):
        new = (last.select(F.col(field).alias("name")).distinct()
               .join(earlier.select(F.col(field).alias("name")).distinct(), "name", "left_anti")
               .withColumn("member", F.lit(field)))
        out = new if out is None else out.unionByName(new)
    return out.select("member", "name")


def lookup_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with product and customer names swapped for their keys."""
    return _normalized(spark, folder)[1].transactions


def left_join_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly product-and-customer sums with the product name and customer
    country joined on (unmatched sums kept)."""
    return _wh(spark, folder).product_facts


def left_join_cast_key(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rep-and-product sums, rep ID text cast to an integer, then rep
    attributes joined on (orphans kept)."""
    return _wh(spark, folder).rep_facts


def max_key_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """The highest key in use per table (0 for an empty table): one row each
    for salestxn, products and customers."""
    from pyspark.sql import functions as F
    t = _normalized(spark, folder)[1]
    parts = [(t.salestxn, "salestxn", "txnID"), (t.products, "products", "prodID"),
             (t.customers, "customers", "custID")]
    out = None
    for df, name, key in parts:
        row = df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("max_key")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "max_key")
        out = row if out is None else out.unionByName(row)
    return out


def first_value_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first non-null country and the transaction it came from."""
    from pyspark.sql import functions as F

    from .operators.dimensions import first_value
    acc = _normalized(spark, folder)[1].accepted
    return (acc.groupBy("cust")
            .agg(first_value("country", "txnID").alias("country"),
                 F.min(F.when(F.col("country").isNotNull(), F.col("txnID"))).alias("from_txnID")))


def group_sum_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sales summed over product, year, quarter, month and customer."""
    from pyspark.sql import functions as F
    cal = _wh(spark, folder).calendar
    return (cal.groupBy("prodID", "year", "quarter", "month", "custID")
            .agg(F.sum(F.col("amount").cast("long")).alias("totalSold")))


def group_dependent_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rep totals per year with the names and territory that the rep ID fixes."""
    from pyspark.sql import functions as F
    rf = _wh(spark, folder).rep_facts
    return (rf.groupBy("year", "repID", "firstName", "lastName", "territory")
            .agg(F.sum("totalSold").cast("long").alias("totalSold")))


def assign_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free keys for both dimensions in first-seen order."""
    from pyspark.sql import functions as F
    t = _normalized(spark, folder)[1]
    return (t.products.select(F.lit("product").alias("dimension"),
                              F.col("prodID").alias("key"), F.col("prod").alias("name"))
            .unionByName(t.customers.select(F.lit("customer").alias("dimension"),
                                            F.col("custID").alias("key"),
                                            F.col("cust").alias("name"))))


def assign_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive txnIDs across files: each accepted record's location and ID."""
    acc = _normalized(spark, folder)[1].accepted
    return acc.select("src_file", "src_pos", "source", "txnID")


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rep totals per year sorted by year, then total descending, then repID
    (nulls last), with their position in that order."""
    from pyspark.sql import functions as F

    from .operators.sequence import assign_sequence
    g = group_dependent_columns(spark, folder)
    order = [F.asc("year"), F.desc("totalSold"), F.asc_nulls_last("repID")]
    return assign_sequence(g, order, "position").orderBy("position")


def top_k(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k products with the highest sales over all years."""
    from pyspark.sql import functions as F
    pf = _wh(spark, folder).product_facts
    return (pf.groupBy("prodName").agg(F.sum("totalSold").cast("long").alias("total_sold"))
            .orderBy(F.desc("total_sold"), F.asc("prodName")).limit(k))


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All source records: distinct feed records and shredded XML batches in
    one frame, duplicates of content kept."""
    from .plans.records import RECORD_COLUMNS
    return _normalized(spark, folder)[1].records.select(*RECORD_COLUMNS)


def strip_id_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rIDs with one leading 'r' removed."""
    from .functions.parsing import strip_rep_prefix
    from .plans.load import roster_records
    from .sources.inputs import read_inputs
    recs = roster_records(read_inputs(spark, folder).rep_xml)
    return recs.select("rID", strip_rep_prefix("rID").alias("id_text"))


def cast_to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct qty, amount and rep ID text with the integer the load's
    number rule makes of it (null when none)."""
    from pyspark.sql import functions as F

    from .functions.parsing import parse_int
    recs = _normalized(spark, folder)[1].records
    out = None
    for field in ("qty", "amount", "rep_id"):
        part = (recs.where(F.col(field).isNotNull()).select(F.col(field).alias("raw")).distinct()
                .select(F.lit(field).alias("field"), "raw", parse_int("raw").alias("value")))
        out = part if out is None else out.unionByName(part)
    return out


def parse_us_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sale-date text with the date it parses to (null when none)."""
    from pyspark.sql import functions as F

    from .functions.parsing import parse_us_date as rule
    recs = _normalized(spark, folder)[1].records
    return (recs.where(F.col("date").isNotNull()).select(F.col("date").alias("raw")).distinct()
            .select("raw", rule("raw").alias("parsed")))


def extract_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Year and month of every transaction date."""
    from pyspark.sql import functions as F
    tx = _normalized(spark, folder)[1].salestxn
    return tx.select("txnID", "date", F.year("date").alias("year"), F.month("date").alias("month"))


def quarter_label(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter label of every transaction date."""
    from .functions.parsing import quarter_label as label
    tx = _normalized(spark, folder)[1].salestxn
    return tx.select("txnID", "date", label("date").alias("quarter"))


def month_start_date(spark: SparkSession, folder: str) -> DataFrame:
    """The first day of every month with sales."""
    from .functions.parsing import month_start
    m = reports.monthly_sales(_wh(spark, folder).rep_facts)
    return m.select("year", "month", month_start("year", "month").alias("date"))


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """'Mon YYYY' labels of every month with sales."""
    from .functions.parsing import month_label as label, month_start
    m = reports.monthly_sales(_wh(spark, folder).rep_facts)
    return m.select("year", "month", label(month_start("year", "month")).alias("label"))


def territory_region_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per rep territory and customer region."""
    w = _wh(spark, folder)
    return reports.territory_region_sales(w.calendar, w.tables.customers, w.tables.reps)
