"""Runnable report jobs: each takes a session and the folder holding the ledger
tables (``<tables_dir>/<name>.parquet``) and returns the report DataFrame.

The jobs fix the parameters a scheduled run uses (report date, VAT range,
keyword, page); the DataFrame functions in :mod:`shopledger.plans` take them as
arguments. Jobs that must persist their result (snapshots, exports, streams)
write under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.periods import fill_blank_bounds, month_start
from shopledger.operators.paging import net_order
from shopledger.operators.spread import parts_for
from shopledger.plans import alike as AL
from shopledger.plans import approx as A
from shopledger.plans import cleaning as C
from shopledger.plans import customers as CU
from shopledger.plans import entities as E
from shopledger.plans import forecast as FC
from shopledger.plans import purchases as P
from shopledger.plans import quality as Q
from shopledger.plans import sales as S
from shopledger.plans import status as ST
from shopledger.plans import stock as K
from shopledger.plans import suggestions as SG
from shopledger.plans import vat as V
from shopledger.plans import vat_register as VR
from shopledger.plans.status import newest_status
from shopledger.schemas import CODES, MONEY_SUM, SALES_LINES, TAX_LINES, VAT_STATUS
from shopledger.sources.export import read_json_lines, write_json_lines
from shopledger.sources.layout import PARTITION_COLUMN, write_partitioned
from shopledger.sources.status_store import StatusStore, status_store
from shopledger.sources.tables import read_table, stream_source, work_root
from shopledger.streaming.reports import current_report, empty_report, maintain_grouped_report
from shopledger.streaming.vat_overdue import maintain_overdue_invoices, overdue_invoices
from shopledger.streaming.vat_status import maintain_vat_status

REPORT_DATE = "2024-06-28"
VAT_REVIEW_DATE = "2024-04-14"
OVERDUE_DATE = "2025-01-01"
SUGGESTIONS_DATE = "2024-10-01"
VAT_FROM = "2024-04-01"
VAT_TO = "2024-06-30"
EMPLOYEE = "Trần Thị Khoa"
WALK_IN = "Khách lẻ"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- sales -------------------------------------------------------------------


def sales_by_employee_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee report for the report date; written as a Parquet table and read back."""
    report = S.sales_by_employee(_t(spark, tables_dir, "sales_lines"), "day", REPORT_DATE)
    path = work_root(spark, "sales_by_employee_day")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path).orderBy(*net_order(["employee"]))


def sales_by_employee_3days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: sale and return documents and net sales from two days before the report date on."""
    return S.sales_by_employee(_t(spark, tables_dir, "sales_lines"), "3days", REPORT_DATE)


def sales_by_employee_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: sale and return documents and net sales in the calendar month of the report date."""
    return S.sales_by_employee(_t(spark, tables_dir, "sales_lines"), "month", REPORT_DATE)


def sales_monthly_by_canonical_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly employee report with spellings of one employee (spacing, case, accents) merged."""
    return S.sales_monthly_by_canonical_employee(_t(spark, tables_dir, "sales_lines"))


def sales_grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly employee report with one appended grand-total row (NULL net amounts count as 0)."""
    return S.sales_grand_total(_t(spark, tables_dir, "sales_lines"), REPORT_DATE)


def sales_daily_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee report for every calendar day of the ledger in one job."""
    return S.sales_by_period_and_employee(_t(spark, tables_dir, "sales_lines"), "day")


def sales_monthly_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee report for every calendar month of the ledger in one job."""
    return S.sales_by_period_and_employee(_t(spark, tables_dir, "sales_lines"), "month")


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (15 rows) of the report employee's customers in the report month, ranked by net sales."""
    return S.sales_by_customer(_t(spark, tables_dir, "sales_lines"), EMPLOYEE, "month", REPORT_DATE, 1, 15)


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 1 (15 rows) of the products the report employee sold the walk-in customer in the report month."""
    return S.sales_by_product(
        _t(spark, tables_dir, "sales_lines"), EMPLOYEE, WALK_IN, "month", REPORT_DATE, 1, 15
    )


def sales_customer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages of the report employee's June customer report, with previous/next flags."""
    return S.sales_customer_pages(_t(spark, tables_dir, "sales_lines"), EMPLOYEE, "month", REPORT_DATE, 15)


def sales_ranked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee's customers in the report month, ranked within the employee and labelled with their page of 15."""
    return S.sales_ranked_customers(_t(spark, tables_dir, "sales_lines"), "month", REPORT_DATE)


def sales_ranked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (employee, customer) pair's products in the report month, ranked within the pair and paged by 15."""
    return S.sales_ranked_products(_t(spark, tables_dir, "sales_lines"), "month", REPORT_DATE)


def sales_customer_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footer totals (rows, net amount) of every page of the customer report, per employee."""
    return S.sales_customer_page_totals(sales_ranked_customers(spark, tables_dir))


def sales_product_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footer totals of every page of the product report, per (employee, customer)."""
    return S.sales_product_page_totals(sales_ranked_products(spark, tables_dir))


def sales_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee, customer and product drill-down of the report month as one table with every subtotal level."""
    return S.sales_hierarchy(_t(spark, tables_dir, "sales_lines"), "month", REPORT_DATE)


def sales_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's monthly net sales beside the previous calendar month's, with the change."""
    return S.sales_month_over_month(_t(spark, tables_dir, "sales_lines"))


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the highest net sales in each calendar month."""
    return S.top_products_by_month(_t(spark, tables_dir, "sales_lines"))


def customer_first_last_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: first and last purchase time, purchase documents and active days."""
    return S.customer_first_last_purchase(_t(spark, tables_dir, "sales_lines"))


def product_return_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product over the whole ledger: quantities sold and returned and the share returned."""
    return S.product_return_rates(_t(spark, tables_dir, "sales_lines"))


def document_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document type code: lines, documents, money, and whether reports treat it as sale, return or other."""
    return S.document_type_mix(_t(spark, tables_dir, "sales_lines"))


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, how many customers bought again in each later month and for how much."""
    return P.customer_retention_cohorts(_t(spark, tables_dir, "sales_lines"), WALK_IN)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of products sold in one document, how often, and how much more often than by chance."""
    return P.products_bought_together(_t(spark, tables_dir, "sales_lines"))


def returns_with_original_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line beside the customer's latest earlier sale of the same product."""
    return P.returns_with_original_sale(_t(spark, tables_dir, "sales_lines"))


def returns_allocated_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned unit matched to a sold one, oldest first and each unit once."""
    return P.returns_allocated_to_sales(_t(spark, tables_dir, "sales_lines"))


def customer_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's purchases grouped into visits by gaps of a day, with what they spent and how long they stayed away."""
    return P.customer_visits(_t(spark, tables_dir, "sales_lines"), WALK_IN)


def next_purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products customers buy in the purchase right after one with a given product."""
    return P.next_purchase_sequences(_t(spark, tables_dir, "sales_lines"), WALK_IN)


def sales_employees_presented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly employee report with display text: hidden zero return counts and Vietnamese-formatted money."""
    return S.sales_employees_presented(sales_by_employee_month(spark, tables_dir))


# --- VAT reads ---------------------------------------------------------------


def vat_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (customer, tax code, invoice name) in the VAT range: wholesale and return documents and net amount."""
    return V.vat_customer_summary(_t(spark, tables_dir, "tax_lines"), VAT_FROM, VAT_TO)


def vat_customer_summary_default_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VAT customer summary with its range left blank: the review date alone."""
    date_from, date_to = fill_blank_bounds(None, None, VAT_REVIEW_DATE)
    return V.vat_customer_summary(_t(spark, tables_dir, "tax_lines"), date_from, date_to)


def vat_customer_summary_whole_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VAT customer summary counting every line of the last day, not only those at midnight."""
    return V.vat_customer_summary(_t(spark, tables_dir, "tax_lines"), VAT_FROM, VAT_TO, whole_last_day=True)


def vat_customer_summary_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VAT customer summary per calendar month over the whole ledger, in one batch job."""
    return V.vat_customer_summary_monthly(_t(spark, tables_dir, "tax_lines"))


def vat_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walk-in customer's documents over the whole ledger period."""
    return V.vat_documents(
        _t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir), WALK_IN, "2023-01-01", "2024-12-31"
    )


def vat_documents_default_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank start bound: the range becomes the three months up to 2024-05-31."""
    return V.vat_documents_default_range(
        _t(spark, tables_dir, "tax_lines"),
        newest_status(spark, tables_dir),
        WALK_IN,
        as_of="2024-05-31",
        date_from=None,
        date_to="2024-06-30",
    )


def vat_documents_all_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's VAT document totals in the VAT range with current status, in one job."""
    return V.vat_documents_all_customers(
        _t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir), VAT_FROM, VAT_TO
    )


def vat_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the document holding the first line (smallest line_id) of the table."""
    tax = _t(spark, tables_dir, "tax_lines")
    first = tax.orderBy("line_id").select("doc_no").limit(1).first()
    return V.vat_document_lines(tax, first["doc_no"] if first else None)


def vat_document_lines_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every VAT line numbered within its document, with the document total, as the detail pages show them."""
    return V.vat_document_lines_all(_t(spark, tables_dir, "tax_lines"))


def vat_document_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per VAT document: customer and time from its first line, line count and total."""
    return V.vat_document_summaries(_t(spark, tables_dir, "tax_lines"))


def vat_customer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole VAT customer summary numbered in report order and cut into pages of ten with flags."""
    return V.vat_customer_pages(vat_customer_summary(spark, tables_dir), 10)


def vat_page_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footer total of net amount on each page of the VAT customer summary."""
    return V.vat_page_totals(vat_customer_pages(spark, tables_dir))


def vat_customers_presented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The VAT customer summary with display name, blank zero counts and formatted money."""
    return V.vat_customers_presented(vat_customer_summary(spark, tables_dir))


def vat_documents_presented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's VAT documents in the range with issued flag, formatted dates and amount."""
    return V.vat_documents_presented(vat_documents_all_customers(spark, tables_dir))


def vat_lines_presented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every VAT line with display text and its document total in đồng."""
    return V.vat_lines_presented(_t(spark, tables_dir, "tax_lines"))


def vat_pending_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wholesale documents that still need a VAT invoice: no status, cancelled, or any status other than issued."""
    return V.vat_pending_invoices(_t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir))


def vat_issue_progress_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: wholesale documents with an issued, cancelled or no VAT invoice, and the amount pending."""
    return V.vat_issue_progress_by_month(_t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir))


def report_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the VAT customer summary as JSON lines and return the folder read back."""
    report = vat_customer_summary(spark, tables_dir)
    path = write_json_lines(report, work_root(spark, "report_json_export"))
    return read_json_lines(spark, path, report.schema)


# --- VAT status --------------------------------------------------------------


def vat_commands_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save requests flattened into one command per listed document, repeated deliveries once."""
    return ST.flatten_commands(_t(spark, tables_dir, "vat_requests"))


def vat_command_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save commands that can never apply because their customer or document number is missing."""
    return ST.unusable_commands(_t(spark, tables_dir, "vat_requests"))


def vat_latest_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning save command per (customer, document), which decides its VAT status."""
    return ST.latest_commands(ST.explode_requests(_t(spark, tables_dir, "vat_requests"), dedupe=False))


def vat_status_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current status row per (customer, document), resolving repeated keys."""
    return V.current_status(newest_status(spark, tables_dir))


def vat_status_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing status rows that the save requests change, with their new values."""
    return ST.status_updates(newest_status(spark, tables_dir), vat_latest_commands(spark, tables_dir))


def vat_status_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New status rows for documents that had none, created by the save requests."""
    return ST.status_inserts(newest_status(spark, tables_dir), vat_latest_commands(spark, tables_dir))


def apply_vat_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every request and write the status that follows as a new snapshot.

    With a status store configured, saves and snapshot go there, on top of what other
    jobs have saved; otherwise into a new folder under the shared checkpoint folder.
    Commands that name no document go to a rejects folder. Returns the snapshot read
    back from its folder.
    """
    root = work_root(spark, "apply_vat_status")
    store = status_store(spark) or StatusStore(spark, root)
    requests = _t(spark, tables_dir, "vat_requests")
    ST.unusable_commands(requests).write.parquet(f"{root}/rejects")
    store.save(ST.latest_commands(ST.explode_requests(requests, dedupe=False)))
    path = store.write_snapshot(ST.apply_saves(_t(spark, tables_dir, "vat_status"), store.saves()))
    return spark.read.schema(VAT_STATUS).parquet(path)


def vat_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every VAT status change per document; saves that name no document go to a rejects folder."""
    changes = _t(spark, tables_dir, "vat_status_changes")
    ST.nameless_saves(changes).write.parquet(f"{work_root(spark, 'vat_status_history')}/rejects")
    return ST.status_history(changes)


def vat_invoice_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VAT invoices issued and cancelled, with their amounts, by the month of the VAT return they belong to.

    Written with a folder for each month, so that a return reads its own month
    alone. Entries whose document has no VAT lines lie in a quarantine beside them.
    """
    register = VR.vat_invoice_register(_t(spark, tables_dir, "vat_status_changes"), _t(spark, tables_dir, "tax_lines"))
    path = work_root(spark, "vat_invoice_register")
    register.hint("rebalance", F.col("quarantined"), F.col("month")).write.partitionBy("quarantined", "month").parquet(path)
    written = spark.read.schema(register.schema).parquet(path).where("NOT quarantined")
    return written.select(*register.columns).drop("quarantined")


def vat_build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One save request per customer listing every shown document, ticked when its status is issued."""
    return ST.build_requests(_t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir), VAT_FROM, VAT_TO)


def vat_requests_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per save request: deliveries, items ticked, cancelled or unusable, and documents listed twice."""
    return ST.requests_audit(_t(spark, tables_dir, "vat_requests"))


def clerk_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clerk: status rows, documents held as issued, cancelled or other, and the last update."""
    return ST.clerk_activity(newest_status(spark, tables_dir))


# --- stock -------------------------------------------------------------------


def stock_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of stocked products whose name contains the keyword 'bút', alphabetically."""
    return K.stock_search(_t(spark, tables_dir, "stock"), "bút", 1, 10)


def stock_search_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of products whose name contains 'bút' in any accent encoding, alphabetically."""
    return K.stock_search_normalized(_t(spark, tables_dir, "stock"), "bút", 1, 10)


def stock_search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stocked product matching 'giấy', numbered alphabetically in pages of ten with flags."""
    return K.stock_search_ranked(_t(spark, tables_dir, "stock"), "giấy", 10)


def stock_search_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that resemble 'sach giao koa', typed without accents and with an error, best match first."""
    return K.stock_search_fuzzy(_t(spark, tables_dir, "stock"), "sach giao koa")


def stock_presented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stock list with display text for price and quantity and a stock state."""
    return K.stock_presented(_t(spark, tables_dir, "stock"))


def stock_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows, products and quantity per stock state (in stock, none, negative)."""
    return K.stock_state_counts(_t(spark, tables_dir, "stock"))


def stock_unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocked products that never appear on a sale line."""
    return K.stock_unsold_products(_t(spark, tables_dir, "stock"), _t(spark, tables_dir, "sales_lines"))


def stock_with_recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock row with its product's quantity sold and returned in the 30 days to the report date."""
    return K.stock_with_recent_sales(_t(spark, tables_dir, "stock"), _t(spark, tables_dir, "sales_lines"), REPORT_DATE)


def stock_reorder_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows whose quantity on hand is below the last 30 days' net sold quantity."""
    return K.stock_reorder_candidates(_t(spark, tables_dir, "stock"), _t(spark, tables_dir, "sales_lines"), REPORT_DATE)


# --- ledger quality ----------------------------------------------------------


def sales_lines_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that occur more than once with identical values, which inflate every sum."""
    return Q.sales_lines_duplicates(_t(spark, tables_dir, "sales_lines"))


def sales_ledger_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales ledger with one spelling per name and repeated lines once, stored by month.

    Unusable lines go to a folder beside it. Fails unless both together hold
    every line of the ledger.
    """
    sales = _t(spark, tables_dir, "sales_lines")
    root = work_root(spark, "sales_ledger_clean")
    lines, cleaned = sales.count(), C.clean_ledger(sales)
    schema = cleaned.schema
    write_partitioned(cleaned, f"{root}/clean", parts=parts_for(lines))
    C.unusable_lines(sales).write.parquet(f"{root}/unusable")
    clean = spark.read.schema(T.StructType([*schema.fields, T.StructField(PARTITION_COLUMN, T.DateType())])).parquet(f"{root}/clean")
    kept = clean.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    unusable = spark.read.schema(SALES_LINES).parquet(f"{root}/unusable").count()
    if kept + unusable != lines:
        raise RuntimeError(f"{lines} ledger lines became {kept} clean and {unusable} unusable ones")
    return clean.select(*schema.names)


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of ledger rows failing each basic quality check that affects the reports."""
    return Q.ledger_quality_report(_t(spark, tables_dir, "sales_lines"))


def sales_documents_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document numbers whose lines disagree on time, customer, employee or type."""
    return Q.sales_documents_split(_t(spark, tables_dir, "sales_lines"))


def sales_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee and customer names stored in several spellings of one canonical name."""
    return Q.sales_name_variants(_t(spark, tables_dir, "sales_lines"))


def customer_tax_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose VAT lines carry more than one tax code, which splits them in the VAT summary."""
    return Q.customer_tax_id_conflicts(_t(spark, tables_dir, "tax_lines"))


def vat_status_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer, document) keys holding more than one status row, and whether the copies disagree."""
    return Q.vat_status_duplicate_keys(newest_status(spark, tables_dir))


def vat_status_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows that point to no VAT document of that customer."""
    return Q.vat_status_orphans(_t(spark, tables_dir, "tax_lines"), newest_status(spark, tables_dir))


def sales_vat_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per VAT document: line count and total beside the same document in the sales ledger."""
    return Q.sales_vat_reconciliation(_t(spark, tables_dir, "tax_lines"), _t(spark, tables_dir, "sales_lines"))


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table: name, spellings, tax code, invoice name and purchase dates; written for other jobs to join."""
    customers = CU.customer_master(_t(spark, tables_dir, "sales_lines"), _t(spark, tables_dir, "tax_lines"))
    path = work_root(spark, "customer_master")
    customers.write.parquet(path)
    return spark.read.schema(customers.schema).parquet(path)


def customer_names_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of customers whose names differ only by accents or up to two typing errors."""
    return AL.customer_names_alike(_t(spark, tables_dir, "sales_lines"))


# --- dashboards, entities, forecast -----------------------------------------


def sales_by_employee_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly employee sales with approximate distinct document counts and exact net amounts, for dashboards."""
    return A.sales_by_employee_approx(_t(spark, tables_dir, "sales_lines"))


def customer_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct customers served per month and employee."""
    return A.customer_count_approx(_t(spark, tables_dir, "sales_lines"))


def sales_any_range_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee sales and approximate customer counts for every range of months, from stored daily summaries."""
    summaries = A.daily_summaries(_t(spark, tables_dir, "sales_lines"))
    path = work_root(spark, "daily_summaries")
    summaries.write.parquet(path)
    return A.sales_by_month_range(spark.read.schema(summaries.schema).parquet(path))


def document_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of VAT document totals per month."""
    return A.document_amount_quantiles(_t(spark, tables_dir, "tax_lines"))


def top_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that each make up at least one percent of ledger lines, with line counts."""
    return A.top_products_approx(_t(spark, tables_dir, "sales_lines"))


def customer_entity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names linked through shared tax codes, grouped into one entity each."""
    return E.customer_entity_groups(_t(spark, tables_dir, "tax_lines"))


def customer_product_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they are likely to buy next and haven't bought yet."""
    return SG.customer_product_suggestions(_t(spark, tables_dir, "sales_lines"), SUGGESTIONS_DATE)


def daily_net_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's forecast daily net sales for the four weeks after the report date."""
    return FC.daily_net_sales_forecast(_t(spark, tables_dir, "sales_lines"), REPORT_DATE)


def daily_net_sales_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the daily forecast over the four weeks up to the report date, per employee."""
    return FC.forecast_backtest(_t(spark, tables_dir, "sales_lines"), REPORT_DATE)


# --- streams -----------------------------------------------------------------


STREAM_STATE_SETTING = "spark.shopledger.stream_state"


def stream_root(spark: SparkSession, name: str) -> str:
    """Where a stream keeps its state and progress.

    With ``spark.shopledger.stream_state`` naming a shared folder, a restarted job
    goes on after the last file it has read; without it, each run starts anew.
    """
    lasting = spark.conf.get(STREAM_STATE_SETTING, None)
    return f"{lasting.rstrip('/')}/{name}" if lasting else work_root(spark, name)


def _stream_requests(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Save the requests that have arrived since the last run of the stream ``name``; the status that follows."""
    root = stream_root(spark, name)
    store = status_store(spark) or StatusStore(spark, f"{root}/state")
    source, glob = stream_source(spark, tables_dir, "vat_requests")
    base = _t(spark, tables_dir, "vat_status")
    maintain_vat_status(
        spark, source, base, f"{root}/state", f"{root}/checkpoint", file_glob=glob, store=store
    ).awaitTermination()
    return ST.apply_saves(base, store.saves())


def vat_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the save requests through the status upkeep and return the final status.

    With a status store configured the saves go there, where the VAT reports and
    other jobs see them.
    """
    return _stream_requests(spark, tables_dir, "vat_status_stream")


def vat_save_and_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save arriving requests, then list every VAT document with the status just saved.

    Each batch of requests goes to the status store, beside what other jobs save
    there. Without a store configured, saves stay with the stream's own state.
    """
    status = _stream_requests(spark, tables_dir, "vat_save_and_reload")
    return V.vat_documents_with_status(_t(spark, tables_dir, "tax_lines"), status)


def vat_overdue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream documents and VAT saves, and list the documents whose invoice wasn't issued within ten days."""
    root = stream_root(spark, "vat_overdue_stream")
    documents, changes = (stream_source(spark, tables_dir, name) for name in ("tax_lines", "vat_status_changes"))
    for query in maintain_overdue_invoices(spark, documents, changes, root):
        query.awaitTermination()
    return overdue_invoices(spark, f"{root}/documents", f"{root}/issues", OVERDUE_DATE)


DAILY_REPORT = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("employee", T.StringType()),
        T.StructField("sale_docs", T.LongType()),
        T.StructField("return_docs", T.LongType()),
        T.StructField("net_amount", MONEY_SUM),
    ]
)

MONTHLY_VAT_REPORT = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("customer", T.StringType()),
        T.StructField("tax_id", T.StringType()),
        T.StructField("invoice_name", T.StringType()),
        T.StructField("sale_docs", T.LongType()),
        T.StructField("return_docs", T.LongType()),
        T.StructField("net_amount", MONEY_SUM),
    ]
)


def sales_by_employee_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ledger lines into the daily employee report and return its final version."""
    root = stream_root(spark, "sales_by_employee_stream")
    source, glob = stream_source(spark, tables_dir, "sales_lines")
    query = maintain_grouped_report(
        spark,
        source,
        SALES_LINES,
        f"{root}/state",
        f"{root}/checkpoint",
        period="day",
        period_expr=lambda: F.to_date("doc_ts"),
        keys=["employee"],
        sale_codes=CODES.sale,
        return_codes=CODES.ret,
        report_schema=DAILY_REPORT,
        file_glob=glob,
    )
    query.awaitTermination()
    report = current_report(spark, f"{root}/state", DAILY_REPORT)
    return report if report is not None else empty_report(spark, DAILY_REPORT)


def vat_customer_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the VAT lines into the monthly customer summary and return its final version."""
    root = stream_root(spark, "vat_customer_summary_stream")
    source, glob = stream_source(spark, tables_dir, "tax_lines")
    query = maintain_grouped_report(
        spark,
        source,
        TAX_LINES,
        f"{root}/state",
        f"{root}/checkpoint",
        period="month",
        period_expr=lambda: month_start("doc_ts"),
        keys=["customer", "tax_id", "invoice_name"],
        sale_codes=CODES.vat_sale,
        return_codes=CODES.ret,
        report_schema=MONTHLY_VAT_REPORT,
        file_glob=glob,
    )
    query.awaitTermination()
    report = current_report(spark, f"{root}/state", MONTHLY_VAT_REPORT)
    return report if report is not None else empty_report(spark, MONTHLY_VAT_REPORT)
