"""Physical plans keep the properties the reports rely on at scale."""

import re

import pytest
from shopledger.plans import quality as Q
from shopledger.plans import sales as S
from shopledger.plans import stock as K
from shopledger.plans import vat as V
from shopledger.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def explain(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_reaches_the_parquet_scan(spark, sf01):
    lines = read_table(spark, sf01, "sales_lines")
    text = explain(S.sales_by_employee(lines, "month", "2024-06-28"))
    assert "PushedFilters: [IsNotNull(doc_ts), GreaterThanOrEqual(doc_ts,2024-06-01T00:00), LessThan(doc_ts,2024-07-01T00:00)]" in text
    # Only the columns the report needs are read.
    assert "ReadSchema: struct<doc_no:string,doc_ts:timestamp_ntz,doc_type:string,employee:string,amount:decimal(19,4)>" in text


def test_distinct_counts_do_not_expand_rows(spark, sf01):
    lines = read_table(spark, sf01, "sales_lines")
    text = explain(S.sales_by_period_and_employee(lines, "month"))
    assert "Expand" not in text


def test_single_page_is_a_top_k(spark, sf01):
    stock = read_table(spark, sf01, "stock")
    text = explain(K.stock_search(stock, "bút", page=2))
    assert "TakeOrderedAndProject" in text


def test_reports_run_no_python(spark, sf01):
    lines = read_table(spark, sf01, "sales_lines")
    tax = read_table(spark, sf01, "tax_lines")
    status = read_table(spark, sf01, "vat_status")
    for df in (
        S.sales_hierarchy(lines, "month", "2024-06-28"),
        S.sales_ranked_products(lines, "month", "2024-06-28"),
        V.vat_customer_pages(V.vat_customer_summary(tax, "2024-04-01", "2024-06-30")),
        V.vat_documents_all_customers(tax, status, "2024-04-01", "2024-06-30"),
    ):
        text = explain(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_whole_report_numbering_reads_one_materialized_range_partitioning(spark, sf01):
    tax = read_table(spark, sf01, "tax_lines")
    text = explain(V.vat_customer_pages(V.vat_customer_summary(tax, "2024-04-01", "2024-06-30")))
    # Counts and numbers both come from the checkpointed, range-partitioned rows.
    assert "ExistingRDD" in text
    assert "rangepartitioning" not in text


def test_one_customer_documents_push_the_customer_into_both_scans(spark, sf01):
    tax = read_table(spark, sf01, "tax_lines")
    status = read_table(spark, sf01, "vat_status")
    text = explain(V.vat_documents(tax, status, "Khách lẻ", "2023-01-01", "2024-12-31"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2 and all("EqualTo(customer,Khách lẻ)" in line for line in pushed)


@pytest.mark.parametrize(
    "report, table, column, shuffles",
    [
        (V.vat_document_lines_all, "tax_lines", "unit_price", 1),
        (Q.ledger_quality_report, "sales_lines", "unit_price", 1),
        (S.sales_monthly_by_canonical_employee, "sales_lines", "doc_ts", 0),
    ],
)
def test_full_lines_are_shuffled_once_at_most_without_broadcasts(spark, sf01, report, table, column, shuffles):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = explain(report(read_table(spark, sf01, table)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert shuffled and sum(f"{column}#" in columns for columns in shuffled) == shuffles
