"""Every job returns the columns and types its report defines."""

import pytest

from shopledger.__main__ import available_jobs

# Report name -> output schema (Spark DDL-like simple string).
SCHEMAS = {
    "apply_vat_status": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
    "clerk_activity": (
        "struct<clerk:string,rows:bigint,documents:bigint,issued:bigint,cancelled:bigint,other:bigint,"
        "last_update:timestamp_ntz>"
    ),
    "customer_count_approx": (
        "struct<month:date,employee:string,lines:bigint,customers:bigint>"
    ),
    "customer_entity_groups": (
        "struct<customer:string,entity:string,entity_customers:bigint,entity_tax_ids:bigint>"
    ),
    "customer_first_last_purchase": (
        "struct<customer:string,first_ts:timestamp_ntz,last_ts:timestamp_ntz,sale_docs:bigint,"
        "active_days:bigint>"
    ),
    "customer_master": (
        "struct<customer_key:string,name:string,spellings:array<string>,tax_id:string,invoice_name:string,"
        "tax_id_count:bigint,first_sale:timestamp_ntz,last_sale:timestamp_ntz>"
    ),
    "customer_product_suggestions": "struct<customer:string,rank:int,product:string,score:double>",
    "vat_invoice_register": (
        "struct<save_id:bigint,month:date,posted_at:timestamp_ntz,entry:string,customer:string,doc_no:string,"
        "tax_id:string,invoice_name:string,amount:decimal(29,4)>"
    ),
    "customer_retention_cohorts": (
        "struct<cohort:date,month:date,months_since:int,cohort_size:bigint,customers:bigint,"
        "retention:double,sale_amount:decimal(29,4)>"
    ),
    "products_bought_together": (
        "struct<product_a:string,product_b:string,docs_together:bigint,docs_a:bigint,docs_b:bigint,lift:double>"
    ),
    "returns_with_original_sale": (
        "struct<doc_no:string,doc_ts:timestamp_ntz,customer:string,product:string,quantity:decimal(19,4),"
        "unit_price:decimal(19,4),sale_doc_no:string,sale_ts:timestamp_ntz,sale_unit_price:decimal(19,4),"
        "price_difference:decimal(20,4)>"
    ),
    "returns_allocated_to_sales": (
        "struct<customer:string,product:string,return_doc_no:string,return_ts:timestamp_ntz,"
        "return_unit_price:decimal(19,4),sale_doc_no:string,sale_ts:timestamp_ntz,"
        "sale_unit_price:decimal(19,4),quantity:decimal(19,4)>"
    ),
    "customer_visits": (
        "struct<customer:string,visit_start:timestamp_ntz,visit_end:timestamp_ntz,documents:bigint,"
        "amount:decimal(29,4),days_since_last:int>"
    ),
    "next_purchase_sequences": (
        "struct<product:string,next_product:string,times:bigint,customers:bigint,share:double>"
    ),
    "stock_search_fuzzy": (
        "struct<row_num:bigint,product:string,unit:string,wholesale_price:decimal(19,4),"
        "qty_on_hand:decimal(19,4),score:double>"
    ),
    "customer_names_alike": (
        "struct<name_a:string,name_b:string,distance:int,lines_a:bigint,lines_b:bigint>"
    ),
    "sales_any_range_approx": (
        "struct<from_month:date,to_month:date,employee:string,customers:bigint,sale_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "vat_overdue_stream": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,due_at:timestamp_ntz,"
        "issued_at:timestamp_ntz>"
    ),
    "sales_ledger_clean": (
        "struct<doc_no:string,doc_ts:timestamp_ntz,doc_type:string,employee:string,customer:string,"
        "product:string,quantity:decimal(19,4),unit_price:decimal(19,4),amount:decimal(19,4),"
        "copies:bigint>"
    ),
    "vat_save_and_reload": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,amount:decimal(29,4),status:string,"
        "updated_at:timestamp_ntz>"
    ),
    "customer_tax_id_conflicts": (
        "struct<customer:string,tax_id_count:bigint,tax_ids:array<string>,documents:bigint,"
        "untaxed_documents:bigint>"
    ),
    "daily_net_sales_forecast": (
        "struct<employee:string,forecast_date:date,weekday:int,forecast_net_amount:double,lower:double,"
        "upper:double,history_days:bigint,history_end:date>"
    ),
    "daily_net_sales_forecast_backtest": (
        "struct<employee:string,held_out_days:bigint,forecast_mae:double,naive_mae:double,"
        "mean_actual:double>"
    ),
    "document_amount_quantiles": (
        "struct<month:date,documents:bigint,p50:double,p90:double,p99:double>"
    ),
    "document_type_mix": (
        "struct<doc_type:string,kind:string,lines:bigint,documents:bigint,amount_total:decimal(29,4)>"
    ),
    "ledger_quality_report": (
        "struct<check_name:string,failing_rows:bigint>"
    ),
    "product_return_rates": (
        "struct<product:string,qty_sold:decimal(29,4),qty_returned:decimal(29,4),return_rate:double,"
        "sale_docs:bigint,return_docs:bigint>"
    ),
    "report_json_export": (
        "struct<customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "sales_by_customer": (
        "struct<customer:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4),"
        "row_num:bigint>"
    ),
    "sales_by_employee_3days": (
        "struct<employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_by_employee_approx": (
        "struct<month:date,employee:string,lines:bigint,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "sales_by_employee_day": (
        "struct<employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_by_employee_month": (
        "struct<employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_by_employee_stream": (
        "struct<day:date,employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_by_product": (
        "struct<product:string,qty_sold:decimal(29,4),qty_returned:decimal(29,4),"
        "avg_unit_price:decimal(23,8),net_amount:decimal(29,4),row_num:bigint>"
    ),
    "sales_customer_page_totals": (
        "struct<employee:string,page:bigint,rows:bigint,page_net_amount:decimal(38,4)>"
    ),
    "sales_customer_pages": (
        "struct<customer:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4),"
        "row_num:bigint,page:bigint,page_count:bigint,has_prev:boolean,has_next:boolean>"
    ),
    "sales_daily_by_employee": (
        "struct<day:date,employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_documents_split": (
        "struct<doc_no:string,lines:bigint,timestamps:bigint,customers:bigint,employees:bigint,"
        "doc_types:bigint>"
    ),
    "sales_employees_presented": (
        "struct<employee:string,sale_docs:bigint,return_docs_text:string,net_text:string>"
    ),
    "sales_grand_total": (
        "struct<employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4),"
        "is_total:boolean>"
    ),
    "sales_hierarchy": (
        "struct<level:int,employee:string,customer:string,product:string,sale_docs:bigint,"
        "return_docs:bigint,net_amount:decimal(29,4),qty_sold:decimal(29,4),qty_returned:decimal(29,4),"
        "avg_unit_price:decimal(23,8)>"
    ),
    "sales_lines_duplicates": (
        "struct<doc_no:string,doc_ts:timestamp_ntz,doc_type:string,employee:string,customer:string,"
        "product:string,quantity:decimal(19,4),unit_price:decimal(19,4),amount:decimal(19,4),"
        "copies:bigint>"
    ),
    "sales_month_over_month": (
        "struct<month:date,employee:string,net_amount:decimal(29,4),prev_net_amount:decimal(29,4),"
        "change:decimal(30,4)>"
    ),
    "sales_monthly_by_canonical_employee": (
        "struct<month:date,employee:string,spellings:bigint,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "sales_monthly_by_employee": (
        "struct<month:date,employee:string,sale_docs:bigint,return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "sales_name_variants": (
        "struct<column_name:string,canonical:string,variants:bigint,spellings:array<string>,rows:bigint>"
    ),
    "sales_product_page_totals": (
        "struct<employee:string,customer:string,page:bigint,rows:bigint,page_net_amount:decimal(38,4)>"
    ),
    "sales_ranked_customers": (
        "struct<employee:string,customer:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4),row_num:bigint,page:bigint>"
    ),
    "sales_ranked_products": (
        "struct<employee:string,customer:string,product:string,qty_sold:decimal(29,4),"
        "qty_returned:decimal(29,4),avg_unit_price:decimal(23,8),net_amount:decimal(29,4),row_num:bigint,"
        "page:bigint>"
    ),
    "sales_vat_reconciliation": (
        "struct<doc_no:string,vat_lines:bigint,sales_line_count:bigint,vat_amount:decimal(29,4),"
        "sales_amount:decimal(29,4),difference:decimal(30,4),matched:boolean>"
    ),
    "stock_presented": (
        "struct<product_text:string,unit_text:string,price_text:string,qty_text:string,"
        "stock_state:string>"
    ),
    "stock_reorder_candidates": (
        "struct<product:string,unit:string,qty_on_hand:decimal(19,4),net_sold:decimal(30,4),"
        "shortfall:decimal(31,4)>"
    ),
    "stock_search": (
        "struct<product:string,unit:string,wholesale_price:decimal(19,4),qty_on_hand:decimal(19,4)>"
    ),
    "stock_search_normalized": (
        "struct<product:string,unit:string,wholesale_price:decimal(19,4),qty_on_hand:decimal(19,4)>"
    ),
    "stock_search_ranked": (
        "struct<row_num:bigint,product:string,unit:string,wholesale_price:decimal(19,4),"
        "qty_on_hand:decimal(19,4),page:bigint,page_count:bigint,has_prev:boolean,has_next:boolean>"
    ),
    "stock_state_counts": (
        "struct<stock_state:string,rows:bigint,products:bigint,qty_total:decimal(29,4)>"
    ),
    "stock_unsold_products": (
        "struct<product:string,unit:string,wholesale_price:decimal(19,4),qty_on_hand:decimal(19,4)>"
    ),
    "stock_with_recent_sales": (
        "struct<product:string,unit:string,qty_on_hand:decimal(19,4),sold_30d:decimal(29,4),"
        "returned_30d:decimal(29,4)>"
    ),
    "top_products_approx": (
        "struct<product:string,est_lines:bigint>"
    ),
    "top_products_by_month": (
        "struct<month:date,rank_no:int,product:string,net_amount:decimal(29,4)>"
    ),
    "vat_build_requests": (
        "struct<khachhang:string,data:array<struct<chung_tu:string,checked:boolean>>>"
    ),
    "vat_command_rejects": (
        "struct<request_id:bigint,requested_at:timestamp_ntz,customer:string,pos:int,doc_no:string,"
        "checked:boolean,reason:string>"
    ),
    "vat_commands_flatten": (
        "struct<request_id:bigint,requested_at:timestamp_ntz,customer:string,pos:int,doc_no:string,"
        "checked:boolean,status:string>"
    ),
    "vat_customer_pages": (
        "struct<customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4),row_num:bigint,page:bigint,page_count:bigint,has_prev:boolean,"
        "has_next:boolean>"
    ),
    "vat_customer_summary": (
        "struct<customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "vat_customer_summary_default_range": (
        "struct<customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "vat_customer_summary_monthly": (
        "struct<month:date,customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,"
        "return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "vat_customer_summary_stream": (
        "struct<month:date,customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,"
        "return_docs:bigint,net_amount:decimal(29,4)>"
    ),
    "vat_customer_summary_whole_day": (
        "struct<customer:string,tax_id:string,invoice_name:string,sale_docs:bigint,return_docs:bigint,"
        "net_amount:decimal(29,4)>"
    ),
    "vat_customers_presented": (
        "struct<customer:string,tax_id:string,invoice_name:string,display_name:string,tax_id_text:string,"
        "sale_docs_text:string,return_docs_text:string,net_text:string>"
    ),
    "vat_document_lines": (
        "struct<line_no:bigint,doc_no:string,doc_ts:timestamp_ntz,customer:string,product:string,"
        "quantity:decimal(19,4),unit:string,unit_price:decimal(19,4),amount:decimal(19,4)>"
    ),
    "vat_document_lines_all": (
        "struct<line_id:bigint,line_no:bigint,doc_no:string,doc_ts:timestamp_ntz,customer:string,"
        "product:string,quantity:decimal(19,4),unit:string,unit_price:decimal(19,4),amount:decimal(19,4),"
        "doc_total:decimal(29,4)>"
    ),
    "vat_document_summaries": (
        "struct<doc_no:string,customer:string,doc_ts:timestamp_ntz,lines:bigint,total_amount:decimal(29,"
        "4)>"
    ),
    "vat_documents": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,amount:decimal(29,4),status:string,"
        "updated_at:timestamp_ntz>"
    ),
    "vat_documents_all_customers": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,amount:decimal(29,4),status:string,"
        "updated_at:timestamp_ntz>"
    ),
    "vat_documents_default_range": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,amount:decimal(29,4),status:string,"
        "updated_at:timestamp_ntz>"
    ),
    "vat_documents_presented": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,issued:boolean,date_text:string,"
        "vat_date_text:string,amount_text:string>"
    ),
    "vat_issue_progress_by_month": (
        "struct<month:date,documents:bigint,issued:bigint,cancelled:bigint,no_status:bigint,other:bigint,"
        "pending_amount:decimal(29,4)>"
    ),
    "vat_latest_commands": (
        "struct<customer:string,doc_no:string,request_id:bigint,requested_at:timestamp_ntz,pos:int,"
        "checked:boolean,status:string>"
    ),
    "vat_lines_presented": (
        "struct<line_id:bigint,doc_no:string,product_text:string,quantity_text:string,unit_text:string,"
        "unit_price_text:string,amount_text:string,doc_total_text:string>"
    ),
    "vat_page_totals": (
        "struct<page:bigint,rows:bigint,page_net_amount:decimal(38,4)>"
    ),
    "vat_pending_invoices": (
        "struct<customer:string,doc_no:string,doc_ts:timestamp_ntz,amount:decimal(29,4),status:string>"
    ),
    "vat_requests_audit": (
        "struct<request_id:bigint,requested_at:timestamp_ntz,customer:string,deliveries:bigint,"
        "items:bigint,issued_items:bigint,cancelled_items:bigint,rejected_items:bigint,"
        "repeated_docs:bigint>"
    ),
    "vat_status_history": (
        "struct<save_id:bigint,customer:string,doc_no:string,changed_at:timestamp_ntz,clerk:string,"
        "previous_status:string,status:string,issued_at:timestamp_ntz>"
    ),
    "vat_status_current": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
    "vat_status_duplicate_keys": (
        "struct<customer:string,doc_no:string,rows:bigint,statuses:bigint,disagree:boolean,"
        "latest_updated_at:timestamp_ntz>"
    ),
    "vat_status_inserts": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
    "vat_status_orphans": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
    "vat_status_stream": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
    "vat_status_updates": (
        "struct<clerk:string,customer:string,doc_no:string,updated_at:timestamp_ntz,status:string>"
    ),
}


def test_every_job_has_a_pinned_schema():
    assert set(SCHEMAS) == set(available_jobs())


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf01, name):
    assert available_jobs()[name](spark, sf01).schema.simpleString() == SCHEMAS[name]
