"""Every job against its reference SQL, on the sample exports and on the odd-rows copy."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs, reports
from salesmart.plans import reference_sql as SQL

from comparing import assert_same_rows, duck

CASES = {
    "filter_date_range": (reports.filter_date_range, SQL.SLICE_ROWS_SQL),
    "filter_vendor_product": (reports.filter_vendor_product, SQL.SLICE_ROWS_SQL),
    "filter_by_name": (reports.filter_by_name, SQL.SLICE_ROWS_SQL),
    "date_bounds": (reports.date_bounds, SQL.DATE_BOUNDS_SQL),
    "vendor_options": (reports.vendor_options, SQL.VENDOR_OPTIONS_SQL),
    "product_options": (reports.product_options, SQL.PRODUCT_OPTIONS_SQL),
    "row_counts": (reports.row_counts, SQL.ROW_COUNTS_SQL),
    "labelled_row_counts": (reports.labelled_row_counts, SQL.LABELLED_ROW_COUNTS_SQL),
    "kpi_total_revenue": (reports.kpi_total_revenue, SQL.KPI_TOTAL_REVENUE_SQL),
    "kpi_total_transactions": (reports.kpi_total_transactions, SQL.KPI_TOTAL_TRANSACTIONS_SQL),
    "kpi_average_ticket": (reports.kpi_average_ticket, SQL.KPI_AVERAGE_TICKET_SQL),
    "kpi_active_vendors": (reports.kpi_active_vendors, SQL.KPI_ACTIVE_VENDORS_SQL),
    "sales_snapshot": (reports.sales_snapshot, SQL.SALES_SNAPSHOT_SQL),
    "recent_sales": (reports.recent_sales, SQL.RECENT_SALES_SQL),
    "revenue_by_day": (reports.revenue_by_day, SQL.REVENUE_BY_DAY_SQL),
    "revenue_timeline": (reports.revenue_timeline, SQL.REVENUE_TIMELINE_SQL),
    "revenue_by_hour": (reports.revenue_by_hour, SQL.REVENUE_BY_HOUR_SQL),
    "top_vendors": (reports.top_vendors, SQL.TOP_VENDORS_SQL),
    "top_products": (reports.top_products, SQL.TOP_PRODUCTS_SQL),
    "vendor_product_revenue": (reports.vendor_product_revenue, SQL.VENDOR_PRODUCT_REVENUE_SQL),
    "vendor_daily_revenue": (reports.vendor_daily_revenue, SQL.VENDOR_DAILY_REVENUE_SQL),
    "vendor_scorecard": (reports.vendor_scorecard, SQL.VENDOR_SCORECARD_SQL),
    "season_totals": (reports.season_totals, SQL.SEASON_TOTALS_SQL),
    "vendor_hourly_revenue": (reports.vendor_hourly_revenue, SQL.VENDOR_HOURLY_REVENUE_SQL),
    "peak_hours": (reports.peak_hours, SQL.PEAK_HOURS_SQL),
    "top_vendors_for_products": (reports.top_vendors_for_products, SQL.TOP_VENDORS_SQL),
    "load_dim_vendor": (jobs.load_dim_vendor, SQL.LOAD_DIM_VENDOR_SQL),
    "load_dim_product": (jobs.load_dim_product, SQL.LOAD_DIM_PRODUCT_SQL),
    "load_dim_time": (jobs.load_dim_time, SQL.LOAD_DIM_TIME_SQL),
    "assign_sale_keys": (jobs.assign_sale_keys, SQL.ASSIGN_SALE_KEYS_SQL),
    "load_fact_sales": (jobs.load_fact_sales, SQL.LOAD_FACT_SALES_SQL),
    "load_star": (jobs.load_star, SQL.LOAD_STAR_SQL),
    "rebuild_star": (jobs.rebuild_star, SQL.LOAD_FACT_SALES_SQL),
    "load_star_two_writers": (jobs.load_star_two_writers, SQL.LOAD_FACT_SALES_SQL),
    "reset_store": (jobs.reset_store, SQL.RESET_STORE_SQL),
    "compact_star": (jobs.compact_star, SQL.COMPACT_STAR_SQL),
    "season_to_date": (jobs.season_to_date, SQL.SEASON_TO_DATE_SQL),
    "star_integrity": (jobs.star_integrity, SQL.STAR_INTEGRITY_SQL),
    "rejected_sales": (jobs.rejected_sales, SQL.REJECTED_SALES_SQL),
    "normalize_timestamps": (jobs.normalize_timestamps, SQL.NORMALIZE_TIMESTAMPS_SQL),
    "dedupe_transactions": (jobs.dedupe_transactions, SQL.DEDUPE_TRANSACTIONS_SQL),
    "dedupe_catalog": (jobs.dedupe_catalog, SQL.DEDUPE_CATALOG_SQL),
    "orphan_sales": (jobs.orphan_sales, SQL.ORPHAN_SALES_SQL),
    "amount_mismatches": (jobs.amount_mismatches, SQL.AMOUNT_MISMATCHES_SQL),
    "scan_transactions": (jobs.scan_transactions, SQL.SCAN_TRANSACTIONS_SQL),
    "extract_incremental": (jobs.extract_incremental, SQL.EXTRACT_INCREMENTAL_SQL),
    "stage_csv": (jobs.stage_csv, SQL.STAGED_BATCH_SQL),
    "extract_job": (jobs.extract_job, SQL.EXTRACT_JOB_SQL),
    "extract_after_crash": (jobs.extract_after_crash, SQL.EXTRACT_AFTER_CRASH_SQL),
    "extract_watermark": (jobs.extract_watermark, SQL.EXTRACT_WATERMARK_SQL),
    "elt_cycle": (jobs.elt_cycle, SQL.ELT_CYCLE_SQL),
    "cursor_history": (jobs.cursor_history, SQL.CURSOR_HISTORY_SQL),
    "setup_database": (jobs.setup_database, SQL.SETUP_DATABASE_SQL),
    "seed_catalog": (jobs.seed_catalog, SQL.SEED_CATALOG_SQL),
    "labelled_report": (jobs.labelled_report, SQL.LABELLED_RECENT_SALES_SQL),
    "price_sale_lines": (jobs.price_sale_lines, SQL.PRICE_SALE_LINES_SQL),
    "sale_generator": (jobs.sale_generator, SQL.SALE_GENERATOR_SQL),
    "append_transactions": (jobs.append_transactions, SQL.APPEND_TRANSACTIONS_SQL),
    "read_staging_csv": (jobs.read_staging_csv, SQL.READ_STAGING_CSV_SQL),
    "staging_quarantine": (jobs.staging_quarantine, SQL.STAGING_QUARANTINE_SQL),
    "duplicate_staged_batches": (jobs.duplicate_staged_batches, SQL.DUPLICATE_STAGED_BATCHES_SQL),
    "missed_corrections": (jobs.missed_corrections, SQL.MISSED_CORRECTIONS_SQL),
    "product_price_history": (jobs.product_price_history, SQL.PRODUCT_PRICE_HISTORY_SQL),
    "load_export_files": (jobs.load_export_files, SQL.LOAD_EXPORT_FILES_SQL),
    "stage_skipped_sales": (jobs.stage_skipped_sales, SQL.STAGE_SKIPPED_SALES_SQL),
    "apply_corrections": (jobs.apply_corrections, SQL.APPLY_CORRECTIONS_SQL),
    "withdraw_export": (jobs.withdraw_export, SQL.WITHDRAW_EXPORT_SQL),
    "merge_stores": (jobs.merge_stores, SQL.MERGE_STORES_SQL),
    "backfill_till_seasons": (jobs.backfill_till_seasons, SQL.BACKFILL_TILL_SEASONS_SQL),
    "filtered_page": (jobs.filtered_page, SQL.FILTERED_PAGE_SQL),
    "load_from_staging": (jobs.load_from_staging, SQL.LOAD_FROM_STAGING_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder_name):
    import os

    from comparing import data_dir

    folder = os.path.join(data_dir(), folder_name)
    job, sql = CASES[name]
    assert_same_rows([tuple(r) for r in job(spark, folder).collect()], duck(folder, sql))
