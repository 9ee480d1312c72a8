"""Each job with a DuckDB statement returns exactly the statement's rows and columns."""

from __future__ import annotations

import pytest

from lodgeframe.plans import changes, dashboard, features, feeds, loads, lookups, reports, stays
from lodgeframe.streaming import jobs as streams
from tests.conftest import duck_over
from tests.helpers import bag

PAIRS = [
    (reports.headcount_summary, reports.HEADCOUNT_SUMMARY_SQL),
    (reports.headcount_by_department, reports.HEADCOUNT_BY_DEPARTMENT_SQL),
    (reports.booking_status_counts, reports.BOOKING_STATUS_COUNTS_SQL),
    (reports.payment_status_counts, reports.PAYMENT_STATUS_COUNTS_SQL),
    (reports.today_booking_stats, reports.TODAY_BOOKING_STATS_SQL),
    (reports.booking_trend, reports.BOOKING_TREND_SQL),
    (reports.customer_summary, reports.CUSTOMER_SUMMARY_SQL),
    (reports.customer_trend, reports.CUSTOMER_TREND_SQL),
    (reports.room_status_stats, reports.ROOM_STATUS_STATS_SQL),
    (reports.room_type_stats, reports.ROOM_TYPE_STATS_SQL),
    (reports.room_price_bands, reports.ROOM_PRICE_BANDS_SQL),
    (reports.occupancy, reports.OCCUPANCY_SQL),
    (reports.arrivals, reports.ARRIVALS_SQL),
    (reports.occupancy_by_night, reports.OCCUPANCY_BY_NIGHT_SQL),
    (reports.stay_flags, reports.STAY_FLAGS_SQL),
    (reports.stays_touching, reports.STAYS_TOUCHING_SQL),
    (reports.revenue_totals, reports.REVENUE_TOTALS_SQL),
    (reports.revenue_daily, reports.REVENUE_DAILY_SQL),
    (reports.revenue_by_room_type, reports.REVENUE_BY_ROOM_TYPE_SQL),
    (reports.revenue_by_payment_status, reports.REVENUE_BY_PAYMENT_STATUS_SQL),
    (reports.day_revenue, reports.DAY_REVENUE_SQL),
    (reports.week_trend, reports.WEEK_TREND_SQL),
    (reports.average_room_price, reports.AVERAGE_ROOM_PRICE_SQL),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    (lookups.bookings_enriched, lookups.BOOKINGS_ENRICHED_SQL),
    (lookups.booking_detail, lookups.BOOKING_DETAIL_SQL),
    (lookups.bookings_on_date, lookups.BOOKINGS_ON_DATE_SQL),
    (lookups.bookings_for_customer, lookups.BOOKINGS_FOR_CUSTOMER_SQL),
    (lookups.bookings_for_room, lookups.BOOKINGS_FOR_ROOM_SQL),
    (lookups.bookings_with_status, lookups.BOOKINGS_WITH_STATUS_SQL),
    (lookups.filter_bookings, lookups.FILTER_BOOKINGS_SQL),
    (lookups.export_bookings, lookups.EXPORT_BOOKINGS_SQL),
    (lookups.page_bookings, lookups.PAGE_BOOKINGS_SQL),
    (lookups.list_departments, lookups.LIST_DEPARTMENTS_SQL),
    (lookups.list_rooms, lookups.LIST_ROOMS_SQL),
    (lookups.list_customers, lookups.LIST_CUSTOMERS_SQL),
    (lookups.search_customers, lookups.SEARCH_CUSTOMERS_SQL),
    (lookups.search_rooms, lookups.SEARCH_ROOMS_SQL),
    (lookups.search_employees, lookups.SEARCH_EMPLOYEES_SQL),
    (lookups.employees_enriched, lookups.EMPLOYEES_ENRICHED_SQL),
    (lookups.existing_customers, lookups.EXISTING_CUSTOMERS_SQL),
    (lookups.taken_usernames, lookups.TAKEN_USERNAMES_SQL),
    (lookups.room_availability, lookups.ROOM_AVAILABILITY_SQL),
    (changes.admit_bookings, changes.ADMIT_BOOKINGS_SQL),
    (changes.assign_booking_ids, changes.ASSIGN_BOOKING_IDS_SQL),
    (changes.compact_customer_ids, changes.COMPACT_CUSTOMER_IDS_SQL),
    (changes.apply_payments, changes.APPLY_PAYMENTS_SQL),
    (changes.patch_bookings, changes.PATCH_BOOKINGS_SQL),
    (changes.apply_booking_changes, changes.APPLY_BOOKING_CHANGES_SQL),
    (changes.delete_bookings, changes.DELETE_BOOKINGS_SQL),
    (loads.load_bookings, loads.LOAD_BOOKINGS_SQL),
    (loads.load_customers, loads.LOAD_CUSTOMERS_SQL),
    (loads.load_employees, loads.LOAD_EMPLOYEES_SQL),
    (loads.load_rooms, loads.LOAD_ROOMS_SQL),
    (features.check_constraints, features.CHECK_CONSTRAINTS_SQL),
    (features.audit_access, features.AUDIT_ACCESS_SQL),
    (features.employee_entitlements, features.EMPLOYEE_ENTITLEMENTS_SQL),
    (features.flatten_forecasts, features.FLATTEN_FORECASTS_SQL),
    (features.classify_forecasts, features.CLASSIFY_FORECASTS_SQL),
    (features.build_manifest, features.BUILD_MANIFEST_SQL),
    (dashboard.dashboard_summary, dashboard.DASHBOARD_SUMMARY_SQL),
    (dashboard.chart_series, dashboard.CHART_SERIES_SQL),
    (feeds.merge_offline_bookings, feeds.MERGE_OFFLINE_BOOKINGS_SQL),
    (stays.room_vacancies, stays.ROOM_VACANCIES_SQL),
    (stays.double_bookings, stays.DOUBLE_BOOKINGS_SQL),
    (stays.room_performance, stays.ROOM_PERFORMANCE_SQL),
    (stays.correct_room_status, stays.CORRECT_ROOM_STATUS_SQL),
    (stays.refunds_due, stays.REFUNDS_DUE_SQL),
    (stays.booking_history, stays.BOOKING_HISTORY_SQL),
    (stays.guest_stay_history, stays.GUEST_STAY_HISTORY_SQL),
    (stays.guest_retention, stays.GUEST_RETENTION_SQL),
    (stays.revenue_by_employee, stays.REVENUE_BY_EMPLOYEE_SQL),
    (streams.stream_payments, streams.STREAM_PAYMENTS_SQL),
    (streams.stream_daily_bookings, streams.STREAM_DAILY_BOOKINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_statement(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir)
    got = df.collect()
    rel = duck_over(data_dir).sql(sql)
    assert df.columns == rel.columns
    assert bag(got) == bag(rel.fetchall())
