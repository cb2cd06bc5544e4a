-- The number of rows in each report and chart dataset.
-- uses: call_segments, field_completeness, kpi_dashboard, numeric_stats, manager_scorecard
-- uses: level_value_score, conversion_by_course_duration, conversion_by_months_of_study
-- uses: conversion_by_stage, conversion_by_quality, lost_reasons, sales_funnel, romi_by_source
-- uses: geo_report, product_unit_economics, monthly_deals, level_conversion, top_products
-- uses: top_romi_sources, top_city_leads, top_city_revenue, top_manager_conversion
-- uses: quality_distribution, cac_by_source, source_total_vs_paid, funnel_shares
FROM (VALUES
    (1, 'call_segments', 'report', (SELECT count(*) FROM call_segments)),
    (2, 'field_completeness', 'report', (SELECT count(*) FROM field_completeness)),
    (3, 'kpi_dashboard', 'report', (SELECT count(*) FROM kpi_dashboard)),
    (4, 'numeric_stats', 'report', (SELECT count(*) FROM numeric_stats)),
    (5, 'manager_scorecard', 'report', (SELECT count(*) FROM manager_scorecard)),
    (6, 'level_value_score', 'report', (SELECT count(*) FROM level_value_score)),
    (7, 'conversion_by_course_duration', 'report',
        (SELECT count(*) FROM conversion_by_course_duration)),
    (8, 'conversion_by_months_of_study', 'report',
        (SELECT count(*) FROM conversion_by_months_of_study)),
    (9, 'conversion_by_stage', 'report', (SELECT count(*) FROM conversion_by_stage)),
    (10, 'conversion_by_quality', 'report', (SELECT count(*) FROM conversion_by_quality)),
    (11, 'lost_reasons', 'report', (SELECT count(*) FROM lost_reasons)),
    (12, 'sales_funnel', 'report', (SELECT count(*) FROM sales_funnel)),
    (13, 'romi_by_source', 'report', (SELECT count(*) FROM romi_by_source)),
    (14, 'geo_report', 'report', (SELECT count(*) FROM geo_report)),
    (15, 'product_unit_economics', 'report', (SELECT count(*) FROM product_unit_economics)),
    (16, 'monthly_deals', 'chart', (SELECT count(*) FROM monthly_deals)),
    (17, 'level_conversion', 'chart', (SELECT count(*) FROM level_conversion)),
    (18, 'top_products', 'chart', (SELECT count(*) FROM top_products)),
    (19, 'top_romi_sources', 'chart', (SELECT count(*) FROM top_romi_sources)),
    (20, 'top_city_leads', 'chart', (SELECT count(*) FROM top_city_leads)),
    (21, 'top_city_revenue', 'chart', (SELECT count(*) FROM top_city_revenue)),
    (22, 'top_manager_conversion', 'chart', (SELECT count(*) FROM top_manager_conversion)),
    (23, 'quality_distribution', 'chart', (SELECT count(*) FROM quality_distribution)),
    (24, 'cac_by_source', 'chart', (SELECT count(*) FROM cac_by_source)),
    (25, 'source_total_vs_paid', 'chart', (SELECT count(*) FROM source_total_vs_paid)),
    (26, 'funnel_shares', 'chart', (SELECT count(*) FROM funnel_shares))
) AS datasets(position, dataset, kind, row_count)
