WITH counted (model, layer, row_count) AS (
    SELECT 'stg_buying_online', 'staging', count(*) FROM {stg_buying_online}
    UNION ALL
    SELECT 'stg_consumer_confidence', 'staging', count(*) FROM {stg_consumer_confidence}
    UNION ALL
    SELECT 'stg_ecommerce', 'staging', count(*) FROM {stg_ecommerce}
    UNION ALL
    SELECT 'stg_national_retail', 'staging', count(*) FROM {stg_national_retail}
    UNION ALL
    SELECT 'stg_nicotine_demographics', 'staging', count(*) FROM {stg_nicotine_demographics}
    UNION ALL
    SELECT 'stg_purchase_frequency', 'staging', count(*) FROM {stg_purchase_frequency}
    UNION ALL
    SELECT 'stg_retail_trade', 'staging', count(*) FROM {stg_retail_trade}
    UNION ALL
    SELECT 'stg_search_regional', 'staging', count(*) FROM {stg_search_regional}
    UNION ALL
    SELECT 'stg_search_top_terms', 'staging', count(*) FROM {stg_search_top_terms}
    UNION ALL
    SELECT 'stg_search_weekly', 'staging', count(*) FROM {stg_search_weekly}
    UNION ALL
    SELECT 'stg_weather_daily', 'staging', count(*) FROM {stg_weather_daily}
    UNION ALL
    SELECT 'mart_consumer_behavior', 'marts', count(*) FROM {mart_consumer_behavior}
    UNION ALL
    SELECT 'mart_consumer_trends', 'marts', count(*) FROM {mart_consumer_trends}
    UNION ALL
    SELECT 'mart_nicotine_profiles', 'marts', count(*) FROM {mart_nicotine_profiles}
    UNION ALL
    SELECT 'mart_retail_index', 'marts', count(*) FROM {mart_retail_index}
    UNION ALL
    SELECT 'mart_search_regional', 'marts', count(*) FROM {mart_search_regional}
    UNION ALL
    SELECT 'mart_search_weekly', 'marts', count(*) FROM {mart_search_weekly}
    UNION ALL
    SELECT 'mart_weather_retail', 'marts', count(*) FROM {mart_weather_retail}
)
SELECT * FROM counted
