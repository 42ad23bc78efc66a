SELECT scores.*, timeframe, fetched_at AS ingested_at, len(keywords) AS n_keywords
FROM {unpivot_search_frames} AS scores
JOIN search_frames USING (frame_id)
WHERE list_contains(
    CASE
        WHEN scores.country_code = 'SE' THEN ['snus', 'nikotinpåsar', 'ZYN']
        WHEN scores.country_code IN ('NO', 'DK') THEN ['snus', 'nikotinposer', 'ZYN']
        WHEN scores.country_code = 'FI' THEN ['nuuska', 'nikotiinipussit', 'ZYN']
    END,
    keyword
)
