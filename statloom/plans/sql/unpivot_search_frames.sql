WITH lines AS (
    SELECT frame_id, kind, country_code, keywords,
           unnest(entries) AS entry, unnest(range(len(entries))) AS entry_position
    FROM search_frames
)
SELECT frame_id, entry_position, unnest(range(len(keywords))) AS keyword_position,
       kind, country_code, entry.label AS label,
       unnest(keywords) AS keyword, unnest(entry.scores) AS search_interest
FROM lines
WHERE frame_id NOT IN (
    SELECT frame_id FROM lines WHERE len(entry.scores) IS DISTINCT FROM len(keywords)
)
