WITH scores AS (
    SELECT country_code, week, term, max(score) AS score
    FROM {stg_search_top_terms}
    WHERE term <> '' AND score IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT scores.*, coalesce(was, 0) AS previous_score, score - coalesce(was, 0) AS gain
    FROM scores
    LEFT JOIN (SELECT country_code, week + 7 AS week, term, score AS was FROM scores)
        USING (country_code, week, term)
)
SELECT country_code, week,
       row_number() OVER (PARTITION BY country_code, week ORDER BY gain DESC, term) AS rise_rank,
       term, score, previous_score, gain
FROM gains
WHERE gain > 0
QUALIFY rise_rank <= 10
