SELECT unnest(['snus', 'nuuska']) AS keyword, 'Snus' AS product_category
UNION ALL
SELECT unnest(['nikotinpåsar', 'nikotinposer', 'nikotiinipussit', 'ZYN']), 'Nicotine Pouches'
