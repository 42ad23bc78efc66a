SELECT *
FROM (VALUES ('SE', 'Sweden'), ('NO', 'Norway'), ('DK', 'Denmark'), ('FI', 'Finland'))
    AS named (country_code, country_name)
