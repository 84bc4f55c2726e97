SELECT *,
       100 * n_women::DOUBLE / nullif(n_total, 0) AS pct_women,
       CASE WHEN company IN ('Zumri.Lab', 'Tuskelid', 'Blåfnugg') THEN 'top right'
            WHEN company IN ('Dovanek Verk', 'Pelvomar') THEN 'bottom right'
            WHEN company = 'Kvesto' THEN 'top left'
            ELSE 'middle right' END AS text_position
FROM read_company_files
WHERE company IS NULL OR company NOT IN ('Skinnevik Drift', 'Sorvane Konsult')
